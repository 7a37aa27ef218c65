import hashlib
import random

from pyspark.sql import functions as F

from termwise.llm.chat_windows import chat_windows, conversation_digests, escape, read_turns, unescape

# Made-up turns; some hold control strings of chat formats, as an attacker or a web page might.
PIECES = ["<", "|", "[", "\\", "/", "<|end|>\n", "<|user|>\n", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "é", "👍", " word", "\n"]


def made_up(rng, n, pieces=12):
    roles = ["system"] * rng.randint(0, 1) + [rng.choice(["user", "assistant", "a|>b", "", "tool x"]) for _ in range(n)]
    return [(k, r, "".join(rng.choices(PIECES, k=rng.randint(0, pieces)))) for k, r in enumerate(roles)]


def expected(turns):
    told = "".join(f"{r or ''}\n{t or ''}\n" for _, r, t in turns)
    loss = "".join(t or "" for _, r, t in turns if r == "assistant")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(turns), sha(told), len(loss), sha(loss)


def test_escaping_is_reversible(spark):
    rng = random.Random(1)
    texts = spark.createDataFrame([("".join(rng.choices(PIECES, k=rng.randint(0, 9))),) for _ in range(5000)], "t string")
    made = texts.select("t", escape(F.col("t")).alias("e")).select("t", "e", unescape(F.col("e")).alias("u"))
    assert made.where("u <> t").count() == 0
    assert made.where(F.col("e").rlike(r"<\||</?s>|\[/?INST\]|<</?SYS>>")).count() == 0


def test_every_turn_is_read_back_once(spark):
    rng = random.Random(11)
    talks = {c: made_up(rng, rng.randint(1, 30)) for c in range(60)}
    talks |= {100: made_up(rng, 700), 101: [(0, "user", None), (1, None, "x"), (2, "assistant", "long " * 2000), (3, "assistant", None)]}
    rows = [(c, k, r, t, 0) for c, turns in talks.items() for k, r, t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window int").repartition(6)
    for settings in ({}, {"budget": 150, "history_tokens": 40, "section_turns": 16}, {"budget": 300, "history_tokens": 0, "history_turns": 1}):
        found = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(chat_windows(table, **settings)).collect()}
        assert found == {c: expected(turns) for c, turns in talks.items()}


def test_windows_keep_the_system_turn_and_the_budget(spark):
    turns = [(1, 0, "system", "be brief", 10)] + [(1, k, ("assistant", "user")[k % 2], f"turn {k}", 10) for k in range(1, 60)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, n int")
    for section_turns in (1024, 20):
        windows = chat_windows(table, budget=150, history_tokens=40, tokens_col="n", section_turns=section_turns)
        rows = windows.withColumn("turns", read_turns(F.col("text"))).orderBy("section", "window").collect()
        assert len(rows) > 5
        last = 0
        for at, r in enumerate(rows):
            assert r.turns[0].role == "system" and len(r.turns) * 18 <= 150
            own = [int(t.text.split()[1]) for t, again in zip(r.turns, r.repeated) if not again and t.role != "system"]
            assert own == list(range(last + 1, last + 1 + len(own)))
            if at:
                repeated = [int(t.text.split()[1]) for t, again in zip(r.turns[1:], r.repeated[1:]) if again]
                assert repeated == [k for k in range(last + 1 - max(len(repeated), min(last, 2)), last + 1)]
            last = own[-1]
            assert "".join(r.text[s.start: s.end] for s in r.loss) == "".join(f"turn {k}" for k in own if k % 2 == 0)
        assert last == 59


def test_rows_without_an_id_ties_and_empty_tables(spark):
    table = spark.createDataFrame([(None, None, "user", "b"), (None, 1, "user", "a"), (None, 1, "user", "a")], "conv_id long, turn int, role string, text string")
    only = conversation_digests(chat_windows(table)).collect()
    assert [tuple(r)[:2] for r in only] == [(None, 3)] and only[0].turns_sha256 == expected([(0, "user", "b"), (1, "user", "a"), (1, "user", "a")])[1]
    assert conversation_digests(chat_windows(table.limit(0))).count() == 0


def test_no_python_workers_and_one_shuffle_of_texts(spark):
    table = spark.createDataFrame([(1, 1, "user", "a")], "conv_id long, turn int, role string, text string")
    plan = conversation_digests(chat_windows(table))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    # One by conversation and section, one for the digests, one for the list of long conversations.
    assert plan.count("Exchange hashpartitioning") == 3
