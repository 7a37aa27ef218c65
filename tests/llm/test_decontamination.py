import hashlib
import random
import re

import pytest

from termwise.llm.decontamination import find_benchmark_passages, run_benchmark_contamination


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    words, hit, ids = plain(text), set(), set()
    for item_id, item in items:
        item = plain(item)
        for at in range(max(1, len(item) - window + 1)) if item else ():
            run = item[at: at + window]
            for i in range(len(words) - len(run) + 1):
                if words[i: i + len(run)] == run:
                    hit |= set(range(i, i + len(run)))
                    ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("block_words", [500_000, 30])
def test_finds_what_a_search_of_all_windows_finds(spark, block_words):
    rng = random.Random(4)
    vocabulary = ["the", "Of", "été", "b7", "x", "y", "z", "Straße"]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, sentence(n)) for i, n in enumerate([1, 2, 3, 9, 10, 11, 25, 30])] + [(2, sentence(12)), (20, None), (21, " - "), (3, sentence(40))]
    items[0] = (0, "rare")
    texts = [None, "", "rare", "...", sentence(400)]
    for _ in range(40):
        cut = rng.choice([t for _, t in items if t]).replace(" ", rng.choice([" ", ", ", "\n"]))
        texts.append(f"{sentence(rng.randint(0, 20))} {cut[rng.randint(0, 9):]} {sentence(rng.randint(0, 20))}")
    docs = spark.createDataFrame(list(enumerate(texts)), "passages int, text string")
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words)
    assert found.columns == ["passages", "text", "_passages"]
    for _, text, got in found.collect():
        covered = {k for s in got.spans for k in range(s.start, s.end)}
        assert (got.n_words, len(covered), got.item_ids) == expected(text, items)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).first().passages.asDict() == {"n_words": 2, "spans": [], "item_ids": []}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(5, "A, b!"), (12, "a")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    row = run_benchmark_contamination(spark, str(tmp_path)).first()
    assert tuple(row) == (1, 2, 2, 2, hashlib.sha256(b"12,5").hexdigest(), True)
