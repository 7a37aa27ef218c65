import random
import re
import string

from pyspark.sql import functions as F

from termwise.llm.secret_scan import PATTERNS, find_secrets, labelled_samples, train_detector, train_markov

# All credentials here are made up for the test.
BASE = {"assign": re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}


def expected(text):
    found = []
    for kind, pattern in BASE.items():
        for m in pattern.finditer(text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 12, "access": 18, "hex": 16}[kind]:
                found.append((m.start(), list(BASE).index(kind), m.end(), kind))
    return sorted(found)


def test_patterns_find_what_a_plain_scan_finds(spark):
    rng = random.Random(8)
    parts = ["token", "Secret", " = ", ": ", "'", '"', "password", "API_KEY", "AKIA", "ABCDEF0123456789", "abcdef", "0123456789", "é", "👍", "x.y-z/q+w=", " ", "\n", "AKIAAKIA", "passwd="]
    texts = [None, "", "token: token: abcdefghijklmnop", "f" * 200_000, "deadbeefdeadbeef é " * 3000] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").repartition(4)
    found = docs.select("id", find_secrets(F.coalesce("text", F.lit("")), [0.0] * 128 * 128).alias("found")).collect()
    for row in found:
        assert [tuple(s) for s in row.found] == expected(texts[row.id]), texts[row.id]


def test_markov_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(9)
    syllables = ["con", "fig", "u", "ra", "tion", "man", "ag", "er", "ser", "vice", "han", "dler", "_"]
    identifier = lambda: "".join(rng.choices(syllables, k=9))
    key = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=24))
    texts = [f"see {identifier()} and {identifier()} with secret={key()}" for _ in range(800)] + [None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    ratios = train_markov(labelled_samples(docs))
    held_out = [(identifier(), False) for _ in range(200)] + [(key(), True) for _ in range(200)]
    rows = spark.createDataFrame([(f"é {word} .", is_random) for word, is_random in held_out], "text string, label boolean")
    found = rows.select("text", "label", find_secrets(F.col("text"), ratios).alias("found")).collect()
    assert sum(bool(r.found) == r.label for r in found) >= 390
    assert all((s.start, s.end, s.kind) == (2, len(r.text) - 2, "random") for r in found for s in r.found)
    assert train_markov(labelled_samples(docs.limit(0))) == [0.0] * 128 * 128 and len(PATTERNS) == 3


def test_words_joined_to_a_random_string_do_not_hide_it(spark):
    rng = random.Random(10)
    words = ["customers", "documents", "download", "documentation", "archive", "configuration", "management", "service", "handler"]
    path = lambda: "/" + "/".join(rng.choices(words, k=4)) + "/"
    key = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    texts = [f"see {'_'.join(rng.choices(words, k=3))} with secret={key(24)}" for _ in range(2000)]
    detector = train_detector(labelled_samples(spark.createDataFrame([(t,) for t in texts], "text string")))
    rows = [(path() + key(20), "joined") for _ in range(200)] + [(key(16), "short") for _ in range(200)] + [(path() + rng.choice(words), "none") for _ in range(200)]
    found = spark.createDataFrame(rows, "text string, label string").groupBy("label").agg(F.sum((F.size(find_secrets(F.col("text"), *detector)) > 0).cast("int")).alias("n"))
    n = {r.label: r.n for r in found.collect()}
    assert n["joined"] >= 190 and n["short"] >= 190 and n["none"] <= 10, n
