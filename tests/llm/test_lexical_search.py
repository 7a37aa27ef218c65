import math
import random
import re
from collections import Counter

from termwise.llm.lexical_search import rank_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, top):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = []
    for q, text in queries:
        scores = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n // total if total else 0
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(text) if c[w])
            if s > 0:
                scores.append((-s, i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def test_equals_scoring_every_document(spark):
    rng = random.Random(12)
    words = ["the", "Of", "été", "x1", "42", "ÉTÉ", "a_b", "end."] + [f"w{k}" for k in range(400)]
    text = lambda n: " ".join(rng.choices(words, weights=[1000 / (k + 1) for k in range(len(words))], k=n))
    docs = [(k, text(rng.randint(0, 60))) for k in range(700)] + [(900, None), (901, ""), (902, " - "), (903, text(30_000))]
    docs += [(1000 + k, docs[5][1]) for k in range(60)] + [docs[7], docs[7]]
    queries = [(k, text(rng.randint(1, 40))) for k in range(25)] + [(50, docs[5][1]), (51, None), (52, "nowhere"), (50, "w3 w3 w9")]
    left = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    right = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int").coalesce(1)
    for block_words in (500_000, 100):
        found = rank_documents(left, right, top=8, block_words=block_words).collect()
        assert sorted(map(tuple, found)) == sorted(plain_ranking(docs, queries, 8))


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "one two"), (None, "one one")], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert [tuple(r)[:3] for r in rank_documents(docs, queries).collect()] == [("a", 1, 1)]
    assert rank_documents(docs.limit(0), queries).count() == 0 == rank_documents(docs, queries.limit(0)).count()
