import random
from collections import Counter
from math import isclose, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from termwise.llm import class_lm


def plain_tokens(text):
    return (text or "").encode().lower().split() + [b"<end>"]


@pytest.mark.parametrize("frequent", [150_000, None, 12])
def test_counts_and_scores(spark, frequent):
    rng = random.Random(12)
    groups = [[f"{a}{i}" for i in range(6)] for a in "dnv"]
    sentence = lambda: " ".join(rng.choice(groups[k % 3]) for k in range(rng.randint(3, 60)))
    texts = [None, "", " \n", "D1 d1", "new words É", "x" * 5000] + [sentence() for _ in range(250)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(4)
    found = {r.doc_id: r for r in class_lm.score_documents(docs, F.col("doc_id") % 5 == 4, clustered_words=frequent).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 4 for w in plain_tokens(t))
    total = sum(counts.values())
    for i, text in enumerate(texts):
        words, row = plain_tokens(text), found[i]
        want = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i % 5 == 4, len(words), sum(w in counts for w in words), total)
        assert isclose(row.base_score, want, rel_tol=1e-9)
    held_out = [r for r in found.values() if r.held_out and r.doc_id > 5]
    gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert gain > (0.2 if frequent == 12 else 0.3)


def test_words_without_frequent_neighbours_get_a_class(spark):
    # Texts of two kinds; x words stand between m words only, and those are not among the most frequent ones.
    rng = random.Random(3)
    texts = [" ".join(f"{kind}{part}{rng.randrange(250 if part == 'f' else 200)}" for part in "ffffmxm" * 30 + "f") for _ in range(100) for kind in "ab"]
    counts = Counter(w for t in texts for w in plain_tokens(t))
    number = {w: k for k, (w, _) in enumerate(counts.most_common())}
    rows = [(bytearray(np.array([number[w] for w in plain_tokens(t)], np.int32).tobytes()),) for t in texts]
    classes = class_lm.cluster_words(spark.createDataFrame(rows, "ids binary").repartition(3), len(number))
    found = Counter(int(classes[k]) for w, k in number.items() if w[1:2] == b"x")
    assert sum(n for _, n in found.most_common(2)) > 0.9 * found.total()


def test_words_beyond_the_frequent_ones_have_classes_too(spark):
    rng = random.Random(5)
    word = lambda group: f"{group}{rng.randrange(4) if rng.random() < 0.8 else rng.randrange(4, 40)}"
    texts = ["d0 n9 v0 d9 n0 v1", "d0 d9 v0 n9 n0 v1"] + [" ".join(word("dnv"[k % 3]) for k in range(60)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in class_lm.score_documents(docs, F.col("doc_id") < 2, clustered_words=13).where("held_out").collect()}
    assert isclose(found[0].base_score, found[1].base_score) and found[0].score > found[1].score + 1


def test_equally_frequent_words_fill_the_room(spark):
    counts = spark.createDataFrame([(bytearray(b"w%d" % i), 1 + (i < 10)) for i in range(5000)], "word binary, n long")
    found = class_lm.frequent_words(counts, 1000)
    assert 850 < len(found) < 1150 and [n for _, n in found[:11]] == [2] * 10 + [1]
    assert len(class_lm.frequent_words(counts, None)) == 5000


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [(r.n_tokens, r.n_known, r.base_score) for r in class_lm.score_documents(docs, F.lit(True)).orderBy("doc_id").collect()] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert class_lm.score_documents(docs.limit(0), F.lit(False)).count() == 0
