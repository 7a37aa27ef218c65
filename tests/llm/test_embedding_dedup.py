import numpy as np

from termwise.llm.embedding_dedup import embedding_links


def expected(rows, least=0.98):
    good = {k: np.array(v, float) for k, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    near = {k: set() for k in range(len(rows))}
    for a, x in good.items():
        for b, y in good.items():
            if a != b and len(x) == len(y) and rows[a][2] == rows[b][2] and x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                near[a].add(b)
    out = []
    for k in near:
        group, todo = {k}, [k]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        out.append((rows[k][0], len(near[k]), min(rows[i][0] for i in group)))
    return sorted(out)


def test_links_and_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("termwise.llm.embedding_dedup._TILE", 40)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    vectors = [centres[rng.integers(12)] + rng.standard_normal(16) * rng.choice([0.02, 0.12, 0.16]) for _ in range(300)]
    rows = [(i, v.astype(np.float32).tolist(), int(i % 9 == 0)) for i, v in enumerate(vectors)]
    rows += [(400 + i, rows[0][1], rows[0][2]) for i in range(5)] + [(3, rows[0][1], rows[0][2]), (500, [2 * x for x in rows[1][1]], rows[1][2])]
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [0.0] * 16, 1), (603, [None] + [1.0] * 15, 1), (604, [float("nan")] * 16, 1),
             (605, [float("inf")] * 16, 1), (606, rows[0][1], None), (607, rows[0][1], None), (608, [1.0, 0.0], 1), (609, [1.0, 0.1], 1), (610, [], 1)]
    found = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_lengths_that_the_sample_lacks(spark, monkeypatch):
    monkeypatch.setattr("termwise.llm.embedding_dedup._TILE", 20)
    monkeypatch.setattr("termwise.llm.embedding_dedup._SAMPLE", 1)
    rng = np.random.default_rng(2)
    rows = [(i, (rng.standard_normal(3) + [4, 0, 0]).tolist(), 1) for i in range(60)] + [(100 + i, [x], 1) for i, x in enumerate([1.0, 2.0, -1.0, -3.0, 5.0])]
    rows += [(200 + i, rng.standard_normal(9).tolist(), 1) for i in range(40)]
    found = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_empty_table(spark):
    assert embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
