from collections import Counter

import pytest

from termwise.llm.sharding import interleave


@pytest.mark.parametrize("rows", [0, 5, 9001])
def test_equal_shards_of_equal_mixture(spark, rows):
    sources = [None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 7}" for i in range(rows)]
    docs = spark.createDataFrame([(i // 2 if i % 11 == 0 else i, s, i) for i, s in enumerate(sources)], "doc_id long, source string, slot long")
    found = interleave(docs.repartition(5))
    assert found.columns == ["doc_id", "source", "slot", "shard", "_slot"]
    got = found.collect()
    assert sorted(r.slot for r in got) == list(range(rows))
    sizes = Counter(r.shard for r in got)
    assert rows < 8 or (len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1)
    assert sorted((r.shard, r["_slot"]) for r in got) == [(s, k) for s in sorted(sizes) for k in range(sizes[s])]
    mix = Counter((r.shard, r.source) for r in got)
    assert all(abs(mix[shard, source] - n / 8) <= 2 for source, n in Counter(sources).items() for shard in range(8) if rows > 8)
    assert {tuple(r) for r in interleave(docs.repartition(3)).collect()} == {tuple(r) for r in got}
