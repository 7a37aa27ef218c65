import random

import xxhash
from pyspark.sql import functions as F

from termwise.llm.simhash_dedup import fingerprint_links, keep_one_of_each, near_duplicates, simhash, with_possible_neighbours
from termwise.operators.components import connected_components


def plain_simhash(text, width):
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i: i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, linked):
    left, out = set(values), {}
    while left:
        todo = [min(left)]
        group = set(todo)
        while todo:
            at = todo.pop()
            near = {v for v in left if v not in group and linked(at, v)}
            group |= near
            todo += near
        out |= dict.fromkeys(group, min(group))
        left -= group
    return out


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_equals_the_definition_on_odd_texts():
    rng = random.Random(1)
    texts = ["", " \t\n", "one", "Two Words", "a b c", "É É é  x\x0by z", " ".join(rng.choice("abcdefg") for _ in range(70_000))]
    texts += [" ".join(rng.choices(["the", "Of", "und", "x1", "—"], k=rng.randint(1, 40))) for _ in range(50)]
    for text in texts:
        assert simhash(text, 3) == signed(plain_simhash(text, 3))
    assert simhash(None, 3) == 0


def test_links_join_exactly_the_fingerprints_within_the_distance(spark):
    rng = random.Random(2)
    for max_bits in (2, 3):
        values = {0, (1 << 64) - 1}
        for _ in range(12):
            at = rng.getrandbits(64)
            for _ in range(12):
                values.add(at)
                for bit in rng.sample(range(64), rng.randint(1, 5)):
                    at ^= 1 << bit
        prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
        found = {r.node % (1 << 64): r.component for r in connected_components(fingerprint_links(prints, max_bits)).collect()}
        want = plain_components(values, lambda a, b: (a ^ b).bit_count() <= max_bits)
        groups = lambda of: {frozenset(v for v in values if of(v) == c) for c in map(of, values)}
        assert groups(lambda v: found.get(v, signed(v))) == groups(want.get)


def test_fingerprints_far_from_all_others_emit_nothing(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(2000)]
    near = [values[0], values[0] ^ 1 << 63 ^ 1 << 31 ^ 1, values[1], values[1] ^ 1 << 40]
    prints = spark.createDataFrame([(signed(v),) for v in {*values, *near}], "fingerprint long")
    assert sorted(r.fingerprint for r in with_possible_neighbours(prints, 3).collect()) == sorted(map(signed, near))


def test_near_duplicates_with_nulls_repeats_and_clashing_names(spark):
    long_text = " ".join(f"w{i}" for i in range(3000))
    rows = [(7, long_text, 1), (3, long_text.upper(), 2), (3, long_text, 3), (9, None, 4), (8, "", 5), (None, "alone here now", 6), (11, "quite another text", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert found == sorted([(7, 3), (3, 3), (3, 3), (9, 8), (8, 8), (None, None), (11, 11)], key=str)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [2, 3, 5, 6, 7]
    assert near_duplicates(docs.limit(0)).count() == 0 == keep_one_of_each(docs.limit(0)).count()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node long, hub long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 1000 for i in range(1000, 1300)}


def test_flips_are_made_by_all_tasks(spark):
    # An aggregate has dealt the fingerprints already, into few tasks.
    prints = spark.range(1000).groupBy(F.col("id").alias("fingerprint")).agg(F.count("*")).select("fingerprint")
    plan = fingerprint_links(prints, 3)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan[plan.index("Generate"):]
