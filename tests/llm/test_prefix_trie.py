import random

from termwise.llm.prefix_trie import Branches, Edge, opening_tree, radix_tree


def plain_tree(conversations):
    """Every prefix of every conversation, from the definition."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes, ends = set(), {}
    for path, convs in members.items():
        under = [p for p in members if p[: len(path)] == path]
        nodes.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                   sum(len(p) == len(path) + 1 for p in under),
                   sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in under) for p in under),
                   sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p)))
        if here := sorted(c for c in convs if len(conversations[c]) == len(path)):
            ends[min(convs), len(path)] = here
    return nodes, ends


def found(trie):
    ends = {}
    for r in sorted(trie.ends.collect(), key=lambda r: r.run):
        ends.setdefault((r.conv_id, r.depth), []).extend(r.ends)
    return {tuple(r) for r in trie.nodes.collect()}, ends


def test_equals_all_prefixes(spark):
    rng = random.Random(13)
    conversations = {c: [(rng.choice("ua"), "x" * rng.randint(0, 2)) for _ in range(rng.randint(0, 5))] for c in range(-20, 160)}
    conversations |= {c: [("u", "same"), ("a", "same again")] for c in range(500, 620)}
    conversations |= {c: [("u", f"turn {k}") for k in range(c - 640)] for c in range(700, 706)}
    rows = [(c, k or None, role or None, text or None, 0) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = plain_tree(conversations)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for tasks in ("1", "8", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", tasks)
            assert found(opening_tree(turns, ids)) == (nodes, ends)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_empty_tables_and_missing_ids(spark):
    turns = spark.createDataFrame([(None, 1, "user", "lost")], "conv_id long, turn int, role string, text string")
    assert found(opening_tree(turns)) == (set(), {}) == found(opening_tree(turns.limit(0)))


def test_branches_keep_all_children_in_every_layout():
    branches, order = Branches(), random.Random(1).sample(range(256), 256)
    for n, byte in enumerate(order):
        assert branches.get(byte) is None
        branches.put(byte, Edge(bytes([byte]), 0, 1))
        assert [branches.get(b).key[0] for b in order[: n + 1]] == order[: n + 1]
        assert len(list(branches)) == n + 1


def test_tree_holds_each_string_once():
    rng = random.Random(2)
    keys = [bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(300)]
    todo, held = [(radix_tree(keys), b"")], {}
    while todo:
        edge, path = todo.pop()
        path += edge.key[edge.start: edge.end]
        assert path not in held
        held[path] = edge.rows
        todo += [(child, path) for child in edge.below]
    assert {k: r for k, r in held.items() if r} == {k: [i for i, x in enumerate(keys) if x == k] for k in set(keys)}
