"""Relational building blocks the jobs compose: latest rows per key, guarded
single-value lookups, membership flags, null-aware exclusion, size-checked
broadcasts, distributed dense numbering and skew-split pair generation.

Each works for any key and column and is expressed with DataFrame operators
only, so Catalyst keeps choosing the physical strategy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import col

# Largest dimension (rows) that the plans broadcast by hint; larger inputs are
# left to the planner and adaptive execution.
MAX_BROADCAST_ROWS = 100_000


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that tell rows apart by ``columns``. Which of them are NULL is
    hashed too, as a NULL alone leaves a hash as it is."""
    missing = F.array(*[F.col(c).isNull() for c in columns])
    return [F.xxhash64(F.lit(seed), missing, *[F.col(c) for c in columns]).alias(f"__hash{seed}") for seed in (1, 2)]


def distinct_rows(df: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept`` of each distinct row of ``df``. The others are hashed before
    the shuffle, so rows that repeat in all columns are found without moving them all."""
    return df.select(*kept, *row_hashes(df.columns)).distinct().select(*kept)


def latest_rows(df: DataFrame, keys: str | Sequence[str], order: str) -> DataFrame:
    """Rows at each key's highest ``order`` value, all ties kept.

    Rows with a NULL key or a NULL order value never win. ``rank() == 1`` lets
    Spark insert a partial ``WindowGroupLimit`` before the shuffle, so each map
    task forwards only its own top-ranked rows per key: a key with many rows
    costs one sort on the map side, not a transfer of all its rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    clean = df.where(F.col(order).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return clean.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1).drop("__rank")


def lookup_summary(right: DataFrame, key: str, value: str, *, key_as: str, value_as: str,
                   count_as: str, distinct: bool = False) -> DataFrame:
    """Per key: how many rows a scalar lookup would see, and their lowest and highest
    value (the latter as ``<value_as>_max``).

    With ``distinct`` the lookup first collapses equal (key, value) rows. The
    count tells membership (count > 0) apart from a NULL value and detects a
    lookup that would find several rows.
    """
    r = right.select(F.col(key).alias(key_as), F.col(value).alias(value_as))
    if distinct:
        r = r.distinct()
    return r.groupBy(key_as).agg(F.count(F.lit(1)).alias(count_as), F.max(value_as).alias(f"{value_as}_max"),
                                 F.min(value_as).alias(value_as))


def single_value(count: str, value: str, what: str, key: str | Column, describe: bool = False) -> Column:
    """The looked-up value, failing the job when the lookup found several rows.

    The failure sits inside the CASE arm that uses the value, so it fires only
    for rows that actually take that arm. With ``describe`` the job goes on: the
    value is then a text that tells what was found, equal for equal findings.
    """
    if describe:
        found = F.concat_ws(" ", F.lit(f"!several: {what}"), F.col(count).cast("string"), F.col(value), F.col(f"{value}_max"))
        return F.when(F.col(count) > 1, found).otherwise(F.col(value))
    msg = F.concat(F.lit(f"{what}: lookup found several values for key "), col(key).cast("string"))
    return F.when(col(count) > 1, F.raise_error(msg)).otherwise(col(value))


def with_membership(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]],
                    flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``right`` holds a row with equal keys.

    ``right`` is reduced to distinct keys first, so repeated rows change nothing
    and the left side keeps its row count.
    """
    keys = right.select(*[F.col(r).alias(f"__m{i}") for i, (_, r) in enumerate(on)]).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    cond = [left[lc] == keys[f"__m{i}"] for i, (lc, _) in enumerate(on)]
    out = left.join(keys, cond, "left").drop(*[f"__m{i}" for i in range(len(on))])
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def exclude_null_aware(left: DataFrame, right: DataFrame, *, left_key: str, right_key: str,
                       left_part: str, right_part: str) -> DataFrame:
    """Rows of ``left`` whose key is ``NOT IN`` the right keys of the same part.

    SQL ``NOT IN`` semantics per part (e.g. per term): a part whose right side
    holds a NULL key excludes every left row of that part; a part with no right
    rows keeps all left rows, NULL keys included; otherwise left rows with a NULL
    key or a matching key are removed. A plain ``left_anti`` join would keep
    rows that ``NOT IN`` removes.
    """
    r = right.select(F.col(right_key).alias("__nk"), F.col(right_part).alias("__np"))
    # One row per part. Broadcast, it spares a shuffle by part alone, which would put each part in one task.
    parts = bounded_broadcast(r.groupBy("__np").agg(F.max(F.col("__nk").isNull().cast("int")).alias("__has_null")))
    out = left.join(parts, left[left_part] == parts["__np"], "left")
    out = out.where(F.col("__has_null").isNull()
                    | ((F.col("__has_null") == 0) & F.col(left_key).isNotNull()))
    out = out.drop("__np", "__has_null")
    keys = r.where(F.col("__nk").isNotNull()).distinct()
    cond = (out[left_key] == keys["__nk"]) & (out[left_part] == keys["__np"])
    return out.join(keys, cond, "left_anti")


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unhinted and the planner picks a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


ROWS_PER_TASK = 250_000


def bounded_tasks(df: DataFrame, rows: int = ROWS_PER_TASK) -> int:
    """How many partitions hold about ``rows`` rows of ``df`` each, at least one per core.

    They are no more than Spark deals rows into without sorting them first
    (``spark.shuffle.sort.bypassMergeThreshold``): to sort, a task holds all the rows it
    has read, which are millions in a well compressed file. Tables too large for that
    many put more rows into each. Counting a stored Parquet table reads its footers only."""
    context = df.sparkSession.sparkContext
    unsorted = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return max(context.defaultParallelism, min(math.ceil(df.count() / rows), unsorted))


def dense_sequence(df: DataFrame, order: Sequence[str], name: str, buckets: int = 256) -> DataFrame:
    """Number all rows 1..N in ``order`` without funnelling them into one task.

    The first order column (numeric) is cut into ``buckets`` ranges at its
    approximate quantiles; the cut points are one bounded list of values. Each
    bucket is numbered by a window partitioned on the bucket, and a bucket's
    offset is the row count of all lower buckets (a table of ``buckets`` rows,
    broadcast back). Every step is a function of the data, so recomputing any
    part after a lost executor gives the same numbers.
    """
    first = order[0]
    probs = [i / buckets for i in range(1, buckets)]
    cuts = []
    if probs:
        row = df.agg(F.percentile_approx(first, probs, 10_000).alias("q")).first()
        cuts = sorted(set(row["q"] or []))
    bucket = (F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col(first)))
              if cuts else F.lit(0))
    keyed = df.withColumn("__bucket", bucket)
    counts = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket: a bounded table, safe to order in one task.
    offsets = counts.select("__bucket", F.coalesce(
        F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("__offset"))
    local = F.row_number().over(Window.partitionBy("__bucket").orderBy(*order))
    out = keyed.join(F.broadcast(offsets), "__bucket")
    out = out.withColumn(name, (F.col("__offset") + local).cast("int"))
    return out.drop("__bucket", "__offset")


PAIR_CHUNK = 2_000


def pairs_within_groups(df: DataFrame, groups: Sequence[str], item: str, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Every unordered pair of distinct items within each group:
    ``groups..., item_a, item_b`` with ``item_a < item_b``.

    The output is quadratic in a group's size, so large groups are split: the
    members of a group of ``g`` items fall into ``ceil(g / chunk)`` buckets by
    hash, every member is offered to every bucket of its group, and the join
    on (group, bucket) gives each task one bucket's share of the pairs. A group
    holding a third of all rows is then paired by many tasks instead of one,
    and each pair is still formed exactly once.
    """
    groups = list(groups)
    items = df.select(*groups, item).distinct()
    sizes = items.groupBy(*groups).agg(F.count(F.lit(1)).alias("__g")).where(F.col("__g") >= 2)
    members = items.join(sizes, groups).withColumn("__buckets", F.ceil(F.col("__g") / chunk).cast("int"))
    members = members.withColumn("__b", F.pmod(F.xxhash64(item), F.col("__buckets")).cast("int"))
    offered = members.select(*[F.col(g).alias(f"__a_{g}") for g in groups], F.col(item).alias("item_a"),
                             F.explode(F.sequence(F.lit(0), F.col("__buckets") - 1)).alias("__to"))
    held = members.select(*[F.col(g).alias(f"__b_{g}") for g in groups], F.col(item).alias("item_b"), "__b")
    cond = (F.col("__to") == F.col("__b")) & (F.col("item_a") < F.col("item_b"))
    for g in groups:
        cond = cond & (F.col(f"__a_{g}") == F.col(f"__b_{g}"))
    pairs = offered.join(held, cond)
    return pairs.select(*[F.col(f"__a_{g}").alias(g) for g in groups], "item_a", "item_b")
