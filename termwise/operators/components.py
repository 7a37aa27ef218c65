"""Connected components of records that share values, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import checkpointed


def shared_value_links(rows: DataFrame, value: str, node: str, salts: int = 64) -> DataFrame:
    """Links (``node``, ``hub``) that join all nodes with an equal ``value``.

    Each node is linked to the smallest node with its value, never to every
    other one, so a value costs rows in proportion to the nodes that have it. Nodes
    first meet in ``salts`` groups of their value, whose smallest nodes then meet
    each other; a value that a third of all rows have is spread over that many
    tasks. Null values link nothing.
    """
    held = rows.where(F.col(value).isNotNull() & F.col(node).isNotNull()).select(
        F.col(value).alias("value"), F.pmod(F.xxhash64(node), F.lit(salts)).alias("salt"), F.col(node).alias("node"))
    groups = held.groupBy("value", "salt").agg(F.min("node").alias("hub"))
    within = held.join(groups, ["value", "salt"]).select("node", "hub")
    least = groups.groupBy("value").agg(F.min("hub").alias("least"))
    between = groups.join(least, "value").select(F.col("hub").alias("node"), F.col("least").alias("hub"))
    return within.unionByName(between).where("node <> hub").distinct()


def _stars(pairs: DataFrame) -> DataFrame:
    """Two contractions: each node hands its larger neighbours to its smallest
    one, then its smaller neighbours. Both keep every component connected and
    pull it towards a star around its smallest node (Kiveris et al., 2014)."""
    both = pairs.unionByName(pairs.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
    least = both.groupBy("node").agg(F.min("hub").alias("least"))
    outer = (both.where("hub > node").join(least, "node")
             .select(F.col("hub").alias("node"), F.least("node", "least").alias("hub")).distinct())
    least = outer.groupBy("node").agg(F.min("hub").alias("least"))
    inner = outer.join(least, "node")
    moved = inner.where("hub > least").select(F.col("hub").alias("node"), F.col("least").alias("hub"))
    return least.select("node", F.col("least").alias("hub")).unionByName(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``node``, ``hub``).

    The component is its smallest node. Nodes are compared by their own type's
    order; links to a null or to the node itself count for nothing. An empty
    table gives an empty result. Work per round is a few joins and aggregates
    over the links, and each round's links are checkpointed. Nodes linked to
    many others are combined before the shuffle or split by Spark's skew joins.
    """
    pairs = checkpointed(links.where("node <> hub").select(
        F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")).distinct())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "hub"))).first()
        if state == before or not state[0]:
            break
        before, pairs = state, checkpointed(_stars(pairs))
    return pairs.unionByName(pairs.select(F.col("hub").alias("node"), "hub").distinct()).select("node", F.col("hub").alias("component"))
