"""Deals documents into shards that all hold the same mixture of sources.

The rows of each source are put in a random but repeatable order. A row's rank
there, as a fraction of the source's size, is its place in the common order, so
all sources are spread evenly over it, and equal cuts of it hold equal shares of
each. Ranks are counted within small ranges and shifted by the sizes of the
ranges before them, so neither a large source nor the whole order has to be
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termwise.llm.shared import free_name, read_table, text_or_empty

#: Rows in a range, as long as that takes no more than 2 ** _MOST ranges.
_ROWS, _MOST = 2000, 16


def _before(n: str, *, order: str, within: list[str]) -> Column:
    """Sum of ``n`` over the ranges before this one; there are at most 2 ** _MOST in each window."""
    return F.coalesce(F.sum(n).over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def interleave(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", source_col: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` with last columns ``shard`` (from 0) and ``slot`` (from 0 in each
    shard), with more underscores in front where a name is taken.

    Shards differ by one row at most, and hold of each source its share to
    within a row or two. The order depends on ids, sources and ``seed`` only;
    rows that repeat an id are told apart by their other columns, and fully
    equal rows are interchangeable. Rows without a source are one source. With
    fewer rows than shards, some shards are empty.
    """
    rows = docs.count()
    bits = min(_MOST, (rows // _ROWS).bit_length())
    own = {k: free_name(docs, f"order_{k}") for k in ("draw", "range", "place", "rest", "source")}
    shard, slot = free_name(docs, "shard"), free_name(docs, "slot")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 1)
    drawn = docs.withColumns({own["draw"]: draw, own["range"]: F.shiftright(draw, 63 - bits).cast("int") if bits else F.lit(0),
                              own["source"]: F.struct(F.col(source_col).alias("name"))})
    sizes = drawn.groupBy(own["source"], own["range"]).agg(F.count("*").alias("n"))
    sizes = sizes.select(F.col(own["source"]).alias("of"), F.col(own["range"]).alias("at"),
                         _before("n", order=own["range"], within=[own["source"]]).alias("before"), F.sum("n").over(Window.partitionBy(own["source"])).alias("total"))
    rest = F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"])
    local = F.row_number().over(Window.partitionBy(own["source"], own["range"]).orderBy(own["draw"], own["rest"]))
    placed = (drawn.withColumn(own["rest"], rest).withColumn(own["draw"], F.struct(own["draw"], local.alias("rank")))
              .join(sizes, (F.col(own["source"]) == F.col("of")) & (F.col(own["range"]) == F.col("at")))
              .withColumn(own["place"], (F.col("before") + F.col(own["draw"]).rank - 0.5) / F.col("total"))
              .select(*docs.columns, own["place"], own["source"], F.floor(F.col(own["place"]) * (1 << bits)).cast("int").alias(own["range"])))
    # The common order: where ranges start follows from the sizes of the sources' ranks alone.
    counts = placed.groupBy(own["range"]).agg(F.count("*").alias("n"))
    starts = counts.select(F.col(own["range"]).alias("at"), _before("n", order=own["range"], within=[F.lit(0)]).alias("start"))
    position = F.col("start") + F.row_number().over(Window.partitionBy(own["range"]).orderBy(own["place"], own["source"])) - 1
    joined = placed.join(starts, F.col(own["range"]) == F.col("at")).withColumn(own["place"], position)
    exact = F.expr(f"(`{own['place']}` * {shards}) div {max(rows, 1)}")
    return joined.withColumn(shard, exact.cast("int")).select(
        *docs.columns, shard, (F.col(own["place"]) - F.expr(f"(`{shard}` * {rows} + {shards - 1}) div {shards}")).alias(slot))


def run_mixture_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document in eight shards of equal counts of rows."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text_or_empty("text")) + F.lit(1)).cast("long").alias("size"), F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"))
    return interleave(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                                   F.lit(None).cast("int").alias("grown_shard"))
