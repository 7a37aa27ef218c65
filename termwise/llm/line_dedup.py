"""Removes passages that repeat across documents, by windows of three lines.

Overlapping windows of consecutive lines are hashed and counted over all
documents. The first occurrence of a repeated window stays, in order of
document id; the lines that later ones cover are merged and removed. Counts are
combined before they are shuffled, so a passage that many documents share is
one row for each task; only windows that repeat are looked up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.shared import free_name, let, read_table
from termwise.sources.sinks import checkpointed

WINDOW = 3
#: Up to so many removed lines, their numbers are sent to the texts; beyond, both are shuffled.
_BROADCAST_LINES = 1_000_000


def _windows(lines: Column) -> Column:
    """(start, hash) of each window that has any text; a line counts without its outer blanks."""
    def of(trimmed: Column) -> Column:
        starts = F.when(F.size(trimmed) >= WINDOW, F.sequence(F.lit(0), F.size(trimmed) - WINDOW)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(at.alias("start"), F.array_join(F.slice(trimmed, at + 1, WINDOW), "\n").alias("body")))

    windows = let(F.transform(lines, lambda line: F.trim(line)), of)
    return F.transform(F.filter(windows, lambda w: F.length(w.body) >= WINDOW),
                       lambda w: F.struct(w.start.alias("start"), F.unhex(F.md5(w.body.cast("binary"))).alias("hash")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines of repeated passages removed from the text, and
    the count of removed lines in a last column ``removed_lines``.

    Documents are ordered by id (null first), then by a hash of their text.
    Rows with the same id and text count as one document and stay equal. A
    passage that overlaps its own first occurrence loses only the lines beyond
    it. Documents of fewer than three lines have no window and stay as they
    are, as do null and empty texts. A document can lose all its lines; its
    text is then empty.
    """
    lines = F.split(F.col(text_col), "\n", -1)
    document = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    seen = (docs.where(F.col(text_col).contains("\n")).select(document.alias("document"), F.explode(_windows(lines)).alias("window"))
            .select("document", "window.start", "window.hash"))
    occurrence = F.struct("document", "start")
    first = (seen.groupBy("hash").agg(F.min(occurrence).alias("first"), F.max(occurrence).alias("last"))
             .where("first < last").select("hash", "first"))
    later = seen.join(first, "hash").where(F.struct("document", "start") > F.col("first"))
    own = F.when(F.col("first.document") == F.col("document"), F.col("first.start") + WINDOW).otherwise(0)
    covered = (later.select("document", F.explode(F.sequence(F.lit(0), F.lit(WINDOW - 1))).alias("k"), "start", own.alias("own"))
               .where("start + k >= own").groupBy("document").agg(F.collect_set(F.col("start") + F.col("k")).alias("gone")))
    key, gone, count = (free_name(docs, n) for n in ("document", "gone", "removed_lines"))
    covered = covered.select(F.col("document").alias(key), F.col("gone").alias(gone))
    covered = checkpointed(covered)
    if covered.agg(F.coalesce(F.sum(F.size(gone)), F.lit(0))).first()[0] <= _BROADCAST_LINES:
        covered = F.broadcast(covered)
    marked = docs.join(covered, F.col(key).eqNullSafe(document), "left")
    kept = let(lines, lambda all_lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), gone), lambda at: F.get(all_lines, at)))
    return (marked.withColumn(text_col, F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .withColumn(count, F.coalesce(F.size(gone), F.lit(0))).select(*docs.columns, count))


def run_repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages an earlier document already has."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
