"""Applying the enrollment change feed: upserts and deletes by enrollment key,
each change once, in change order.

The merge never replays changes one by one. Per key it needs only the last
change, whether any delete came before it, and the key's current row, all of
which are grouped aggregates. Keys the feed does not touch pass through
untouched (repeats included) via an anti join, so the cost is one pass over
the table plus work proportional to the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import checkpointed, output_root, write_atomically
from ..sources.tables import SCHEMAS, Sources

KEY = ("enr_pidm", "enr_term_code", "enr_program_code")
CHANGED = ("enr_level_code", "enr_hours_bill", "enr_campus_code", "enr_partnership_type")
# Columns an upsert keeps from the key's current row.
KEPT = ("enr_term_desc", "enr_category_code", "enr_nds_code", "enr_degree_code", "enr_program_desc",
        "enr_major_desc", "enr_advisor", "enr_college_code")
ENROLLMENT_COLUMNS = tuple(f.name for f in SCHEMAS["enrollments"].fields)


def clean_changes(updates: DataFrame) -> DataFrame:
    """One row per change number, upserts and deletes only, op normalised to U/D."""
    op = F.upper(F.col("upd_op"))
    return (updates.dropDuplicates(["upd_id"]).withColumn("op", op)
            .where(F.col("op").isin("U", "D")).drop("upd_op"))


def net_changes(changes: DataFrame) -> DataFrame:
    """Per key: the last change (by change number) and whether any delete
    preceded it. After a delete a later upsert starts from an empty key."""
    last = F.max_by(F.struct("op", "upd_id", "upd_ts", *CHANGED), F.col("upd_id"))
    return changes.groupBy(*KEY).agg(last.alias("last"), F.max((F.col("op") == "D").cast("int")).alias("any_d"))


def join_net_changes(parts: DataFrame) -> DataFrame:
    """Net changes of several parts of a feed, in whatever order they arrived."""
    return parts.groupBy(*KEY).agg(
        F.max_by("last", F.col("last.upd_id")).alias("last"), F.max("any_d").alias("any_d"))


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after applying ``changes`` (already cleaned) in change order."""
    return apply_net_changes(table, net_changes(changes))


def apply_net_changes(table: DataFrame, net: DataFrame) -> DataFrame:
    touched = net.select(*KEY)
    unchanged = table.join(touched, list(KEY), "left_anti")
    current = (table.join(touched, list(KEY), "left_semi")
               .groupBy(*KEY).agg(F.max(F.struct("enr_activity_ts", *KEPT)).alias("cur")))
    ups = net.where(F.col("last.op") == "U").join(current, list(KEY), "left")
    from_current = F.col("any_d") == 0
    cols = {k: F.col(k) for k in KEY}
    cols.update({c: F.col(f"last.{c}") for c in CHANGED})
    cols.update({c: F.when(from_current, F.col(f"cur.{c}")) for c in KEPT})
    cols["enr_activity_ts"] = F.col("last.upd_ts")
    upserted = ups.select(*[cols[c].alias(c) for c in ENROLLMENT_COLUMNS])
    return unchanged.select(*ENROLLMENT_COLUMNS).unionByName(upserted)


def merged_enrollments(src: Sources) -> DataFrame:
    return apply_changes(src.enrollments, clean_changes(src.enrollment_updates))


def run_enrollment_merge_updates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed and publish the result as a new version of the
    merged enrollments table (readers see the old or the new table, never a
    half-applied one); returns the table as read back."""
    root = (out_dir or output_root(spark)).rstrip("/")
    src = Sources(spark, base_dir)
    # The table is split by these keys and joined with them, so they are computed once.
    net = checkpointed(net_changes(clean_changes(src.enrollment_updates)))
    path = write_atomically(apply_net_changes(src.enrollments, net), f"{root}/enrollments_merged")
    return spark.read.parquet(path)
