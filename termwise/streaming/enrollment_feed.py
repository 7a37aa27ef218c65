"""The enrollment change feed applied continuously to the enrollments table.

The base table is never rewritten, and no batch reads it. Each micro-batch
stores what its changes amount to: per key, the last change and whether any
delete was among them. Such parts can be joined in any order, so changes may
arrive late or twice. The current table is the base with all parts applied, when
it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.merge import apply_net_changes, clean_changes, join_net_changes, net_changes
from ..sources.tables import SCHEMAS, Sources
from .feeds import BatchStore, feed_path, job_folder, read_feed, run_to_end


def run_enrollment_merge_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the change feed into the enrollments table; return the current table."""
    src = source or feed_path(base_dir, "enrollment_updates")
    folder = job_folder(spark, "enrollment_merge", src, out_dir)
    schema = net_changes(clean_changes(spark.createDataFrame([], SCHEMAS["enrollment_updates"]))).schema
    changes = BatchStore(spark, f"{folder}/changes", schema, combine=join_net_changes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes.write(net_changes(clean_changes(batch)), batch_id)

    run_to_end(read_feed(spark, src, "enrollment_updates", max_files), f"{folder}/_checkpoint", handle)
    return apply_net_changes(Sources(spark, base_dir).enrollments, changes.read())
