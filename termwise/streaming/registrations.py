"""Streaming jobs over the registration feed: exactly-once landing without
redelivered copies, per-course demand counts, the flagged-course list,
a lateness monitor and watermarked daily activity counts.

Each job reads the feed with Structured Streaming, keeps its progress in a
checkpoint folder, and returns the maintained table as read back after all
currently available input has been processed. Calling a job again resumes
from its checkpoint, so rows are never counted twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import course_is
from ..plans.courses import add_counts, course_keys, demand, student_counts
from ..sources.sinks import current_version, version_path, write_once
from ..sources.tables import SCHEMAS
from .feeds import BatchStore, feed_path, job_folder, read_feed, run_to_end

REG_SCHEMA = SCHEMAS["registrations"]
LATE_SCHEMA = T.StructType(REG_SCHEMA.fields + [T.StructField("missed_watermark", T.TimestampNTZType())])


def _source(base_dir: str, source: str | None) -> str:
    return source or feed_path(base_dir, "registrations")


def store_distinct(spark: SparkSession, src: str, folder: str, max_files: int | None, store: BatchStore,
                   reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Store each distinct registration row once, or what ``reduce`` makes of each
    batch's new rows, and return what the store then holds.

    Redelivered copies are dropped by the stream's own deduplication state
    (all ten columns, NULLs equal), kept in the checkpoint with the progress;
    a replayed batch recomputes the same rows and finds its folder published.
    """
    stream = read_feed(spark, src, "registrations", max_files).dropDuplicates()
    run_to_end(stream, f"{folder}/_checkpoint", lambda batch, batch_id: store.write(reduce(batch), batch_id))
    return store.read()


def _totals_store(spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame],
                  combine: Callable[[DataFrame], DataFrame]) -> BatchStore:
    return BatchStore(spark, path, reduce(spark.createDataFrame([], REG_SCHEMA)).schema, combine=combine)


def run_registration_stream_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  source: str | None = None, max_files: int | None = None) -> DataFrame:
    """The registration feed landed without redelivered copies."""
    src = _source(base_dir, source)
    folder = job_folder(spark, "registration_dedup", src, out_dir)
    return store_distinct(spark, src, folder, max_files, BatchStore(spark, f"{folder}/rows", REG_SCHEMA))


def run_registration_stream_course_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                          source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-course, per-term demand kept current as registrations arrive: each batch
    adds its counts per course and student, and reads no earlier registration."""
    src = _source(base_dir, source)
    folder = job_folder(spark, "registration_course_counts", src, out_dir)

    def counts(rows: DataFrame) -> DataFrame:
        return student_counts(rows, course_keys())

    return demand(store_distinct(spark, src, folder, max_files, _totals_store(spark, f"{folder}/counts", counts, add_counts), counts))


def _ntz(value: _dt.datetime | None):
    """A zone-less timestamp literal, independent of the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def lateness_by_load_day(rows: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Rows, rows later than the threshold, and the largest lag in days per load day."""
    # Wall-clock difference of two zone-less timestamps, independent of the session time zone.
    lag_days = F.expr("timestampdiff(MICROSECOND, reg_activity_ts, reg_loaded_ts)").cast("double") / 86400e6
    return rows.groupBy(F.to_date("reg_loaded_ts").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(lag_days > late_after_days).alias("late_rows"), F.max(lag_days).alias("max_lag_days"))


def run_registration_lateness_monitor(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                      source: str | None = None, max_files: int | None = None) -> DataFrame:
    """How late registration events reach the extract, per load day, over distinct rows."""
    src = _source(base_dir, source)
    folder = job_folder(spark, "registration_lateness", src, out_dir)

    def add(days: DataFrame) -> DataFrame:
        return days.groupBy("load_date").agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"), F.max("max_lag_days").alias("max_lag_days"))

    store = _totals_store(spark, f"{folder}/monitor", lateness_by_load_day, add)
    return store_distinct(spark, src, folder, max_files, store, lateness_by_load_day)


def run_course_flag_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           source: str | None = None, max_files: int | None = None,
                           term: int = 202130, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Students registered in the flagged course this term and when each was
    first seen: a streaming min-aggregation whose state lives in the checkpoint;
    each batch publishes the complete (small) result."""
    src = _source(base_dir, source)
    folder = job_folder(spark, f"course_flag_{term}", src, out_dir)
    out = f"{folder}/flagged"
    stream = read_feed(spark, src, "registrations", max_files)
    hit = ((F.col("reg_term_code") == term)
           & course_is("reg_crse_subj_code", "reg_crse_numb", cfg.flag_course)
           & (F.col("reg_crse_status_code") == cfg.flag_status))
    flagged = stream.where(hit).groupBy(F.col("reg_pidm").alias("pidm")).agg(
        F.min("reg_loaded_ts").alias("first_loaded"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, version_path(out, batch_id))

    run_to_end(flagged, f"{folder}/_checkpoint", publish, output_mode="complete")
    schema = T.StructType([T.StructField("pidm", T.LongType()), T.StructField("first_loaded", T.TimestampNTZType())])
    current = current_version(spark, out)
    return spark.read.parquet(current) if current else spark.createDataFrame([], schema)


def _daily_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.to_date("reg_activity_ts").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("registrations"), F.max("reg_loaded_ts").alias("loaded"))


def _add_daily_counts(days: DataFrame) -> DataFrame:
    return days.groupBy("activity_date").agg(F.sum("registrations").alias("registrations"), F.max("loaded").alias("loaded"))


def run_late_registration_windows(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  source: str | None = None, max_files: int | None = None,
                                  delay_days: int = 30) -> DataFrame:
    """Daily registration counts by activity date, closed by a watermark.

    The watermark trails the time a row was loaded by ``delay_days``. A row whose
    activity date had closed by the time it was loaded is set aside in ``late``
    (with the watermark it missed) instead of changing a published count; the
    others are counted per day. This depends on the row alone, not on how the
    feed is cut into files or batches. Returns activity_date, registrations and
    closed (the day ends before the watermark of the latest row).
    """
    src = _source(base_dir, source)
    folder = job_folder(spark, "late_registration_windows", src, out_dir)
    on_time = _totals_store(spark, f"{folder}/daily", _daily_counts, _add_daily_counts)
    late = BatchStore(spark, f"{folder}/late", LATE_SCHEMA)

    def day_end(column: str):
        return F.date_add(F.to_date(column), 1).cast("timestamp_ntz")

    def handle(batch: DataFrame, batch_id: int) -> None:
        watermark = F.col("reg_loaded_ts") - F.expr(f"interval {delay_days} days")
        tagged = (batch.withColumn("missed_watermark", watermark)
                  .withColumn("__late", F.coalesce(day_end("reg_activity_ts") <= F.col("missed_watermark"), F.lit(False))))
        late.write(tagged.where("__late"), batch_id)
        on_time.write(_daily_counts(tagged.where(~F.col("__late"))), batch_id)

    run_to_end(read_feed(spark, src, "registrations", max_files), f"{folder}/_checkpoint", handle)
    counts = on_time.read()
    loaded = counts.agg(F.max("loaded")).union(late.read().agg(F.max("reg_loaded_ts"))).agg(F.max("max(loaded)")).first()[0]
    watermark = None if loaded is None else loaded - _dt.timedelta(days=delay_days)
    closed = F.coalesce(day_end("activity_date") <= _ntz(watermark), F.lit(False))
    return counts.select("activity_date", "registrations", closed.alias("closed"))


def set_aside_registrations(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            source: str | None = None) -> DataFrame:
    """Rows the daily windows set aside as too late, with the watermark they missed."""
    src = _source(base_dir, source)
    folder = job_folder(spark, "late_registration_windows", src, out_dir)
    return BatchStore(spark, f"{folder}/late", LATE_SCHEMA).read()
