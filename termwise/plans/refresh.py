"""Keeping the roster current after a batch of enrollment changes.

Every rule of the roster reads one student's records only, so students without a
change keep the rows they have. The others are computed again from their own
records and take the place of their old rows in a new version of the table.

Where the plain report stops because a lookup finds several values, this job goes
on: it leaves out the student and lists them with the lookup.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..operators.relational import bounded_broadcast
from ..sources.sinks import checkpointed, current_version, output_root, write_atomically
from .classify import several_values
from .merge import apply_changes, clean_changes
from .roster import ReportRun, roster_inputs, roster_rows


def split_roster(run: ReportRun) -> tuple[DataFrame, DataFrame]:
    """The roster without the students for whom a lookup finds several values, and
    those students (``pidm``, ``lookup``)."""
    rows = roster_inputs(run).withColumn("__several", several_values(run.cfg))
    student = Window.partitionBy("pidm")
    rows = rows.withColumn("__left_out", F.max("__several").over(student))
    left_out = rows.where(F.col("__several").isNotNull()).select("pidm", F.col("__several").alias("lookup")).distinct()
    return roster_rows(rows.where(F.col("__left_out").isNull()), run.cfg), left_out


def refreshed(run: ReportRun, roster: DataFrame, left_out: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last roster and its left-out students, brought up to date with ``changes``,
    a part of the enrollment change feed. ``run`` reads the enrollments before them."""
    cleaned = clean_changes(changes)
    changed = bounded_broadcast(checkpointed(cleaned.select(F.col("enr_pidm").alias("pidm")).distinct()))
    theirs = run.src.of_students(changed)
    theirs = theirs.with_tables(enrollments=apply_changes(theirs.enrollments, cleaned))
    new_roster, new_left_out = split_roster(replace(run, src=theirs))
    return (roster.join(changed, "pidm", "left_anti").unionByName(new_roster),
            left_out.join(changed, "pidm", "left_anti").unionByName(new_left_out))


def run_roster_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply the change feed to the last roster and publish the result in its place.

    The roster of an extract folder is computed in full the first time. Students
    left out are published beside it as ``left_out``, before the roster that lacks them."""
    run = ReportRun.open(spark, base_dir, cfg)
    root = f"{(out_dir or output_root(spark)).rstrip('/')}/current_roster/{hashlib.sha1(base_dir.encode()).hexdigest()[:12]}"

    def publish(roster: DataFrame, left_out: DataFrame) -> DataFrame:
        write_atomically(left_out, f"{root}/left_out")
        return spark.read.parquet(write_atomically(roster, f"{root}/roster"))

    if current_version(spark, f"{root}/roster") is None:
        publish(*split_roster(run))
    last = [spark.read.parquet(current_version(spark, f"{root}/{name}")) for name in ("roster", "left_out")]
    return publish(*refreshed(run, *last, run.src.enrollment_updates))
