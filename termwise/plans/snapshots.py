"""Dated roster snapshots for the BI tool, their history per student, and the
difference between two runs of the roster.

A snapshot is a published table of its own, ``snapshot_date=YYYY-MM-DD``. A new
version is compared with the computed roster while it is still in a staging folder,
and published with one rename, so readers of a date always find one complete
snapshot; rerunning a date adds a version to that date only.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, ReportConfig
from ..operators.relational import bounded_broadcast
from ..sources.sinks import commit_folder, current_version, next_version, output_root
from ..sources.tables import table_path
from .report import run_student_roster
from .roster import ROSTER_COLUMNS, ReportRun, roster_inputs, roster_rows


def _checksum() -> list[Column]:
    """Row count and order-independent sum of row hashes."""
    row = F.xxhash64(*[F.col(c) for c in ROSTER_COLUMNS]).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row), F.lit(0)).alias("hash")]


# Text export keeps values exactly: blanks around codes matter to the rules.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _writer(df: DataFrame, fmt: str):
    w = df.write.mode("errorifexists").format(fmt)
    return w.options(**CSV_OPTIONS) if fmt == "csv" else w


def _reader(spark, schema, fmt: str):
    r = spark.read.schema(schema).format(fmt)
    return r.options(**CSV_OPTIONS) if fmt == "csv" else r


def write_snapshot(roster: DataFrame, folder: str, snapshot_date: _dt.date, fmt: str = "parquet") -> DataFrame:
    """Publish ``roster`` as the current snapshot of ``snapshot_date`` and return
    it as read back. The staged files are first compared with the roster as it
    was computed; if they differ, nothing is published. ``fmt`` is ``parquet`` or
    ``csv`` (with a header line, for BI tools that load text files)."""
    spark, rows = roster.sparkSession, roster.select(*ROSTER_COLUMNS)
    staged = f"{folder.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    computed = Observation()
    _writer(rows.observe(computed, *_checksum()), fmt).save(staged)
    found = _reader(spark, rows.schema, fmt).load(staged).agg(*_checksum()).first().asDict()
    if found != computed.get:
        raise RuntimeError(f"the files in {staged} do not hold the roster: {found} != {computed.get}")
    final = next_version(spark, f"{folder.rstrip('/')}/snapshot_date={snapshot_date.isoformat()}")
    commit_folder(spark, staged, final)
    back = _reader(spark, rows.schema, fmt).load(final)
    return back.select(F.lit(snapshot_date).cast(T.DateType()).alias("snapshot_date"), *ROSTER_COLUMNS)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The current snapshot of every date, as Parquet was written."""
    dates = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = dates.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(dates)
    names = sorted(f.getPath().getName() for f in files if f.getPath().getName().startswith("snapshot_date="))
    current = [v for v in (current_version(spark, f"{folder.rstrip('/')}/{name}") for name in names) if v]
    date = F.regexp_extract("_metadata.file_path", "/snapshot_date=([0-9-]+)/", 1).cast("date")
    return spark.read.parquet(*current).select(date.alias("snapshot_date"), *ROSTER_COLUMNS)


def run_roster_snapshot_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               cfg: ReportConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Compute the roster for ``cfg.as_of`` and publish it as that date's snapshot."""
    as_of = cfg.as_of or _dt.date.today()
    folder = (out_dir or output_root(spark) + "/roster_snapshots")
    return write_snapshot(run_student_roster(spark, base_dir, cfg), folder, as_of, fmt)


def _per_student(roster: DataFrame) -> DataFrame:
    """Per pidm: the sorted set of its roster rows."""
    cols = [c for c in ROSTER_COLUMNS if c != "pidm"]
    return roster.groupBy("pidm").agg(F.array_sort(F.collect_set(F.struct(*cols))).alias("__rows"))


def _values(rows: str, column: str) -> Column:
    """The sorted set of a column's values in a student's rows; NULL counts as a value."""
    return F.array_sort(F.array_distinct(F.transform(F.col(rows), lambda row: row[column])))


def roster_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Students added, removed, or with changed roster rows between two runs,
    with the names of the columns whose values changed."""
    cols = [c for c in ROSTER_COLUMNS if c != "pidm"]
    b = _per_student(before).alias("b")
    a = _per_student(after).alias("a")
    joined = b.join(a, F.col("b.pidm") == F.col("a.pidm"), "full")
    pidm = F.coalesce(F.col("b.pidm"), F.col("a.pidm"))
    change = (F.when(F.col("b.pidm").isNull(), "added").when(F.col("a.pidm").isNull(), "removed")
              .when(F.col("b.__rows") != F.col("a.__rows"), "changed"))
    diffs = F.filter(F.array(*[F.when(~_values("b.__rows", c).eqNullSafe(_values("a.__rows", c)), F.lit(c)) for c in cols]),
                     lambda x: x.isNotNull())
    out = joined.select(pidm.alias("pidm"), change.alias("change"),
                        F.when(change == "changed", diffs).otherwise(F.array().cast("array<string>"))
                        .alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


def run_roster_changes_between_runs(spark: SparkSession, base_dir: str,
                                    before: _dt.date = _dt.date(2021, 1, 15),
                                    after: _dt.date = _dt.date(2021, 4, 15),
                                    cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Changes of the roster from the run as of ``before`` to the run as of ``after``.

    Where the roster itself stops because a lookup finds several values, this job
    goes on and compares what was found: one student with two programs in a past
    term does not hide everyone's changes."""
    def roster(as_of: _dt.date) -> DataFrame:
        run = ReportRun.open(spark, base_dir, cfg.with_(as_of=as_of))
        return roster_rows(roster_inputs(run), run.cfg, describe_several=True)

    return roster_changes(roster(before), roster(after))


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Versions of each student's roster rows: the rows, ``valid_from``, ``valid_to`` and ``is_current``.

    A version lasts over consecutive snapshot dates on which the student has the
    same set of rows. ``valid_to`` is the first snapshot date after it, NULL for
    a version that the last snapshot still has. A student who is missing from a
    snapshot starts a new version on return.
    """
    # One row per snapshot date: a calendar-sized window, safe in one task.
    calendar = Window.orderBy("snapshot_date")
    dates = snapshots.where(F.col("snapshot_date").isNotNull()).select("snapshot_date").distinct().select(
        "snapshot_date", F.lag("snapshot_date").over(calendar).alias("__before"),
        F.lead("snapshot_date").over(calendar).alias("__after"))
    cols = [c for c in ROSTER_COLUMNS if c != "pidm"]
    states = (snapshots.groupBy("pidm", "snapshot_date").agg(F.array_sort(F.collect_set(F.struct(*cols))).alias("__rows"))
              .join(bounded_broadcast(dates), "snapshot_date"))
    student = Window.partitionBy("pidm").orderBy("snapshot_date")
    unchanged = ((F.lag("snapshot_date").over(student) == F.col("__before"))
                 & (F.lag("__rows").over(student) == F.col("__rows")))
    started = states.withColumn("__start", F.when(~F.coalesce(unchanged, F.lit(False)), F.col("snapshot_date")))
    versions = (started.withColumn("valid_from", F.last("__start", ignorenulls=True).over(student))
                .groupBy("pidm", "valid_from")
                .agg(F.max(F.struct("snapshot_date", "__after")).alias("__last"), F.first("__rows").alias("__rows")))
    return (versions.select("pidm", F.explode("__rows").alias("__row"), "valid_from", F.col("__last.__after").alias("valid_to"))
            .select("pidm", "__row.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
            .select(*ROSTER_COLUMNS, "valid_from", "valid_to", "is_current"))


def run_roster_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History of the stored roster snapshots."""
    return snapshot_history(spark.read.parquet(table_path(base_dir, "roster_snapshots")))
