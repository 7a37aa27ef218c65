"""Data-quality jobs agree with their reference SQL; quarantines lose no row."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from termwise.operators.relational import ROWS_PER_TASK, bounded_tasks
from termwise.plans import quality
from termwise.sources.sinks import current_version
from termwise.sources.tables import STUDENT_KEY, Sources
from termwise.sqlref import reference_sql

from .oracle import assert_same

JOBS = {
    "source_validation": quality.run_source_validation,
    "student_contact_standardized": quality.run_student_contact_standardized,
    "duplicate_enrollment_keys": quality.run_duplicate_enrollment_keys,
    "registration_enrollment_orphans": quality.run_registration_enrollment_orphans,
    "partnership_spelling_audit": quality.run_partnership_spelling_audit,
    "duplicate_student_contacts": quality.run_duplicate_student_contacts,
    "students_by_state_zip": quality.run_students_by_state_zip,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    assert_same(JOBS[name](spark, base), base, reference_sql(name))


@pytest.mark.parametrize("table,runner", [
    ("enrollments", quality.run_enrollment_quarantine),
    ("registrations", quality.run_registration_quarantine),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_is_complete(spark, data_root, table, runner, folder):
    base = os.path.join(data_root, folder)
    out = tempfile.mkdtemp(prefix="termwise-quarantine-")
    bad = runner(spark, base, out)
    assert_same(bad, base, reference_sql(table.rstrip("s") + "_quarantine"))
    clean = spark.read.parquet(current_version(spark, f"{out}/clean/{table}"))
    source = Sources(spark, base).table(table)
    n_clean, n_bad = clean.count(), bad.count()
    assert n_clean + n_bad == source.count()
    assert n_clean == clean.distinct().count()
    # Rerunning replaces the published version instead of adding to it.
    again = runner(spark, base, out)
    assert again.count() == n_bad
    assert spark.read.parquet(current_version(spark, f"{out}/clean/{table}")).count() == n_clean


@pytest.mark.parametrize("table,split", [
    ("enrollments", quality.split_enrollments),
    ("registrations", quality.split_registrations),
])
def test_quarantine_tasks_are_bounded_whatever_the_session_sets(spark, data_root, table, split):
    # Made-up rows of as many students, all clean but for the copy of the first.
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    key, n = STUDENT_KEY[table], 2 * ROWS_PER_TASK
    students = spark.range(n).select(F.col("id").alias("stu_pidm"))
    row = src.table(table).dropna().limit(1)
    rows = spark.range(-1, n).crossJoin(row).withColumn(key, F.greatest("id", F.lit(0))).drop("id")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        clean, bad = split(src.with_tables(students=students, **{table: rows}))
        sizes = [r["count"] for r in clean.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == n and max(sizes) < 1.1 * ROWS_PER_TASK
        assert [(r[0], r.reason) for r in bad.collect()] == [(0, "repeated_row")]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_large_tables_are_dealt_without_a_sort(spark):
    assert bounded_tasks(spark.range(150), rows=1) == 150
    assert bounded_tasks(spark.range(1000), rows=1) == 200


def test_load_fails_on_a_retyped_column(spark, data_root):
    from termwise.sources.tables import SchemaMismatch
    base = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="termwise-retyped-")
    for name in ("term_calendar", "students"):
        df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        if name == "term_calendar":
            df = df.withColumn("term_code", F.col("term_code").cast("string"))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match="term_code is string"):
        quality.run_source_validation(spark, folder)
