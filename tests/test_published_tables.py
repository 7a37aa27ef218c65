"""Publishing a table twice never shows its readers two copies."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from termwise.plans import merge, quality, report, snapshots
from termwise.sources.sinks import current_version, superseded_versions, write_atomically

JOBS = {
    "student_roster": (lambda s, base, out: report.publish_student_roster(s, base, out_dir=out), "student_roster"),
    "enrollments_merged": (merge.run_enrollment_merge_updates, "enrollments_merged"),
    "clean enrollments": (quality.run_enrollment_quarantine, "clean/enrollments"),
    "quarantined enrollments": (quality.run_enrollment_quarantine, "quarantine/enrollments"),
    "clean registrations": (quality.run_registration_quarantine, "clean/registrations"),
    "roster snapshot": (snapshots.run_roster_snapshot_export, "snapshot_date=2021-04-15"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_second_run_leaves_one_copy(spark, data_root, name):
    job, table = JOBS[name]
    base, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="termwise-twice-")
    counts = []
    for _ in range(2):
        job(spark, base, out)
        counts.append(spark.read.parquet(current_version(spark, f"{out}/{table}")).count())
    assert counts[0] == counts[1]
    # A reader of the folder itself finds no table there, rather than both versions.
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{out}/{table}")
    assert len(superseded_versions(spark, f"{out}/{table}")) == 1


def test_view_follows_the_roster(spark, data_root):
    base, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="termwise-view-")
    for _ in range(2):
        n = report.publish_student_roster(spark, base, out_dir=out, view="roster_for_test").count()
        assert spark.table("roster_for_test").count() == n > 0


def test_superseded_versions_keep_the_latest(spark, tmp_path):
    table = str(tmp_path / "t")
    made = [write_atomically(spark.range(n), table) for n in range(4)]
    assert superseded_versions(spark, table, keep=2) == made[:2]
    assert current_version(spark, table) == made[-1]
