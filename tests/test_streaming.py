"""Streaming jobs survive stops, restarts and redelivered files, and end equal
to the same computation over the whole table."""

import itertools
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.plans.courses import course_demand_by_term
from termwise.sources.tables import Sources
from termwise.streaming import registrations as rs

from .oracle import rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(spark, data_root, request):
    """The registrations of an extract cut into six files in load order,
    released into a watched folder in stages by the tests."""
    base = os.path.join(data_root, request.param)
    table = Sources(spark, base).registrations
    parts = tempfile.mkdtemp(prefix="termwise-feed-parts-")
    (table.repartitionByRange(6, "reg_loaded_ts").sortWithinPartitions("reg_loaded_ts")
     .write.mode("overwrite").parquet(parts + "/all"))
    files = sorted(f for f in os.listdir(parts + "/all") if f.endswith(".parquet"))
    return base, table, parts + "/all", files


_ARRIVALS = itertools.count(1)


def _release(src_dir, watched, names, prefix=""):
    """Copy files into the watched folder with strictly increasing modification
    times: the file source takes new files in that order."""
    for n in names:
        dest = os.path.join(watched, prefix + n)
        shutil.copy(os.path.join(src_dir, n), dest)
        t = 1_700_000_000 + next(_ARRIVALS)
        os.utime(dest, (t, t))


def _run_in_stages(job, spark, feed):
    base, table, parts, files = feed
    watched = tempfile.mkdtemp(prefix="termwise-watched-")
    out = tempfile.mkdtemp(prefix="termwise-stream-out-")
    _release(parts, watched, files[:3])
    job(spark, base, out, source=watched, max_files=1)          # first run, then a stop
    _release(parts, watched, files[3:])
    job(spark, base, out, source=watched, max_files=1)          # restart: only new files
    _release(parts, watched, files[1:2], prefix="again-")       # a redelivered file
    return job(spark, base, out, source=watched, max_files=1)


def test_dedup_lands_each_row_once(spark, feed):
    result = _run_in_stages(rs.run_registration_stream_dedup, spark, feed)
    assert rows(result.collect()) == rows(feed[1].distinct().collect())


def test_course_counts_equal_batch(spark, feed):
    result = _run_in_stages(rs.run_registration_stream_course_counts, spark, feed)
    assert rows(result.collect()) == rows(course_demand_by_term(feed[1]).collect())


def test_lateness_monitor_equals_batch(spark, feed):
    result = _run_in_stages(rs.run_registration_lateness_monitor, spark, feed)
    batch = rs.lateness_by_load_day(feed[1].distinct())
    assert rows(result.collect()) == rows(batch.collect())


def test_course_flag_first_seen(spark, feed):
    result = _run_in_stages(rs.run_course_flag_stream, spark, feed)
    t = feed[1]
    want = (t.where((F.col("reg_term_code") == 202130) & (F.col("reg_crse_subj_code") == "CAR")
                    & (F.col("reg_crse_numb") == "218") & (F.col("reg_crse_status_code") == "RE"))
            .groupBy(F.col("reg_pidm").alias("pidm")).agg(F.min("reg_loaded_ts").alias("first_loaded")))
    assert rows(result.collect()) == rows(want.collect())
    assert result.count() > 0


def test_late_windows_account_for_every_row(spark, feed):
    base, table, parts, files = feed
    watched = tempfile.mkdtemp(prefix="termwise-watched-")
    out = tempfile.mkdtemp(prefix="termwise-stream-out-")
    _release(parts, watched, files[:3])
    rs.run_late_registration_windows(spark, base, out, source=watched, max_files=1)
    _release(parts, watched, files[3:])
    daily = rs.run_late_registration_windows(spark, base, out, source=watched, max_files=1)
    late = rs.set_aside_registrations(spark, base, out, source=watched)
    n_late = late.count()
    counted = daily.agg(F.sum("registrations")).first()[0]
    assert counted + n_late == table.count()
    assert n_late > 0
    assert daily.where("closed").count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrollment_merge_stream_equals_batch_merge(spark, data_root, folder):
    from termwise.plans.merge import merged_enrollments
    from termwise.streaming.enrollment_feed import run_enrollment_merge_stream

    base = os.path.join(data_root, folder)
    src = Sources(spark, base)
    parts = tempfile.mkdtemp(prefix="termwise-updates-parts-")
    (src.enrollment_updates.repartitionByRange(4, "upd_id").sortWithinPartitions("upd_id")
     .write.mode("overwrite").parquet(parts + "/all"))
    files = sorted(f for f in os.listdir(parts + "/all") if f.endswith(".parquet"))
    watched = tempfile.mkdtemp(prefix="termwise-watched-")
    out = tempfile.mkdtemp(prefix="termwise-stream-out-")
    _release(parts + "/all", watched, files[:2])
    run_enrollment_merge_stream(spark, base, out, source=watched, max_files=1)
    _release(parts + "/all", watched, files[2:])
    _release(parts + "/all", watched, files[:1], prefix="again-")
    result = run_enrollment_merge_stream(spark, base, out, source=watched, max_files=1)
    assert rows(result.collect()) == rows(merged_enrollments(src).collect())


def test_store_compaction_keeps_every_row_once(spark, tmp_path):
    from termwise.streaming.feeds import BatchStore
    # Made-up rows, one small batch at a time.
    store = BatchStore(spark, str(tmp_path / "store"), REG_SCHEMA_FOR_TEST, compact_every=2)
    for b in range(7):
        store.write(spark.createDataFrame([(b, f"r{b}")], REG_SCHEMA_FOR_TEST), b)
    store.write(spark.createDataFrame([(4, "r4")], REG_SCHEMA_FOR_TEST), 4)   # a replayed batch
    got = sorted(tuple(r) for r in store.read().collect())
    assert got == [(b, f"r{b}") for b in range(7)]
    assert os.path.isdir(tmp_path / "store" / "_segments" / "upto=6")
    # A later segment holds only what came after the one before it.
    segments = {k: spark.read.parquet(str(tmp_path / "store" / "_segments" / f"upto={k}")).count() for k in (2, 4, 6)}
    assert segments == {2: 3, 4: 2, 6: 2}


def test_segments_hold_added_counts(spark, tmp_path):
    from termwise.streaming.feeds import BatchStore
    # Made-up counts: every batch adds one to the same key.
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    store = BatchStore(spark, str(tmp_path / "store"), schema, compact_every=3, combine=lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert store.read().count() == 0
    for b in range(8):
        store.write(spark.createDataFrame([(1, 1)], schema), b)
    assert [tuple(r) for r in store.read().collect()] == [(1, 8)]
    assert spark.read.parquet(str(tmp_path / "store" / "_segments" / "upto=6")).count() == 1


class Stopped(Exception):
    pass


STEPS = ("before publishing", "after publishing")


@pytest.mark.parametrize("step", STEPS)
@pytest.mark.parametrize("job", [rs.run_registration_stream_dedup, rs.run_registration_stream_course_counts,
                                 rs.run_registration_lateness_monitor, rs.run_late_registration_windows])
def test_stop_in_a_batch_loses_nothing(spark, data_root, monkeypatch, job, step):
    """Stops the second batch at one step of each of its writes in turn; the first restart goes on from there."""
    from termwise.sources import sinks

    base = os.path.join(data_root, "sf0.001")
    table = Sources(spark, base).registrations
    parts, watched, out = (tempfile.mkdtemp(prefix="termwise-stop-") for _ in range(3))
    table.repartitionByRange(3, "reg_loaded_ts").write.mode("overwrite").parquet(parts + "/all")
    files = sorted(f for f in os.listdir(parts + "/all") if f.endswith(".parquet"))
    _release(parts + "/all", watched, files[:1])
    job(spark, base, out, source=watched, max_files=1)
    _release(parts + "/all", watched, files[1:])
    commit = sinks.commit_folder
    for stop_at in (1, 2):
        def stopping(spark_, staged, final, n=itertools.count(1)):
            stop = next(n) == stop_at
            if stop and step != "after publishing":
                raise Stopped(step)
            commit(spark_, staged, final)
            if stop:
                raise Stopped(step)
        monkeypatch.setattr(sinks, "commit_folder", stopping)
        try:
            job(spark, base, out, source=watched, max_files=1)
        except Exception as stopped:
            assert "Stopped" in str(stopped)
        monkeypatch.setattr(sinks, "commit_folder", commit)
    got = job(spark, base, out, source=watched, max_files=1)
    fresh = job(spark, base, tempfile.mkdtemp(prefix="termwise-stop-"), source=parts + "/all")
    assert rows(got.collect()) == rows(fresh.collect()) and got.count() > 0


REG_SCHEMA_FOR_TEST = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_merge_stream_takes_changes_in_any_order(spark, data_root):
    from termwise.plans.merge import merged_enrollments
    from termwise.streaming.enrollment_feed import run_enrollment_merge_stream

    base = os.path.join(data_root, "odd")
    parts = tempfile.mkdtemp(prefix="termwise-updates-parts-")
    Sources(spark, base).enrollment_updates.repartition(6, "upd_ts").write.mode("overwrite").parquet(parts + "/all")
    result = run_enrollment_merge_stream(spark, base, tempfile.mkdtemp(prefix="termwise-stream-out-"), source=parts + "/all", max_files=1)
    assert rows(result.collect()) == rows(merged_enrollments(Sources(spark, base)).collect())
