"""Snapshots publish exactly the roster, once per date; run diffs are exact."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from termwise.config import DEFAULT_CONFIG
from termwise.plans import snapshots
from termwise.plans.report import run_student_roster
from termwise.sources.tables import SCHEMAS
from termwise.sqlref import reference_sql

from .oracle import assert_same


def test_empty_snapshot_is_readable(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="termwise-snap-")
    empty = run_student_roster(spark, base).limit(0)
    back = snapshots.write_snapshot(empty, folder, dt.date(2021, 4, 15))
    assert back.count() == 0
    assert len(back.columns) == 27


def test_changes_between_runs_brute_force(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    before = DEFAULT_CONFIG.with_(as_of=dt.date(2021, 1, 15))
    old = run_student_roster(spark, base, before).collect()
    new = run_student_roster(spark, base).collect()
    cols = old[0].__fields__ if old else new[0].__fields__

    def by_pidm(rs):
        out = {}
        for r in rs:
            out.setdefault(r.pidm, set()).add(tuple(r))
        return out

    o, n = by_pidm(old), by_pidm(new)
    want = {}
    for p in set(o) | set(n):
        if p not in o:
            want[p] = ("added", ())
        elif p not in n:
            want[p] = ("removed", ())
        elif o[p] != n[p]:
            changed = tuple(c for i, c in enumerate(cols) if c != "pidm"
                            and {r[i] for r in o[p]} != {r[i] for r in n[p]})
            want[p] = ("changed", changed)
    got = {r.pidm: (r.change, tuple(r.changed_columns))
           for r in snapshots.run_roster_changes_between_runs(spark, base).collect()}
    assert got == want


def test_rerun_after_a_stopped_write_gives_one_copy(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="termwise-snap-")
    roster = run_student_roster(spark, base)
    # A write that stopped part way leaves only an unpublished staging folder.
    roster.limit(5).write.parquet(f"{folder}/_staging/stopped-run")
    assert not os.path.exists(f"{folder}/snapshot_date=2021-04-15")
    back = snapshots.run_roster_snapshot_export(spark, base, folder)
    n = roster.count()
    assert back.count() == n
    assert snapshots.read_snapshots(spark, folder).count() == n


def test_damaged_files_are_never_published(spark, data_root, monkeypatch):
    folder = tempfile.mkdtemp(prefix="termwise-snap-")
    roster = run_student_roster(spark, os.path.join(data_root, "sf0.001"))
    reader = snapshots._reader

    class Damaged:
        def __init__(self, *args):
            self.inner = reader(*args)

        def load(self, path):
            return self.inner.load(path).limit(3)

    monkeypatch.setattr(snapshots, "_reader", Damaged)
    with pytest.raises(RuntimeError, match="do not hold the roster"):
        snapshots.write_snapshot(roster, folder, dt.date(2021, 4, 15))
    assert not os.path.exists(f"{folder}/snapshot_date=2021-04-15")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert assert_same(snapshots.run_roster_snapshot_history(spark, base), base, reference_sql("roster_snapshot_history"))


def test_history_gives_back_every_snapshot(spark, data_root):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "roster_snapshots.parquet"))
    history = snapshots.snapshot_history(stored).collect()
    by_date = {}
    for row in stored.collect():
        by_date.setdefault(row.snapshot_date, set()).add(tuple(row)[1:])
    for date, want in by_date.items():
        valid = [tuple(r)[:-3] for r in history if r.valid_from <= date and (r.valid_to is None or r.valid_to > date)]
        assert len(valid) == len(want) and set(valid) == want
