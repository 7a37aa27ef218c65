"""The change-feed merge agrees with its reference SQL and publishes whole versions."""

import os
import tempfile

import pytest

from termwise.plans import merge
from termwise.sqlref import reference_sql

from .oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    out = tempfile.mkdtemp(prefix="termwise-merge-")
    first = merge.run_enrollment_merge_updates(spark, base, out)
    n = assert_same(first, base, reference_sql("enrollment_merge_updates"))
    # A rerun publishes an equal table in place of the first version.
    again = merge.run_enrollment_merge_updates(spark, base, out)
    assert again.count() == n


def test_delete_then_upsert_starts_empty(spark):
    # A made-up enrollment row and change feed.
    from pyspark.sql import Row
    import datetime as dt
    ts = dt.datetime(2021, 5, 1)
    table = spark.createDataFrame([Row(enr_pidm=1, enr_term_code=202160, enr_term_desc="Summer 2021",
                                       enr_category_code="New", enr_hours_bill=None, enr_nds_code="DS",
                                       enr_level_code="UG", enr_degree_code="BA", enr_program_code="P",
                                       enr_program_desc="d", enr_major_desc="m", enr_campus_code="CH",
                                       enr_advisor="a", enr_partnership_type="Day Time", enr_college_code="C1",
                                       enr_activity_ts=ts)],
                                  schema=merge.SCHEMAS["enrollments"])
    feed = spark.createDataFrame(
        [(1, ts, "d", 1, 202160, "P", None, None, None, None),
         (2, ts, "u", 1, 202160, "P", "GR", None, "NT", None),
         (3, ts, "X", 1, 202160, "P", "UG", None, "WH", None)],
        schema=merge.SCHEMAS["enrollment_updates"])
    rows = merge.apply_changes(table, merge.clean_changes(feed)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.enr_level_code, r.enr_campus_code, r.enr_term_desc, r.enr_advisor) == ("GR", "NT", None, None)
