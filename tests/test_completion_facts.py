"""Completion studies, the shared fact table and the outreach list, against reference SQL and plain counts."""

import os
import tempfile

import pytest

from termwise.config import DEFAULT_CONFIG
from termwise.plans import completion, facts, outcomes
from termwise.sqlref import reference_sql

from .oracle import assert_same

JOBS = {
    "graduation_projection_backtest": completion.run_graduation_projection_backtest,
    "degree_completion_curves": completion.run_degree_completion_curves,
    "student_term_facts": facts.run_student_term_facts,
    "registration_outreach": outcomes.run_registration_outreach,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    assert assert_same(JOBS[name](spark, base), base, reference_sql(name))


def test_joins_of_the_fact_table_by_student_need_no_shuffle(spark, data_root):
    table = facts.run_student_term_facts(spark, os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="termwise-facts-"), view="facts_for_test")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = table.alias("a").join(spark.table("facts_for_test").alias("b"), "pidm")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_shares_without_a_degree_by_hand(spark):
    # Four made-up students start in Fall 2019: degrees after 1 and 2 terms, one leaves, one starts later.
    calendar = spark.createDataFrame([(t,) for t in (201990, 202010, 202030, 202060, 202090)], "term_code int")
    enrolled = spark.createDataFrame([(1, 201990, "P"), (2, 201990, "P"), (2, 202010, "Q"), (3, 201990, "P"), (4, 202030, "P"), (4, 202030, "P")],
                                     "enr_pidm long, enr_term_code int, enr_program_code string")
    degrees = spark.createDataFrame([(1, 202010), (2, 202030), (2, 202090)], "deg_pidm long, deg_term_code int")
    found = completion.completion_curves(calendar, enrolled, degrees, 202090, DEFAULT_CONFIG).orderBy("terms").collect()
    assert [tuple(r)[:4] for r in found] == [("P", 0, 4, 0), ("P", 1, 4, 1), ("P", 2, 2, 1), ("P", 3, 1, 0)]
    assert [round(r.without_degree, 9) for r in found] == [1, 0.75, 0.375, 0.375]
