"""Physical-plan checks: built-in expressions only, no cross products, filters
reaching the scans, and single-task windows only over the calendar."""

import os
import re

import pytest

from termwise.config import DEFAULT_CONFIG
from termwise.plans import census, courses, outcomes, quality, report
from termwise.plans.progress import in_report_terms, latest_enrollment
from termwise.plans.roster import ReportRun, population_latest, student_roster

from .oracle import rows

BATCH_JOBS = [
    report.run_student_roster, report.run_graduation_status, report.run_school_year,
    report.run_transfer_milestone, report.run_graduates, report.run_prior_cumulative_credits,
    report.run_non_cohort_enrollments, quality.run_source_validation, quality.run_duplicate_student_contacts,
    census.run_headcount_by_term_program, census.run_enrollment_trend_by_term,
    courses.run_course_demand_by_term, courses.run_course_pairs_same_term,
    courses.run_billed_vs_registered_hours, outcomes.run_term_persistence, outcomes.run_stop_out_returns,
    outcomes.run_program_history_versions,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cross_products(spark, data_root, job):
    plan = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_roster_plan_shape(spark, data_root):
    run = ReportRun.open(spark, os.path.join(data_root, "sf0.01"))
    df = student_roster(run)
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    # Latest rows are ranked with a partial limit before the shuffle.
    assert re.search(r"WindowGroupLimit\s*\nInput.*\nArguments:.*Partial", formatted)
    # The current term and the flagged course reach the scans as literals.
    assert f"EqualTo(enr_term_code,{run.cur})" in formatted
    assert "EqualTo(reg_crse_subj_code,CAR)" in formatted
    # Only the two calendar sequences are numbered in a single task.
    single = re.findall(r"Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]\nArguments: SinglePartition", formatted)
    assert len(single) == 2
    assert all("term_code" in cols for cols in single)


@pytest.mark.parametrize("year", [2021, 2019])
def test_report_term_bound_reaches_the_scan(spark, data_root, year):
    run = ReportRun.open(spark, os.path.join(data_root, "sf0.001"), DEFAULT_CONFIG.with_(acyr=year))
    bound = min([run.cfg.term_floor, *run.award_terms])
    plan = plan_text(population_latest(run))
    assert f"GreaterThanOrEqual(enr_term_code,{bound})" in plan
    everyone = latest_enrollment(run.src.enrollments).where(in_report_terms("termcode", run.award_terms, run.cfg.term_floor))
    assert rows(population_latest(run, require_student=False).collect()) == rows(everyone.collect())


def test_not_in_never_shuffles_by_term_alone(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(report.run_non_cohort_enrollments(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"Exchange hashpartitioning\(enr_term_code#\d+, \d+\)", plan)
