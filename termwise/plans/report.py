"""Runnable report jobs: each takes a session and an extract folder and
returns the job's DataFrame (nothing is collected except the current term and
the few award-year term codes, which become literals).

Every job accepts a :class:`~termwise.config.ReportConfig`; the defaults are
award year 2021, term floor 202060 and as-of date 2021-04-15.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_CONFIG, ReportConfig
from . import term_calendar as cal
from . import classify as cl
from . import progress as pg
from . import roster as ro
from ..sources.sinks import output_root, publish_view, write_atomically
from ..sources.tables import Sources
from .roster import ReportRun


def run_student_roster(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The flagship roster (26 columns)."""
    return ro.student_roster(ReportRun.open(spark, base_dir, cfg))


def publish_student_roster(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                           out_dir: str | None = None, view: str = "student_roster") -> DataFrame:
    """Write the roster as the next version of its table, point the catalog view that the BI tool
    reads to it, and return the roster as read back."""
    root = (out_dir or output_root(spark)).rstrip("/")
    version = write_atomically(run_student_roster(spark, base_dir, cfg), f"{root}/student_roster")
    publish_view(spark, view, version)
    return spark.read.parquet(version)


def run_report_population(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    return pg.report_population(run.src.students, run.src.enrollments, run.award_terms, cfg.term_floor)


def run_student_contact(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return ro.student_contact(Sources(spark, base_dir).students)


def run_latest_enrollment(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return pg.latest_enrollment(Sources(spark, base_dir).enrollments)


def run_undergrad_gpa(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return pg.undergrad_gpa(Sources(spark, base_dir).gpa_lifetime, cfg)


def run_academic_year_terms(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    calendar = Sources(spark, base_dir).term_calendar
    return cal.academic_year_terms(calendar, cfg.acyr, cfg.award_year_prefixes, cfg.prior_year_prefix)


def run_current_term(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return cal.current_term_frame(Sources(spark, base_dir).term_calendar, cfg.as_of)


def run_term_label(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return cal.term_labels(Sources(spark, base_dir).enrollments)


def run_term_sequence_no_summer(spark: SparkSession, base_dir: str,
                                cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    return cal.term_sequence(run.src.term_calendar, run.cur, cfg.regular_suffixes)


def run_term_sequence_all(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    return cal.term_sequence(run.src.term_calendar, run.cur)


def run_projected_term(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return ro.projected_term(ReportRun.open(spark, base_dir, cfg))


def run_credit_band(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return ro.credit_bands(ReportRun.open(spark, base_dir, cfg))


def run_partnership_group(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return cl.partnership_groups(Sources(spark, base_dir).enrollments, cfg)


def run_first_term_past_year(spark: SparkSession, base_dir: str,
                             cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    return pg.first_term_past_year(run.src.enrollments, run.cur, cfg)


def run_last_prior_term(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    return pg.last_prior_term(run.src.enrollments, run.cur, cfg)


def run_current_billed_hours(spark: SparkSession, base_dir: str,
                             cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    return pg.current_billed_hours(run.src.enrollments, run.cur)


def run_near_completion(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    return pg.near_completion(run.src.gpa_terms, run.src.enrollments, run.cur, cfg)


def run_degree_applicants(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    return pg.degree_applicants(run.src.degree_applications, run.cur)


def run_graduates(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    return pg.graduates(run.src.degrees_awarded, run.award_terms)


def run_graduation_status(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return ro.graduation_status(ReportRun.open(spark, base_dir, cfg))


def run_school_year(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return ro.school_years(ReportRun.open(spark, base_dir, cfg))


def run_cohort_year_lookup(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    src = Sources(spark, base_dir)
    return cl.cohort_year_lookup(src.cohort_members, src.cohort_years)


def run_transfer_milestone(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    src = run.src
    return pg.transfer_milestone(src.students, src.enrollments, src.gpa_lifetime, src.cohort_members,
                                 run.cur, cfg)


def run_career_advisor(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return ro.career_advisors(ReportRun.open(spark, base_dir, cfg))


def run_course_flag(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return ro.course_flags(ReportRun.open(spark, base_dir, cfg))


def run_non_cohort_enrollments(spark: SparkSession, base_dir: str,
                               cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    src = Sources(spark, base_dir)
    return pg.non_cohort_enrollments(src.enrollments, src.cohort_members)


def run_lookup_conflicts(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    src = run.src
    return pg.lookup_conflicts(src.enrollments, src.degree_applications, src.degrees_awarded, run.cur)


def run_prior_cumulative_credits(spark: SparkSession, base_dir: str,
                                 cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    src = Sources(spark, base_dir)
    return pg.prior_cumulative_credits(src.enrollments, src.gpa_terms, cfg)
