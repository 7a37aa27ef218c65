"""The shared base table of dashboards and models: one wide row per student and
enrolled term, stored so that joins by student need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..operators.relational import distinct_rows
from ..sources.sinks import output_root, publish_bucketed
from ..sources.tables import Sources
from .courses import ACTIVE_STATUSES


def _by_term(df: DataFrame, pidm: str, term: str, *aggregates: Column) -> DataFrame:
    return df.groupBy(F.col(pidm).alias("pidm"), F.col(term).alias("termcode")).agg(*aggregates)


def student_term_facts(src: Sources, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per student and enrolled term with enrollment, registration, credit,
    cohort and degree facts.

    Each source is reduced to one row per student and term before they are joined.
    Term records of terms without an enrollment stay until the last step, as they
    may hold the credits that a later term starts from.
    """
    enrolled = _by_term(distinct_rows(src.enrollments, "enr_pidm", "enr_term_code", "enr_program_code", "enr_hours_bill")
                        .groupBy("enr_pidm", "enr_term_code", "enr_program_code").agg(F.sum("enr_hours_bill").alias("hours")),
                        "enr_pidm", "enr_term_code", F.count("enr_program_code").alias("programs"), F.sum("hours").cast("decimal(17,2)").alias("billed"))
    status = F.col("reg_crse_status_code")
    active = status.isin(*ACTIVE_STATUSES)
    course = ("reg_crse_subj_code", "reg_crse_numb")
    registered = _by_term(distinct_rows(src.registrations, "reg_pidm", "reg_term_code", *course, "reg_crse_status_code", "reg_credit_hr")
                          .groupBy("reg_pidm", "reg_term_code", *course).agg(
                              F.sum(F.when(active, F.col("reg_credit_hr"))).alias("hours"), F.max(active).alias("taken"),
                              F.count_if(status.isin("DD", "WD")).alias("drops")),
                          "reg_pidm", "reg_term_code", F.sum("hours").cast("decimal(15,2)").alias("registered"),
                          F.count_if("taken").alias("courses"), F.sum("drops").alias("drops"))

    def at_level(level: str, column: str) -> Column:
        return F.max(F.when(F.col("tgpa_level_code") == level, F.col(column)))

    ug = cfg.undergrad_level
    credits = F.struct(F.col("tgpa_term_code").alias("term"), F.col("tgpa_cumulative_hrs_earned").alias("credits"))
    graded = _by_term(src.gpa_terms, "tgpa_pidm", "tgpa_term_code", at_level(ug, "tgpa_term_gpa").alias("ug_term_gpa"),
                      at_level(cfg.graduate_level, "tgpa_term_gpa").alias("gr_term_gpa"), F.max(F.when(F.col("tgpa_level_code") == ug, credits)).alias("earned"))
    members = _by_term(src.cohort_members, "hp3_pidm", "hp3_term_code", F.lit(True).alias("in_cohort"))
    degrees = _by_term(src.degrees_awarded, "deg_pidm", "deg_term_code", F.lit(True).alias("degree"))

    key = ["pidm", "termcode"]
    rows = enrolled.join(registered, key, "left").join(members, key, "left").join(degrees, key, "left").join(graded, key, "full")
    here = F.col("programs").isNotNull()
    terms = Window.partitionBy("pidm").orderBy("termcode")
    rows = rows.select(
        "*", F.count_if(here).over(terms).cast("int").alias("term_number"),
        F.min(F.when(here, F.col("termcode"))).over(terms.rowsBetween(1, Window.unboundedFollowing)).alias("next_term"),
        F.max("earned").over(terms.rowsBetween(Window.unboundedPreceding, -1)).getField("credits").alias("prior_credits"))

    def or_else(column: str, value: object) -> Column:
        return F.coalesce(F.col(column), F.lit(value)).alias(column)

    return rows.where(here).select(
        "pidm", "termcode", "term_number", "next_term", "programs", "billed", or_else("registered", 0).cast("decimal(15,2)").alias("registered"),
        or_else("courses", 0), or_else("drops", 0), "prior_credits", "ug_term_gpa", "gr_term_gpa", or_else("in_cohort", False), or_else("degree", False))


def run_student_term_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None, cfg: ReportConfig = DEFAULT_CONFIG,
                           view: str = "student_term_facts") -> DataFrame:
    """Write the facts as a table bucketed by student, which other jobs find in the catalog as ``view``."""
    root = (out_dir or output_root(spark)).rstrip("/")
    return publish_bucketed(student_term_facts(Sources(spark, base_dir), cfg), view, f"{root}/student_term_facts", "pidm")
