"""Enrollment census and roster summaries: headcount per term and program,
term-over-term trend, advisor caseload, credit-band mix and graduation
outlook counts.

Distinct-student counts are computed by first reducing to one row per
(group, student) and then counting rows, so the only shuffles are partial
aggregations on the grouping keys plus the student key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, ReportConfig
from ..sources.tables import Sources
from .report import run_graduation_status, run_student_roster


def headcount_by_term_program(enrollments: DataFrame) -> DataFrame:
    """Students and billed hours per (term, program, campus, level); repeats once.

    Distinct rows are summed per (group, student) and then per group, so one
    chain of partial aggregates gives both the distinct-student count and the
    hours, with no join between two aggregates.
    """
    keys = [F.col("enr_term_code").alias("termcode"), F.col("enr_program_code").alias("program"),
            F.col("enr_campus_code").alias("campus"), F.col("enr_level_code").alias("level")]
    per_student = (enrollments.distinct().groupBy(*keys, "enr_pidm")
                   .agg(F.sum("enr_hours_bill").alias("__hours")))
    return per_student.groupBy("termcode", "program", "campus", "level").agg(
        F.count("enr_pidm").cast("long").alias("students"),
        F.sum("__hours").cast(T.DecimalType(17, 2)).alias("hours_billed"))


def run_headcount_by_term_program(spark: SparkSession, base_dir: str) -> DataFrame:
    return headcount_by_term_program(Sources(spark, base_dir).enrollments)


def enrollment_trend_by_term(enrollments: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Students, new and returning students and hours per term, with the change
    from the same season a year earlier.

    Distinct rows are reduced per (term, student) and then per term in one
    chain of partial aggregates; only the per-term result (one row per term)
    is joined to itself for the year-ago comparison.
    """
    per_student = (enrollments.distinct()
                   .groupBy(F.col("enr_term_code").alias("termcode"), "enr_pidm").agg(
                       F.max((F.col("enr_category_code") == cfg.new_category).cast("int")).alias("__new"),
                       F.max((F.col("enr_category_code") == cfg.returning_category).cast("int")).alias("__ret"),
                       F.sum("enr_hours_bill").alias("__hours")))
    known = F.col("enr_pidm").isNotNull()
    terms = per_student.groupBy("termcode").agg(
        F.count("enr_pidm").cast("long").alias("students"),
        F.coalesce(F.sum(F.when(known, F.coalesce(F.col("__new"), F.lit(0)))), F.lit(0)).cast("long")
        .alias("new_students"),
        F.coalesce(F.sum(F.when(known, F.coalesce(F.col("__ret"), F.lit(0)))), F.lit(0)).cast("long")
        .alias("returning_students"),
        F.sum("__hours").cast(T.DecimalType(17, 2)).alias("hours_billed"))
    prior = terms.select((F.col("termcode") + 100).alias("__t"), F.col("students").alias("students_year_ago"))
    out = terms.join(prior, terms["termcode"] == prior["__t"], "left").drop("__t")
    return out.select("termcode", "students", "new_students", "returning_students", "hours_billed",
                      "students_year_ago",
                      (F.col("students") - F.col("students_year_ago")).cast("long").alias("change"))


def run_enrollment_trend_by_term(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrollment_trend_by_term(Sources(spark, base_dir).enrollments)


def advisor_caseload(roster: DataFrame) -> DataFrame:
    """Students, near-graduation students and flagged-course students per
    (career advisor, campus)."""
    near = (F.col("graduation").endswith(" Estimated") | F.col("graduation").endswith(" Degree Applicant"))
    per_student = roster.groupBy("career_advisor", "campus", "pidm").agg(
        F.max(near.cast("int")).alias("__near"),
        F.max((F.col("car_218") == "Yes").cast("int")).alias("__car"))
    return per_student.groupBy("career_advisor", "campus").agg(
        F.count(F.col("pidm")).cast("long").alias("students"),
        F.coalesce(F.sum(F.when(F.col("pidm").isNotNull(), F.col("__near"))), F.lit(0)).cast("long")
        .alias("near_graduation"),
        F.coalesce(F.sum(F.when(F.col("pidm").isNotNull(), F.col("__car"))), F.lit(0)).cast("long")
        .alias("car_218_yes"))


def run_advisor_caseload(spark: SparkSession, base_dir: str) -> DataFrame:
    return advisor_caseload(run_student_roster(spark, base_dir))


def credit_band_mix(roster: DataFrame) -> DataFrame:
    """Distinct students per (partnership group, credit band, standing) and their
    share of all roster students. A student in several groups counts for the total
    in the first of them, so one pass gives both."""
    keys = ["partnership", "credit_band", "school_year"]
    rows = roster.where(F.col("pidm").isNotNull()).select(*keys, "pidm").distinct()
    first = F.row_number().over(Window.partitionBy("pidm").orderBy(*keys)) == 1
    grouped = rows.withColumn("__first", first).groupBy(*keys).agg(F.count(F.lit(1)).alias("students"), F.count_if("__first").alias("__firsts"))
    # A handful of groups.
    return grouped.select(*keys, "students", (F.col("students") / F.sum("__firsts").over(Window.partitionBy())).alias("share"))


def run_credit_band_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit_band_mix(run_student_roster(spark, base_dir))


def outcome_kind(c: str = "graduation"):
    g = F.col(c)
    return (F.when(g.endswith(" Graduate"), "Graduate")
            .when(g.endswith(" Degree Applicant"), "Degree Applicant")
            .when(g.endswith(" Estimated"), "Estimated")
            .when(g == "N/A", "N/A")
            .when(g == "Missed", "Missed"))


def graduation_outlook_counts(status: DataFrame) -> DataFrame:
    """Distinct students per graduation value, with the value's kind."""
    per = status.select("graduation", "pidm").distinct().groupBy("graduation").agg(
        F.count(F.col("pidm")).cast("long").alias("students"))
    return per.select("graduation", outcome_kind().alias("kind"), "students")


def run_graduation_outlook_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return graduation_outlook_counts(run_graduation_status(spark, base_dir))
