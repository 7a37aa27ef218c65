"""Student progress: latest enrollment, report population, GPA, degree
applications and awards, near-completion, transfer milestones and the
lookups the roster takes from them.

Every function takes DataFrames and plain parameters and returns a
DataFrame; nothing is collected. Term parameters arrive as literals so the
term filters are pushed into the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ReportConfig
from ..functions.expressions import truncate_decimal
from ..operators.relational import (dense_sequence, exclude_null_aware, latest_rows,
                                    lookup_summary)

# Enrollment attributes the roster reads from a student's latest term.
LATEST_COLUMNS = (
    ("enr_pidm", "pidm"), ("enr_term_code", "termcode"), ("enr_program_code", "program"),
    ("enr_program_desc", "prog_desc"), ("enr_major_desc", "major"), ("enr_campus_code", "campus"),
    ("enr_advisor", "coach"), ("enr_partnership_type", "partnership"),
    ("enr_level_code", "deg_level"), ("enr_college_code", "college"),
)


def latest_enrollment(enrollments: DataFrame) -> DataFrame:
    """Distinct attribute rows at each student's highest enrolled term, ties kept.

    Rows are made distinct first: the partial aggregate collapses repeated
    copies inside each map task, so however many copies one row has, the
    shuffle carries at most one per task, and the ranking window then sees
    one row per distinct attribute set.
    """
    rows = enrollments.select(*[F.col(s).alias(d) for s, d in LATEST_COLUMNS]).distinct()
    return latest_rows(rows, "pidm", "termcode")


def in_report_terms(termcode: str, award_terms: Sequence[int], term_floor: int):
    return F.col(termcode).isin(list(award_terms)) | (F.col(termcode) >= term_floor)


def recent_enrollments(enrollments: DataFrame, award_terms: Sequence[int], term_floor: int) -> DataFrame:
    """Enrollments from the earliest report term on. Rows before it can neither be
    in a report term nor outrank one that is; the bound reaches the Parquet scan."""
    return enrollments.where(F.col("enr_term_code") >= min([term_floor, *award_terms]))


def report_population(students: DataFrame, enrollments: DataFrame, award_terms: Sequence[int],
                      term_floor: int) -> DataFrame:
    """Students (with a students row) whose latest term is an award-year term or
    at or after the floor: pidm, termcode."""
    latest = (recent_enrollments(enrollments, award_terms, term_floor).where(F.col("enr_pidm").isNotNull())
              .groupBy(F.col("enr_pidm").alias("pidm"))
              .agg(F.max("enr_term_code").alias("termcode")))
    latest = latest.where(in_report_terms("termcode", award_terms, term_floor))
    known = students.select(F.col("stu_pidm").alias("pidm"))
    return latest.join(known, "pidm", "left_semi")


def undergrad_gpa(gpa_lifetime: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Undergraduate lifetime credits and GPA cut (not rounded) to two decimals."""
    return (gpa_lifetime.where(F.col("lgpa_level_code") == cfg.undergrad_level)
            .select(F.col("lgpa_pidm").alias("pidm"),
                    F.col("lgpa_overall_earned").alias("credits"),
                    truncate_decimal("lgpa_overall_gpa", 2).alias("gpa")))


def _bachelor_rows(enrollments: DataFrame, nds: str, cfg: ReportConfig) -> DataFrame:
    return enrollments.where((F.col("enr_nds_code") == nds)
                             & (F.col("enr_level_code") == cfg.undergrad_level)
                             & F.col("enr_degree_code").isin(list(cfg.bachelor_degrees)))


def first_term_past_year(enrollments: DataFrame, cur: int | None, cfg: ReportConfig) -> DataFrame:
    """Earliest term in ``[cur - 100, cur)`` with a DW undergraduate bachelor's row."""
    rows = _bachelor_rows(enrollments, cfg.first_term_nds, cfg)
    rows = rows.where((F.col("enr_term_code") >= F.lit(cur) - 100) & (F.col("enr_term_code") < F.lit(cur)))
    return rows.groupBy(F.col("enr_pidm").alias("pidm")).agg(F.min("enr_term_code").alias("termcode"))


def last_prior_term(enrollments: DataFrame, cur: int | None, cfg: ReportConfig) -> DataFrame:
    """Latest term before ``cur`` with a degree-seeking undergraduate bachelor's row."""
    rows = _bachelor_rows(enrollments, cfg.degree_seeking, cfg)
    rows = rows.where(F.col("enr_term_code") < F.lit(cur))
    return rows.groupBy(F.col("enr_pidm").alias("pidm")).agg(F.max("enr_term_code").alias("termcode"))


def current_billed_hours(enrollments: DataFrame, cur: int | None) -> DataFrame:
    """Billed hours of every current-term enrollment row, repeats kept."""
    return enrollments.where(F.col("enr_term_code") == F.lit(cur)).select(
        F.col("enr_pidm").alias("pidm"), F.col("enr_program_code").alias("program"),
        F.col("enr_hours_bill").alias("hours_bill"))


def prior_ug_credits(gpa_terms: DataFrame, cur: int | None, cfg: ReportConfig) -> DataFrame:
    """Each student's latest undergraduate term-GPA row before ``cur``: pidm,
    max_term, prior_credits. A grouped max of (term, credits) pairs, so partial
    aggregation runs before the shuffle."""
    rows = gpa_terms.where((F.col("tgpa_level_code") == cfg.undergrad_level)
                           & (F.col("tgpa_term_code") < F.lit(cur))
                           & F.col("tgpa_pidm").isNotNull())
    best = rows.groupBy(F.col("tgpa_pidm").alias("pidm")).agg(
        F.max(F.struct("tgpa_term_code", "tgpa_cumulative_hrs_earned")).alias("__m"))
    return best.select("pidm", F.col("__m.tgpa_term_code").alias("max_term"),
                       F.col("__m.tgpa_cumulative_hrs_earned").alias("prior_credits"))


def near_completion(gpa_terms: DataFrame, enrollments: DataFrame, cur: int | None,
                    cfg: ReportConfig) -> DataFrame:
    """Current-term enrollments whose prior cumulative credits plus billed hours
    reach the requirement: pidm, max_term, estimated_credits, estimated_term."""
    prior = prior_ug_credits(gpa_terms, cur, cfg)
    current = enrollments.where(F.col("enr_term_code") == F.lit(cur)).select(
        F.col("enr_pidm").alias("pidm"), "enr_hours_bill", "enr_term_desc")
    total = F.coalesce(F.col("prior_credits"), F.lit(0)) + F.col("enr_hours_bill")
    pairs = current.join(prior, "pidm").where(total >= F.lit(cfg.credits_required))
    return pairs.select("pidm", "max_term",
                        total.cast(T.DecimalType(8, 2)).alias("estimated_credits"),
                        F.col("enr_term_desc").alias("estimated_term"))


def degree_applicants(applications: DataFrame, cur: int | None) -> DataFrame:
    """Applications to graduate for ``cur`` or later, repeats kept."""
    return applications.where(F.col("dap_term_code") >= F.lit(cur)).select(
        F.col("dap_pidm").alias("pidm"), F.col("dap_term_code").alias("termcode"),
        F.col("dap_term_desc").alias("term_desc"))


def award_year_degrees(degrees: DataFrame, award_terms: Sequence[int]) -> DataFrame:
    return degrees.where(F.col("deg_term_code").isin(list(award_terms)))


def graduates(degrees: DataFrame, award_terms: Sequence[int]) -> DataFrame:
    """Degrees of the award year per (pidm, term description), counted and
    numbered 1..N by pidm over the whole result (numbering is distributed)."""
    grouped = (award_year_degrees(degrees, award_terms)
               .groupBy(F.col("deg_pidm").alias("pidm"), "deg_term_desc")
               .agg(F.count(F.lit(1)).alias("grad_count")))
    return dense_sequence(grouped, ["pidm", "deg_term_desc"], "counter").select(
        "pidm", "deg_term_desc", "grad_count", "counter")


def graduate_lookup(degrees: DataFrame, award_terms: Sequence[int]) -> DataFrame:
    """pidm, grad_n (distinct descriptions), grad_desc."""
    return lookup_summary(award_year_degrees(degrees, award_terms), "deg_pidm", "deg_term_desc",
                          key_as="pidm", value_as="grad_desc", count_as="grad_n", distinct=True)


def applicant_lookup(applications: DataFrame, cur: int | None) -> DataFrame:
    """pidm, app_n (open applications, repeats counted), app_desc."""
    return lookup_summary(degree_applicants(applications, cur), "pidm", "term_desc",
                          key_as="pidm", value_as="app_desc", count_as="app_n")


def near_completion_lookup(near: DataFrame) -> DataFrame:
    """pidm, near_n (near-completion rows), near_desc."""
    return lookup_summary(near, "pidm", "estimated_term",
                          key_as="pidm", value_as="near_desc", count_as="near_n")


def transfer_milestone(students: DataFrame, enrollments: DataFrame, gpa_lifetime: DataFrame,
                       members: DataFrame, cur: int | None, cfg: ReportConfig) -> DataFrame:
    """Milestone labels of current-term degree-seeking undergraduate bachelor's
    students outside the cohort: distinct (pidm, milestone).

    Cohort exclusion follows ``NOT IN``: a NULL member key in the current term
    removes every row.
    """
    rows = _bachelor_rows(enrollments, cfg.degree_seeking, cfg).where(
        F.col("enr_term_code") == F.lit(cur)).select(
        F.col("enr_pidm").alias("pidm"), F.col("enr_term_code").alias("termcode"),
        "enr_category_code", "enr_hours_bill")
    rows = rows.join(students.select(F.col("stu_pidm").alias("pidm")), "pidm", "left_semi")
    cohort = members.where(F.col("hp3_term_code") == F.lit(cur))
    rows = exclude_null_aware(rows, cohort, left_key="pidm", right_key="hp3_pidm",
                              left_part="termcode", right_part="hp3_term_code")
    ug = undergrad_gpa(gpa_lifetime, cfg).select("pidm", "credits").dropDuplicates(["pidm"])
    rows = rows.join(ug, "pidm", "left")
    credits0 = F.coalesce(F.col("credits"), F.lit(0))
    label = (F.when(F.col("enr_category_code") == cfg.new_category, F.lit(cfg.milestone_first))
             .when(credits0 + F.col("enr_hours_bill") >= F.lit(cfg.credits_required),
                   F.lit(cfg.milestone_graduating))
             .otherwise(F.lit(cfg.milestone_mid)))
    return rows.select("pidm", label.alias("milestone")).distinct()


def milestone_lookup(milestones: DataFrame) -> DataFrame:
    """pidm, ms_n (distinct labels), ms_label."""
    return lookup_summary(milestones, "pidm", "milestone",
                          key_as="pidm", value_as="ms_label", count_as="ms_n")


def non_cohort_enrollments(enrollments: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (pidm, termcode) enrolled and not cohort members that term, with
    ``NOT IN`` semantics per term."""
    rows = enrollments.select(F.col("enr_pidm").alias("pidm"),
                              F.col("enr_term_code").alias("termcode")).distinct()
    return exclude_null_aware(rows, members, left_key="pidm", right_key="hp3_pidm",
                              left_part="termcode", right_part="hp3_term_code")


def lookup_conflicts(enrollments: DataFrame, applications: DataFrame, degrees: DataFrame,
                     cur: int | None) -> DataFrame:
    """Students for whom a single-value lookup of the report would find several
    values: (pidm, conflict, n)."""
    deg = (degrees.where(F.col("deg_term_desc").isNotNull())
           .groupBy(F.col("deg_pidm").alias("pidm"))
           .agg(F.count_distinct("deg_term_desc").alias("n"))
           .withColumn("conflict", F.lit("degree_terms")))
    apps = (applications.where(F.col("dap_term_code") >= F.lit(cur))
            .groupBy(F.col("dap_pidm").alias("pidm")).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("conflict", F.lit("open_applications")))
    enr = (enrollments.where(F.col("enr_term_code") == F.lit(cur))
           .groupBy(F.col("enr_pidm").alias("pidm")).agg(F.count(F.lit(1)).alias("n"))
           .withColumn("conflict", F.lit("current_enrollments")))
    cols = ["pidm", "conflict", "n"]
    return deg.select(cols).unionByName(apps.select(cols)).unionByName(enr.select(cols)).where(F.col("n") >= 2)


def prior_cumulative_credits(enrollments: DataFrame, gpa_terms: DataFrame, cfg: ReportConfig) -> DataFrame:
    """For every enrolled (pidm, term): the undergraduate cumulative credits of the
    latest earlier term-GPA row.

    An as-of join done as one sort per student: enrolled terms and GPA terms are
    unioned into one event stream, and a running ``max`` of (term, credits) over
    the student's earlier GPA events gives the prior row. No pair of rows is
    ever formed, so a student with many terms costs a sort, not a product.
    """
    enrolled = enrollments.select(F.col("enr_pidm").alias("pidm"),
                                  F.col("enr_term_code").alias("termcode")).distinct()
    gpa = gpa_terms.where(F.col("tgpa_level_code") == cfg.undergrad_level).select(
        F.col("tgpa_pidm").alias("pidm"), F.col("tgpa_term_code").alias("termcode"),
        F.col("tgpa_cumulative_hrs_earned").alias("credits"))
    # One GPA value per (pidm, term): rows equal in these keys are copies.
    gpa = gpa.groupBy("pidm", "termcode").agg(F.max("credits").alias("credits"))
    events = (enrolled.select("pidm", "termcode", F.lit(1).alias("__is_enr"),
                              F.lit(None).cast(T.StructType([
                                  T.StructField("t", T.IntegerType()),
                                  T.StructField("c", T.DecimalType(7, 2))])).alias("__g"))
              .unionByName(gpa.select("pidm", "termcode", F.lit(0).alias("__is_enr"),
                                      F.struct(F.col("termcode").alias("t"),
                                               F.col("credits").alias("c")).alias("__g"))))
    # Both inputs are distinct per (pidm, term), so a student's window holds at
    # most two rows per calendar term however many raw rows the student has.
    # The range frame ends before the current term: strictly earlier GPA rows.
    w = (Window.partitionBy("pidm").orderBy("termcode")
         .rangeBetween(Window.unboundedPreceding, -1))
    out = events.withColumn("__prior", F.max("__g").over(w)).where(F.col("__is_enr") == 1)
    return out.select("pidm", "termcode", F.col("__prior.t").alias("prior_term"),
                      F.col("__prior.c").alias("prior_credits"))
