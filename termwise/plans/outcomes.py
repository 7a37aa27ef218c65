"""Student outcomes over time: term-to-term persistence, entering-cohort
outcomes, time to degree, stop-outs, program switches and versioned program
history, application outcomes, an outreach list and a state-transition
projection.

Per-student timelines are built from distinct (student, term) rows, so a
student's window holds at most one row per calendar term however many raw
rows the extracts carry. Calendar-derived term lists (a few dozen codes)
become literal arrays or broadcast maps; nothing student-sized leaves the
executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import term_suffix
from ..operators.relational import bounded_broadcast
from ..sources.tables import Sources
from . import progress as pg
from .roster import ReportRun, student_contact


def regular_terms(calendar: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Regular calendar terms with the next regular term: term, next_term."""
    reg = calendar.where(term_suffix("term_code").isin(list(cfg.regular_suffixes))).select(
        F.col("term_code").alias("term"))
    # Calendar-sized: ordering it in one task is fine.
    return reg.withColumn("next_term", F.lead("term").over(Window.orderBy("term")))


def regular_term_codes(calendar: DataFrame, cfg: ReportConfig) -> list[int]:
    """The regular term codes as literals (a calendar holds a few per year)."""
    reg = calendar.where(term_suffix("term_code").isin(list(cfg.regular_suffixes)))
    return sorted(r["term_code"] for r in reg.select("term_code").distinct().collect())


def enrolled_terms(enrollments: DataFrame) -> DataFrame:
    """Distinct (pidm, term) with a known student and term."""
    return (enrollments.where(F.col("enr_pidm").isNotNull() & F.col("enr_term_code").isNotNull())
            .select(F.col("enr_pidm").alias("pidm"), F.col("enr_term_code").alias("term")).distinct())


def first_degree_terms(degrees: DataFrame) -> DataFrame:
    """pidm, degree_term: each student's lowest degree term."""
    return (degrees.where(F.col("deg_pidm").isNotNull())
            .groupBy(F.col("deg_pidm").alias("pidm")).agg(F.min("deg_term_code").alias("degree_term")))


def term_persistence(calendar: DataFrame, enrollments: DataFrame, degrees: DataFrame, cur: int | None,
                     cfg: ReportConfig) -> DataFrame:
    """Of each regular term's students: how many enrolled in the next regular
    term, and how many of the rest had a degree by then."""
    steps = bounded_broadcast(regular_terms(calendar, cfg).where(F.col("next_term") <= F.lit(cur)))
    enrolled = enrolled_terms(enrollments)
    cohort = enrolled.join(steps, "term")
    nxt = enrolled.select("pidm", F.col("term").alias("next_term"), F.lit(1).alias("__next"))
    rows = cohort.join(nxt, ["pidm", "next_term"], "left").join(first_degree_terms(degrees), "pidm", "left")
    persisted = F.col("__next").isNotNull()
    graduated = ~persisted & (F.col("degree_term") <= F.col("next_term"))
    out = rows.groupBy(F.col("term").alias("termcode"), "next_term").agg(
        F.count(F.lit(1)).cast("long").alias("cohort"),
        F.sum(persisted.cast("long")).cast("long").alias("persisted"),
        F.sum(F.coalesce(graduated, F.lit(False)).cast("long")).cast("long").alias("graduated"))
    return out.withColumn("rate", F.col("persisted").cast("double") / F.col("cohort"))


def run_term_persistence(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    return term_persistence(run.src.term_calendar, run.src.enrollments, run.src.degrees_awarded, run.cur, cfg)


def entry_cohort_outcomes(enrollments: DataFrame, degrees: DataFrame, cur: int | None) -> DataFrame:
    """Per entry term: students, graduated within four years, graduated, still
    enrolled in the current term, gone."""
    per = enrolled_terms(enrollments).groupBy("pidm").agg(
        F.min("term").alias("entry_term"),
        F.max((F.col("term") == F.lit(cur)).cast("int")).alias("__now"))
    per = per.join(first_degree_terms(degrees), "pidm", "left")
    grad = F.col("degree_term").isNotNull()
    now = ~grad & (F.col("__now") == 1)
    out = per.groupBy("entry_term").agg(
        F.count(F.lit(1)).cast("long").alias("students"),
        F.sum((grad & (F.col("degree_term") <= F.col("entry_term") + 400)).cast("long")).cast("long")
        .alias("graduated_4yr"),
        F.sum(grad.cast("long")).cast("long").alias("graduated"),
        F.sum(now.cast("long")).cast("long").alias("enrolled_now"))
    return out.withColumn("gone", (F.col("students") - F.col("graduated") - F.col("enrolled_now")).cast("long"))


def run_entry_cohort_outcomes(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    return entry_cohort_outcomes(run.src.enrollments, run.src.degrees_awarded, run.cur)


def time_to_degree(enrollments: DataFrame, degrees: DataFrame) -> DataFrame:
    """Entry term, first degree term, terms enrolled up to it and calendar years."""
    rows = enrolled_terms(enrollments).join(first_degree_terms(degrees), "pidm")
    out = rows.groupBy("pidm", "degree_term").agg(
        F.min("term").alias("entry_term"),
        F.count(F.when(F.col("term") <= F.col("degree_term"), F.lit(1))).cast("long").alias("terms_enrolled"))
    years = (F.floor(F.col("degree_term") / 100) - F.floor(F.col("entry_term") / 100)).cast("int")
    return out.select("pidm", "entry_term", "degree_term", "terms_enrolled", years.alias("years"))


def run_time_to_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Sources(spark, base_dir)
    return time_to_degree(src.enrollments, src.degrees_awarded)


def _regular_count_below(x: Column, codes: list[int], inclusive: bool) -> Column:
    """Number of regular calendar terms below (or at) ``x``, from a literal list."""
    arr = F.array(*[F.lit(c) for c in codes]) if codes else F.array().cast("array<int>")
    return F.size(F.filter(arr, (lambda c: c <= x) if inclusive else (lambda c: c < x)))


def stop_out_returns(calendar: DataFrame, enrollments: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Returns after missing two or more regular terms."""
    codes = regular_term_codes(calendar, cfg)
    per = (enrollments.where(F.col("enr_pidm").isNotNull() & F.col("enr_term_code").isNotNull())
           .groupBy(F.col("enr_pidm").alias("pidm"), F.col("enr_term_code").alias("term"))
           .agg(F.min("enr_category_code").alias("category")))
    w = Window.partitionBy("pidm").orderBy("term")
    pairs = per.select("pidm", F.col("term").alias("return_term"), "category",
                       F.lag("term").over(w).alias("left_term")).where(F.col("left_term").isNotNull())
    missed = (_regular_count_below(F.col("return_term"), codes, inclusive=False)
              - _regular_count_below(F.col("left_term"), codes, inclusive=True))
    pairs = pairs.withColumn("missed_terms", missed.cast("int"))
    return pairs.where(F.col("missed_terms") >= 2).select("pidm", "left_term", "return_term", "missed_terms",
                                                          "category")


def run_stop_out_returns(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    src = Sources(spark, base_dir)
    return stop_out_returns(src.term_calendar, src.enrollments, cfg)


def _term_sets(enrollments: DataFrame, value: Column) -> DataFrame:
    """pidm, term, sorted set of ``value`` over the student's rows in the term."""
    return (enrollments.where(F.col("enr_pidm").isNotNull() & F.col("enr_term_code").isNotNull())
            .groupBy(F.col("enr_pidm").alias("pidm"), F.col("enr_term_code").alias("term"))
            .agg(F.array_sort(F.collect_set(value)).alias("__set")))


def program_switches(enrollments: DataFrame) -> DataFrame:
    """Consecutive enrolled terms whose program sets differ."""
    sets = _term_sets(enrollments, F.col("enr_program_code"))
    w = Window.partitionBy("pidm").orderBy("term")
    out = sets.select("pidm", F.lag("term").over(w).alias("from_term"), F.col("term").alias("to_term"),
                      F.lag("__set").over(w).alias("from_programs"), F.col("__set").alias("to_programs"))
    return out.where(F.col("from_term").isNotNull() & (F.col("from_programs") != F.col("to_programs")))


def run_program_switches(spark: SparkSession, base_dir: str) -> DataFrame:
    return program_switches(Sources(spark, base_dir).enrollments)


def program_history_versions(enrollments: DataFrame) -> DataFrame:
    """Runs of consecutive enrolled terms with an unchanged set of (program,
    campus, partnership, coach) tuples; one row per run and tuple."""
    tup = F.struct(F.col("enr_program_code").alias("program"), F.col("enr_campus_code").alias("campus"),
                   F.col("enr_partnership_type").alias("partnership"), F.col("enr_advisor").alias("coach"))
    sets = _term_sets(enrollments, tup)
    w = Window.partitionBy("pidm").orderBy("term")
    changed = F.coalesce((F.lag("__set").over(w) != F.col("__set")).cast("int"), F.lit(1))
    runs = sets.withColumn("__new", changed).withColumn("__run", F.sum("__new").over(w))
    runs = runs.withColumn("__last", F.max("term").over(Window.partitionBy("pidm")))
    per_run = runs.groupBy("pidm", "__run").agg(
        F.min("term").alias("valid_from"), F.max("term").alias("valid_to"),
        F.first("__set").alias("__set"), F.max("__last").alias("__last"))
    out = per_run.select("pidm", "valid_from", "valid_to", F.explode("__set").alias("t"),
                         (F.col("valid_to") == F.col("__last")).alias("is_current"))
    return out.select("pidm", "valid_from", "valid_to", "t.program", "t.campus", "t.partnership", "t.coach",
                      "is_current")


def run_program_history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return program_history_versions(Sources(spark, base_dir).enrollments)


def application_outcomes(applications: DataFrame, degrees: DataFrame) -> DataFrame:
    """Per applied term: applicants and whether the first degree came on time,
    later, earlier or not yet."""
    apps = applications.select(F.col("dap_pidm").alias("pidm"), F.col("dap_term_code").alias("termcode")).distinct()
    rows = apps.join(first_degree_terms(degrees), "pidm", "left")
    d, t = F.col("degree_term"), F.col("termcode")

    def n(cond: Column) -> Column:
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long")).cast("long")

    return rows.groupBy("termcode").agg(
        F.count(F.lit(1)).cast("long").alias("applicants"), n(d == t).alias("on_time"), n(d > t).alias("later"),
        n(d < t).alias("earlier"), n(d.isNull()).alias("none"))


def run_application_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Sources(spark, base_dir)
    return application_outcomes(src.degree_applications, src.degrees_awarded)


def near_completion_without_application(run: ReportRun) -> DataFrame:
    """Near-completion students with no open application and no degree."""
    src, cur = run.src, run.cur
    near = pg.near_completion(src.gpa_terms, src.enrollments, cur, run.cfg)
    best = near.groupBy("pidm").agg(F.max(F.struct("estimated_credits", "estimated_term")).alias("__b"))
    open_apps = pg.degree_applicants(src.degree_applications, cur).select("pidm")
    degreed = src.degrees_awarded.select(F.col("deg_pidm").alias("pidm"))
    out = best.join(open_apps, "pidm", "left_anti").join(degreed, "pidm", "left_anti")
    return out.select("pidm", F.col("__b.estimated_credits").alias("estimated_credits"),
                      F.col("__b.estimated_term").alias("estimated_term"))


def run_near_completion_without_application(spark: SparkSession, base_dir: str,
                                            cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return near_completion_without_application(ReportRun.open(spark, base_dir, cfg))


STATES = ("E", "S", "G")


def student_states(enrollments: DataFrame, degrees: DataFrame, terms: list[int]) -> DataFrame:
    """Per student and each listed term: state G (degree at or before), E
    (enrolled), S (enrolled earlier) or NULL. The term list is calendar-sized
    and generated per student, never joined as a cross product."""
    per = enrolled_terms(enrollments).groupBy("pidm").agg(
        F.min("term").alias("__first"), F.collect_set("term").alias("__terms"))
    per = per.join(first_degree_terms(degrees), "pidm", "full")
    t = F.col("t")
    state = (F.when(F.col("degree_term") <= t, "G")
             .when(F.array_contains(F.coalesce(F.col("__terms"), F.array().cast("array<int>")), t), "E")
             .when(F.col("__first") < t, "S"))
    rows = per.withColumn("t", F.explode(F.array(*[F.lit(x) for x in terms])))
    return rows.select("pidm", "t", state.alias("state"))


def enrollment_state_projection(calendar: DataFrame, enrollments: DataFrame, degrees: DataFrame,
                                cur: int | None, cfg: ReportConfig, first_term: int = 201990,
                                last_term: int = 202110, steps: int = 6) -> tuple[DataFrame, list]:
    """Expected counts per state over the next ``steps`` regular terms from
    pooled term-to-term transition rates (a 3x3 Markov chain)."""
    codes = regular_term_codes(calendar, cfg)
    pairs = [(a, b) for a, b in zip(codes, codes[1:]) if first_term <= a <= last_term]
    needed = sorted({x for p in pairs for x in p} | ({cur} if cur is not None else set()))
    states = student_states(enrollments, degrees, needed)
    by_term = states.groupBy("pidm").agg(F.map_from_entries(F.collect_list(F.struct("t", "state"))).alias("m"))
    trans = by_term.select(F.explode(F.array(*[F.struct(F.col("m")[F.lit(a)].alias("a"),
                                                         F.col("m")[F.lit(b)].alias("b")) for a, b in pairs]))
                           .alias("p")).select("p.a", "p.b").where(F.col("a").isNotNull())
    counts = trans.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    start = states.where((F.col("t") == F.lit(cur)) & F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("n"))
    return counts, start


def projection_rows(counts: list, start: list, steps: int = 6) -> list[tuple[int, str, float]]:
    """Matrix powers of the 3x3 transition matrix applied to the start vector."""
    idx = {s: i for i, s in enumerate(STATES)}
    m = np.zeros((3, 3))
    for r in counts:
        if r["a"] in idx and r["b"] in idx:
            m[idx[r["a"]], idx[r["b"]]] += r["n"]
    rows_sum = m.sum(axis=1, keepdims=True)
    p = np.divide(m, rows_sum, out=np.zeros_like(m), where=rows_sum > 0)
    v = np.zeros(3)
    for r in start:
        if r["state"] in idx:
            v[idx[r["state"]]] = r["n"]
    out = []
    for k in range(1, steps + 1):
        v = v @ p
        out.extend((k, s, float(v[idx[s]])) for s in STATES)
    return out


def run_enrollment_state_projection(spark: SparkSession, base_dir: str,
                                    cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transition counts are aggregated on the cluster; only the 3x3 count
    matrix and the 3 start counts reach the driver for the matrix powers."""
    run = ReportRun.open(spark, base_dir, cfg)
    counts, start = enrollment_state_projection(run.src.term_calendar, run.src.enrollments,
                                                run.src.degrees_awarded, run.cur, cfg)
    rows = projection_rows(counts.collect(), start.collect())
    schema = T.StructType([T.StructField("step", T.IntegerType()), T.StructField("state", T.StringType()),
                           T.StructField("expected", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def registration_outreach(students: DataFrame, enrollments: DataFrame, applications: DataFrame, degrees: DataFrame,
                          cur: int | None) -> DataFrame:
    """Students of the current term who are not enrolled for a later one, have no
    degree from it on and no application to graduate in it: whom coaches call
    before the next term starts. One row per program, campus and coach."""
    here = enrollments.where(F.col("enr_term_code") == F.lit(cur)).select(
        F.col("enr_pidm").alias("pidm"), F.col("enr_program_code").alias("program"), F.col("enr_campus_code").alias("campus"),
        F.col("enr_advisor").alias("coach")).distinct()
    settled = (enrollments.where(F.col("enr_term_code") > F.lit(cur)).select(F.col("enr_pidm").alias("pidm"))
               .union(degrees.where(F.col("deg_term_code") >= F.lit(cur)).select("deg_pidm"))
               .union(applications.where(F.col("dap_term_code") == F.lit(cur)).select("dap_pidm")))
    contacts = student_contact(students).select("pidm", "name", "email")
    return here.join(settled, "pidm", "left_anti").join(contacts, "pidm", "left").select("pidm", "name", "email", "program", "campus", "coach")


def run_registration_outreach(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    run = ReportRun.open(spark, base_dir, cfg)
    src = run.src
    return registration_outreach(src.students, src.enrollments, src.degree_applications, src.degrees_awarded, run.cur)
