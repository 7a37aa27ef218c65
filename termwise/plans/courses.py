"""Course-level analytics over registrations: demand per course and term,
drop rates, co-enrollment pairs, grade distributions, billed-versus-registered
hours and approximate dashboard counts.

Registrations are the largest table and one course section holds about a
tenth of it. Every aggregate here is a hash aggregate with a map-side partial
step, and distinct-student counts go through a (group, student) partial
aggregate first, so the hot course is spread over many tasks by student
before it is reduced to one row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.relational import bounded_broadcast, distinct_rows, pairs_within_groups
from ..sources.sinks import checkpointed
from ..sources.tables import Sources

ACTIVE_STATUSES = ("RE", "RW")
COURSE = ("reg_crse_subj_code", "reg_crse_numb")


def _status(code: str):
    return (F.col("reg_crse_status_code") == code).cast("long")


COUNTS = ("__seats", "__drops", "__wd", "__unknown")


def student_counts(rows: DataFrame, keys: list) -> DataFrame:
    """Seats, drops, withdrawals and NULL-status rows of each student in each group.

    Counts of different rows can be added, see :func:`add_counts`."""
    counted = [F.col("reg_crse_status_code").isin(*ACTIVE_STATUSES), F.col("reg_crse_status_code") == "DD",
               F.col("reg_crse_status_code") == "WD", F.col("reg_crse_status_code").isNull()]
    return rows.groupBy(*keys, "reg_pidm").agg(*[F.count_if(c).alias(name) for c, name in zip(counted, COUNTS)])


def add_counts(counts: DataFrame) -> DataFrame:
    """One row per group and student from the counts of several parts of the registrations."""
    return counts.groupBy(*[c for c in counts.columns if c not in COUNTS]).agg(*[F.sum(c).alias(c) for c in COUNTS])


def demand(per: DataFrame, with_unknown: bool = True) -> DataFrame:
    """Seats, distinct students, drops and withdrawals per group from :func:`student_counts`.

    The busiest group is spread over many tasks by student before it is reduced
    to one row, and no row is duplicated for the distinct count."""
    aggs = [F.sum("__seats").alias("seats"), F.count_if((F.col("__seats") > 0) & F.col("reg_pidm").isNotNull()).alias("students"),
            F.sum("__drops").alias("drops"), F.sum("__wd").alias("withdrawals")]
    if with_unknown:
        aggs.append(F.sum("__unknown").alias("unknown"))
    return per.groupBy(*[c for c in per.columns if c not in ("reg_pidm", *COUNTS)]).agg(*aggs)


def course_keys() -> list:
    return [F.col("reg_term_code").alias("termcode"), F.col("reg_crse_subj_code").alias("subject"), F.col("reg_crse_numb").alias("number")]


def course_demand_by_term(registrations: DataFrame) -> DataFrame:
    """Seats, students, drops, withdrawals and unknown-status rows per course and term."""
    return demand(student_counts(distinct_rows(registrations, "reg_pidm", "reg_term_code", *COURSE, "reg_crse_status_code"), course_keys()))


def run_course_demand_by_term(spark: SparkSession, base_dir: str) -> DataFrame:
    return course_demand_by_term(Sources(spark, base_dir).registrations)


def course_drop_rates(registrations: DataFrame) -> DataFrame:
    """Dropped and withdrawn shares per course over all terms (NULL status ignored)."""
    rows = distinct_rows(registrations.where(F.col("reg_crse_status_code").isNotNull()), *COURSE, "reg_crse_status_code")
    out = rows.groupBy(F.col("reg_crse_subj_code").alias("subject"), F.col("reg_crse_numb").alias("number")).agg(
        F.count(F.lit(1)).cast("long").alias("registrations"),
        F.sum(_status("DD")).cast("long").alias("dropped"),
        F.sum(_status("WD")).cast("long").alias("withdrawn"))
    rate = (F.col("dropped") + F.col("withdrawn")).cast("double") / F.col("registrations")
    return out.withColumn("drop_rate", rate)


def run_course_drop_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return course_drop_rates(Sources(spark, base_dir).registrations)


def course_pairs_same_term(registrations: DataFrame) -> DataFrame:
    """Distinct student-terms taking both courses, for every co-taken pair.

    Rows are first reduced to distinct (student, term, course), so a
    student-term contributes one row per course it takes however many sections
    or repeats it has. Each schedule's course pairs are generated bucket by
    bucket (:func:`pairs_within_groups`), so one student-term with a very large
    schedule is paired by many tasks, and pair counts are partially aggregated
    before the shuffle.
    """
    course = F.concat_ws(" ", F.col("reg_crse_subj_code"), F.col("reg_crse_numb"))
    taken = (registrations.where(F.col("reg_crse_status_code").isin(*ACTIVE_STATUSES))
             .select(F.col("reg_pidm").alias("pidm"), F.col("reg_term_code").alias("term"),
                     course.alias("course")))
    pairs = pairs_within_groups(taken, ["pidm", "term"], "course")
    return pairs.groupBy(F.col("item_a").alias("course_a"), F.col("item_b").alias("course_b")).agg(
        F.count(F.lit(1)).cast("long").alias("student_terms"))


def run_course_pairs_same_term(spark: SparkSession, base_dir: str) -> DataFrame:
    return course_pairs_same_term(Sources(spark, base_dir).registrations)


def billed_vs_registered_hours(enrollments: DataFrame, registrations: DataFrame) -> DataFrame:
    """Billed hours against registered credit hours per enrolled student-term."""
    billed = (distinct_rows(enrollments, "enr_pidm", "enr_term_code", "enr_hours_bill")
              .groupBy(F.col("enr_pidm").alias("pidm"), F.col("enr_term_code").alias("termcode"))
              .agg(F.sum("enr_hours_bill").cast(T.DecimalType(17, 2)).alias("billed")))
    registered = (distinct_rows(registrations.where(F.col("reg_crse_status_code").isin(*ACTIVE_STATUSES)), "reg_pidm", "reg_term_code", "reg_credit_hr")
                  .groupBy(F.col("reg_pidm").alias("pidm"), F.col("reg_term_code").alias("termcode"))
                  .agg(F.sum("reg_credit_hr").cast(T.DecimalType(15, 2)).alias("registered")))
    out = billed.join(registered, ["pidm", "termcode"], "left")
    reg = F.coalesce(F.col("registered"), F.lit(0).cast(T.DecimalType(15, 2)))
    return out.select("pidm", "termcode", "billed", reg.cast(T.DecimalType(15, 2)).alias("registered"),
                      (F.col("billed") - reg).cast(T.DecimalType(18, 2)).alias("difference"))


def run_billed_vs_registered_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Sources(spark, base_dir)
    return billed_vs_registered_hours(src.enrollments, src.registrations)


def grade_distribution_by_course(registrations: DataFrame) -> DataFrame:
    """Rows per final grade and the grade's share of the course's graded rows."""
    rows = distinct_rows(registrations.where(F.col("reg_grade_code").isNotNull()), *COURSE, "reg_grade_code")
    per = rows.groupBy(F.col("reg_crse_subj_code").alias("subject"), F.col("reg_crse_numb").alias("number"),
                       F.col("reg_grade_code").alias("grade")).agg(F.count(F.lit(1)).cast("long").alias("graded"))
    # The window runs over the grouped counts: a handful of grades per course.
    course = Window.partitionBy("subject", "number")
    return per.withColumn("share", F.col("graded").cast("double") / F.sum("graded").over(course))


def run_grade_distribution_by_course(spark: SparkSession, base_dir: str) -> DataFrame:
    return grade_distribution_by_course(Sources(spark, base_dir).registrations)


def approx_distinct_students_by_course(registrations: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct students per course and term from mergeable theta sketches.

    Sketches are built map-side and merged, so a course with a tenth of all rows
    is one sketch per task. A sketch is exact for up to about ``2 ** lg_k``
    students; beyond, its relative standard error is near ``1 / sqrt(2 ** lg_k)``
    (under 1% at the default).
    """
    active = registrations.where(F.col("reg_crse_status_code").isin(*ACTIVE_STATUSES))
    students = F.theta_sketch_estimate(F.theta_sketch_agg("reg_pidm", lg_k))
    return active.groupBy(F.col("reg_term_code").alias("termcode"), F.col("reg_crse_subj_code").alias("subject"),
                          F.col("reg_crse_numb").alias("number")).agg(students.cast("long").alias("students"))


def run_approx_distinct_students_by_course(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_students_by_course(Sources(spark, base_dir).registrations)


def approx_term_gpa_quantiles(gpa_terms: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile term GPA per term and level.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most ``n / accuracy``.
    """
    rows = gpa_terms.where(F.col("tgpa_term_gpa").isNotNull())
    q = F.percentile_approx("tgpa_term_gpa", [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy(F.col("tgpa_term_code").alias("termcode"), F.col("tgpa_level_code").alias("level")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("__q"))
    dec = T.DecimalType(9, 6)
    return out.select("termcode", "level", "n", F.col("__q")[0].cast(dec).alias("p10"),
                      F.col("__q")[1].cast(dec).alias("p50"), F.col("__q")[2].cast(dec).alias("p90"))


def run_approx_term_gpa_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_term_gpa_quantiles(Sources(spark, base_dir).gpa_terms)


def frequent_courses(registrations: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Courses holding at least ``min_share`` of their term's active registrations.

    Counts per (term, course) are exact partial aggregates, which is as cheap
    as a sketch here because the number of courses per term is small; the
    term totals come from a window over those per-course counts.
    """
    rows = distinct_rows(registrations.where(F.col("reg_crse_status_code").isin(*ACTIVE_STATUSES)), "reg_term_code", *COURSE)
    per = rows.groupBy(F.col("reg_term_code").alias("termcode"), F.col("reg_crse_subj_code").alias("subject"),
                       F.col("reg_crse_numb").alias("number")).agg(F.count(F.lit(1)).alias("__n"))
    term = Window.partitionBy("termcode")
    shared = per.withColumn("share", F.col("__n").cast("double") / F.sum("__n").over(term))
    return shared.where(F.col("share") >= min_share).select("termcode", "subject", "number", "share")


def run_frequent_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_courses(Sources(spark, base_dir).registrations)


def section_demand_by_term(registrations: DataFrame) -> DataFrame:
    """Seats, students, drops and withdrawals per section and term.

    One section can hold a tenth of all registrations; the counts first
    aggregate per (section, student), which spreads that section over many
    tasks by student before it is reduced to one row.
    """
    keys = [F.col("reg_term_code").alias("termcode"), F.col("reg_crn").alias("crn"),
            F.col("reg_crse_subj_code").alias("subject"), F.col("reg_crse_numb").alias("number")]
    rows = distinct_rows(registrations, "reg_pidm", "reg_term_code", "reg_crn", *COURSE, "reg_crse_status_code")
    return demand(student_counts(rows, keys), with_unknown=False)


def run_section_demand_by_term(spark: SparkSession, base_dir: str) -> DataFrame:
    return section_demand_by_term(Sources(spark, base_dir).registrations)


def registration_pace(calendar: DataFrame, registrations: DataFrame) -> DataFrame:
    """How each term fills up: per day relative to its start, seats and students so
    far, and the students of the same season a year earlier by the same day.

    Rows are reduced to one per term and day before the running totals, and the
    term a year later reads this term's days as events of its own, so no two
    days are ever compared with each other.
    """
    starts = bounded_broadcast(calendar.select(F.col("term_code").alias("reg_term_code"), "term_start_date"))
    day = F.datediff(F.to_date("reg_activity_ts"), "term_start_date").alias("day")
    active = distinct_rows(registrations.where(F.col("reg_crse_status_code").isin(*ACTIVE_STATUSES)), "reg_term_code", "reg_pidm", "reg_activity_ts")
    active = active.join(starts, "reg_term_code")
    per = active.groupBy(F.col("reg_term_code").alias("termcode"), "reg_pidm", day).agg(F.count(F.lit(1)).alias("seats"))
    # A student counts from the first day on which they have a registration.
    first = F.min("day").over(Window.partitionBy("termcode", "reg_pidm"))
    days = per.withColumn("new", F.col("reg_pidm").isNotNull() & (F.col("day") == first)).groupBy("termcode", "day").agg(
        F.sum("seats").alias("seats"), F.count_if("new").alias("students"))
    events = days.withColumn("before", F.lit(None).cast("long")).unionByName(days.select(
        (F.col("termcode") + 100).alias("termcode"), "day", F.lit(None).cast("long").alias("seats"), F.lit(None).cast("long").alias("students"),
        F.col("students").alias("before")))
    merged = events.groupBy("termcode", "day").agg(*[F.sum(c).alias(c) for c in ("seats", "students", "before")])
    # At most one row for each day of a term from here on.
    so_far = Window.partitionBy("termcode").orderBy("day")
    earlier = F.when(F.count("before").over(Window.partitionBy("termcode")) > 0, F.coalesce(F.sum("before").over(so_far), F.lit(0)))
    totals = merged.select("termcode", "day", F.col("seats").alias("here"), F.sum("students").over(so_far).alias("students"),
                           F.sum("seats").over(so_far).alias("seats"), earlier.alias("students_year_ago"))
    return totals.where("here is not null").drop("here")


def run_registration_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily registration progress of every term against the year before."""
    src = Sources(spark, base_dir)
    return registration_pace(src.term_calendar, src.registrations)


def graduate_course_paths(registrations: DataFrame, degrees: DataFrame, min_share: Decimal = Decimal("0.1")) -> DataFrame:
    """Course orders that at least ``min_share`` of all graduates followed: each
    course in a later term than the one before it, with any others in between.

    A graduate's history is one short sequence of terms, each with its set of
    courses; Spark ML's PrefixSpan mines the sequences. Its patterns may also take
    several courses from one term, and those are left out.
    """
    until = degrees.where(F.col("deg_pidm").isNotNull()).groupBy(F.col("deg_pidm").alias("pidm")).agg(F.min("deg_term_code").alias("until"))
    taken = (registrations.where(F.col("reg_crse_status_code").isin(*ACTIVE_STATUSES))
             .select(F.col("reg_pidm").alias("pidm"), F.col("reg_term_code").alias("term"),
                     F.concat("reg_crse_subj_code", F.lit(" "), "reg_crse_numb").alias("course")))
    terms = taken.join(until, "pidm").where("term <= until").groupBy("pidm", "term").agg(F.collect_set("course").alias("courses"))
    histories = terms.groupBy("pidm").agg(F.sort_array(F.collect_list(F.struct("term", "courses"))).alias("terms"))
    # Graduates without any course count as graduates, too.
    sequences = checkpointed(until.join(histories, "pidm", "left").select(
        F.coalesce("terms.courses", F.array().cast("array<array<string>>")).alias("sequence")))
    graduates = sequences.count()
    least = -(-graduates * min_share.as_integer_ratio()[0] // min_share.as_integer_ratio()[1])
    # Half a graduate less, so that rounding never asks for one more.
    miner = PrefixSpan(minSupport=max(least - 0.5, 0.5) / max(graduates, 1), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(sequences).where(F.forall("sequence", lambda courses: F.size(courses) == 1))
    return found.select(F.array_join(F.flatten("sequence"), " > ").alias("path"), F.size("sequence").alias("courses"),
                        F.col("freq").alias("students"), (F.col("freq") / F.lit(max(graduates, 1))).alias("share"))


def run_graduate_course_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common orders in which graduates took their courses."""
    src = Sources(spark, base_dir)
    return graduate_course_paths(src.registrations, src.degrees_awarded)
