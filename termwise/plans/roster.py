"""The student roster: one row per latest enrollment of each recently enrolled
student, with program, progress, standing, graduation outlook, advisor and
course flag, ready for a BI tool.

Plan shape. The enrollments table is ranked once per student (latest term),
cut to the report population, and every other input is reduced to one row per
student (or per student and term) *before* it is joined, so each join is
key-to-key on ``pidm`` and never multiplies rows. The calendar is the only
broadcast by hint, after a row-count check; everything else is left to the
planner and adaptive execution, which broadcasts small current-term slices at
run time and shuffles them when they are large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import concat_skip_null, term_label
from ..operators.relational import with_membership
from ..sources.tables import Sources
from . import term_calendar as cal
from . import classify as cl
from . import progress as pg

ROSTER_COLUMNS = (
    "pidm", "id", "first", "last", "name", "email", "deg_level", "college", "program", "prog_desc",
    "major", "partnership", "coach", "credits", "credit_band", "gpa", "recent_enrolled", "graduation",
    "campus", "school_year", "transfer_ms", "career_advisor", "car_218", "stu_city", "zipcode",
    "stu_state",
)


@dataclass(frozen=True)
class ReportRun:
    """Sources and resolved parameters of one report run.

    ``cur`` (current term) and ``award_terms`` are resolved once from the
    calendar and passed on as literals.
    """

    src: Sources
    cfg: ReportConfig
    cur: int | None
    award_terms: tuple[int, ...]
    calendar_rows: int = 0

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> "ReportRun":
        src = Sources(spark, base_dir)
        cur, award, n = cal.resolve_run_terms(src.term_calendar, cfg)
        return cls(src, cfg, cur, tuple(award), n)


def student_contact(students: DataFrame) -> DataFrame:
    """Identity and contact columns with a full name and a five-character ZIP."""
    return students.select(
        F.col("stu_pidm").alias("pidm"), F.col("stu_id").alias("id"),
        F.col("stu_first").alias("first"), F.col("stu_last").alias("last"),
        concat_skip_null("stu_first", F.lit(" "), "stu_last").alias("name"),
        F.col("stu_email").alias("email"), "stu_city",
        F.substring("stu_zip", 1, 5).alias("zipcode"), "stu_state")


def population_latest(run: ReportRun, require_student: bool = True) -> DataFrame:
    """Latest-enrollment rows of report-population students.

    ``require_student`` keeps only students with a students row; callers that
    inner-join the students table anyway skip that extra semi join.
    """
    latest = pg.latest_enrollment(pg.recent_enrollments(run.src.enrollments, run.award_terms, run.cfg.term_floor))
    latest = latest.where(pg.in_report_terms("termcode", run.award_terms, run.cfg.term_floor))
    if not require_student:
        return latest
    known = run.src.students.select(F.col("stu_pidm").alias("pidm"))
    return latest.join(known, "pidm", "left_semi")


def with_ug_credits(df: DataFrame, run: ReportRun, keep_gpa: bool = False) -> DataFrame:
    """Left-join the student's undergraduate credits (and GPA).

    Lifetime rows of one student and level are copies of each other, so one
    row per pidm is kept; grouping on pidm alone lets the join reuse that
    partitioning instead of shuffling again.
    """
    ug = pg.undergrad_gpa(run.src.gpa_lifetime, run.cfg)
    ug = ug if keep_gpa else ug.select("pidm", "credits")
    return df.join(ug.dropDuplicates(["pidm"]), "pidm", "left")


def with_graduation_lookups(df: DataFrame, run: ReportRun) -> DataFrame:
    """Join the three single-value lookups and the calendar projection."""
    src, cfg, cur = run.src, run.cfg, run.cur
    near = pg.near_completion(src.gpa_terms, src.enrollments, cur, cfg)
    df = df.join(pg.graduate_lookup(src.degrees_awarded, run.award_terms), "pidm", "left")
    df = df.join(pg.applicant_lookup(src.degree_applications, cur), "pidm", "left")
    df = df.join(pg.near_completion_lookup(near), "pidm", "left")
    df = df.withColumn("credits0", cl.credits_zero("credits"))
    return cal.with_projected_terms(df, src.term_calendar, cur, cfg, calendar_rows=run.calendar_rows)


def graduation_status(run: ReportRun) -> DataFrame:
    """Graduation outlook per distinct (pidm, raw partnership) of the population."""
    rows = population_latest(run).select("pidm", "partnership").distinct()
    rows = with_graduation_lookups(with_ug_credits(rows, run), run)
    return rows.select("pidm", "partnership", cl.graduation_outcome(run.cfg).alias("graduation"))


def projected_term(run: ReportRun) -> DataFrame:
    """Remaining 15-credit terms and the term reaching 180 credits, per population student."""
    pop = pg.report_population(run.src.students, run.src.enrollments, run.award_terms, run.cfg.term_floor)
    rows = with_ug_credits(pop.select("pidm"), run).withColumn("credits0", cl.credits_zero("credits"))
    rows = cal.with_projected_terms(rows, run.src.term_calendar, run.cur, run.cfg, calendar_rows=run.calendar_rows)
    return rows.select("pidm", "remaining_terms", "term_no_summer", "term_all")


def with_cohort_year(df: DataFrame, run: ReportRun) -> DataFrame:
    years = cl.cohort_year_lookup(run.src.cohort_members, run.src.cohort_years).select(
        "pidm", F.col("term_code").alias("termcode"), F.col("year_code").alias("cohort_year"))
    return df.join(years, ["pidm", "termcode"], "left")


def school_years(run: ReportRun) -> DataFrame:
    rows = population_latest(run).select("pidm", "termcode", "deg_level", "partnership").distinct()
    rows = with_cohort_year(with_ug_credits(rows, run), run)
    return rows.select("pidm", "termcode", "deg_level", "partnership",
                       cl.school_year("deg_level", "partnership", "cohort_year", "credits", run.cfg)
                       .alias("school_year"))


def career_advisors(run: ReportRun) -> DataFrame:
    rows = population_latest(run).select("pidm", "deg_level", "partnership", "campus", "program").distinct()
    return rows.withColumn("career_advisor",
                           cl.career_advisor("deg_level", "partnership", "campus", "program", run.cfg))


def credit_bands(run: ReportRun) -> DataFrame:
    rows = pg.latest_enrollment(run.src.enrollments).select("pidm", "deg_level").distinct()
    rows = with_ug_credits(rows, run)
    credits, band = cl.credit_columns("deg_level", "credits", run.cfg)
    return rows.select("pidm", "deg_level", credits.alias("credits"), band.alias("credit_band"))


def course_flags(run: ReportRun) -> DataFrame:
    pop = pg.report_population(run.src.students, run.src.enrollments, run.award_terms, run.cfg.term_floor)
    registrants = cl.course_registrants(run.src.registrations, run.cur, run.cfg)
    out = with_membership(pop.select("pidm"), registrants, [("pidm", "pidm")], "__hit")
    return out.select("pidm", F.when(F.col("__hit"), F.lit("Yes")).otherwise(F.lit("No")).alias("car_218"))


def roster_inputs(run: ReportRun) -> DataFrame:
    """Latest enrollments of the population with everything the roster's rules read."""
    src, cfg, cur = run.src, run.cfg, run.cur
    # The inner join with the contact columns also requires a students row.
    rows = population_latest(run, require_student=False)
    rows = rows.join(student_contact(src.students), "pidm")
    rows = with_ug_credits(rows, run, keep_gpa=True)
    rows = with_graduation_lookups(rows, run)
    rows = with_cohort_year(rows, run)
    milestones = pg.transfer_milestone(src.students, src.enrollments, src.gpa_lifetime,
                                       src.cohort_members, cur, cfg)
    rows = rows.join(pg.milestone_lookup(milestones), "pidm", "left")
    return with_membership(rows, cl.course_registrants(src.registrations, cur, cfg), [("pidm", "pidm")], "__car")


def roster_rows(rows: DataFrame, cfg: ReportConfig, describe_several: bool = False) -> DataFrame:
    """The roster's 26 columns from its inputs, distinct over all of them. A lookup that
    found several values fails the job, or is described in its column with ``describe_several``."""
    credits, band = cl.credit_columns("deg_level", "credits", cfg)
    out = rows.select(
        "pidm", "id", "first", "last", "name", "email", "deg_level", "college", "program", "prog_desc",
        "major",
        cl.partnership_group("partnership", cfg).alias("partnership_out"),
        "coach",
        credits.alias("credits_out"),
        band.alias("credit_band"),
        F.col("gpa").cast("decimal(9,2)").alias("gpa"),
        term_label("termcode").alias("recent_enrolled"),
        cl.graduation_outcome(cfg, describe_several=describe_several).alias("graduation"),
        "campus",
        cl.school_year("deg_level", "partnership", "cohort_year", "credits", cfg).alias("school_year"),
        cl.transfer_label(cfg, describe_several=describe_several).alias("transfer_ms"),
        cl.career_advisor("deg_level", "partnership", "campus", "program", cfg).alias("career_advisor"),
        F.when(F.col("__car"), F.lit("Yes")).otherwise(F.lit("No")).alias("car_218"),
        "stu_city", "zipcode", "stu_state",
    )
    out = out.withColumnRenamed("partnership_out", "partnership").withColumnRenamed("credits_out", "credits")
    return out.select(*ROSTER_COLUMNS).distinct()


def student_roster(run: ReportRun) -> DataFrame:
    """The 26-column roster, distinct over all columns."""
    return roster_rows(roster_inputs(run), run.cfg)
