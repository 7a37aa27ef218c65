"""How long students take to their degree, and how well the report's fixed
credits-per-term projection foretells it.

Everything about the calendar is a table of a few rows per term, so rules that
hold "as of" a past term are joined for all terms at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions.expressions import term_suffix
from ..operators.relational import bounded_broadcast
from . import progress as pg
from .outcomes import enrolled_terms, first_degree_terms, regular_term_codes
from .roster import ReportRun
from .term_calendar import remaining_terms


def projections_as_of(calendar: DataFrame, cur: int | None, cfg: ReportConfig) -> DataFrame:
    """termcode, calendar, counter, projected: for each term up to ``cur``, the term
    that its own numbering of each calendar gives to 1, 2, 3 ...; only projected
    terms up to ``cur`` are listed, as later ones cannot be judged yet."""
    known = calendar.where(F.col("term_code") <= F.lit(cur)).select("term_code").distinct()
    # One row with all terms of each calendar: a few codes a year.
    codes = known.agg(F.sort_array(F.collect_list("term_code")).alias("all"),
                      F.sort_array(F.collect_list(F.when(term_suffix("term_code").isin(list(cfg.regular_suffixes)), F.col("term_code")))).alias("no_summer"))
    numbered = []
    for name in ("all", "no_summer"):
        later = F.transform(F.col("all"), lambda t: F.struct(t.alias("termcode"), F.filter(F.col(name), lambda u: u >= t).alias("later")))
        rows = codes.select(F.explode(later).alias("t")).select("t.termcode", F.posexplode("t.later").alias("before", "projected"))
        numbered.append(rows.select("termcode", F.lit(name).alias("calendar"), (F.col("before") + 1).alias("counter"), "projected"))
    return numbered[0].unionByName(numbered[1])


def projection_backtest(calendar: DataFrame, enrollments: DataFrame, gpa_terms: DataFrame, degrees: DataFrame,
                        cur: int | None, cfg: ReportConfig) -> DataFrame:
    """Per past term and calendar: undergraduates whose projected graduation term
    is over, and how many of them had a degree before it, in it, later or not at all."""
    level = cfg.undergrad_level
    enrolled = enrollments.where((F.col("enr_level_code") == level) & (F.col("enr_term_code") <= F.lit(cur)))
    credits = pg.prior_cumulative_credits(enrolled, gpa_terms, cfg).where(F.col("prior_credits") < F.lit(cfg.credits_required))
    projected = credits.withColumn("counter", remaining_terms("prior_credits", cfg)).join(
        bounded_broadcast(projections_as_of(calendar, cur, cfg)), ["termcode", "counter"])
    rows = projected.join(first_degree_terms(degrees.where(F.col("deg_level_code") == level)), "pidm", "left")
    actual = F.col("degree_term")
    rows = rows.where(actual.isNull() | (actual >= F.col("termcode")))
    out = rows.groupBy("termcode", "calendar").agg(
        F.count(F.lit(1)).alias("projections"), F.count_if(actual < F.col("projected")).alias("early"),
        F.count_if(actual == F.col("projected")).alias("on_time"), F.count_if(actual > F.col("projected")).alias("late"),
        F.count_if(actual.isNull()).alias("not_graduated"))
    return out.withColumn("rate", (F.col("early") + F.col("on_time")) / F.col("projections"))


def run_graduation_projection_backtest(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The projection's record over all past terms."""
    run = ReportRun.open(spark, base_dir, cfg)
    return projection_backtest(run.src.term_calendar, run.src.enrollments, run.src.gpa_terms, run.src.degrees_awarded, run.cur, cfg)


def completion_curves(calendar: DataFrame, enrollments: DataFrame, degrees: DataFrame, cur: int | None, cfg: ReportConfig) -> DataFrame:
    """Per entry program and number of regular terms since entry: students still
    observed without a degree before it (``at_risk``), ``degrees`` in it, and the
    product-limit estimate of the share ``without_degree`` after it.

    Students without a degree are observed up to ``cur``, so recent entrants
    count for as long as they could have been seen, and not as failures.
    """
    codes = F.array(*[F.lit(c) for c in regular_term_codes(calendar, cfg)]).cast("array<int>")
    until = F.coalesce("degree_term", F.lit(cur))
    known = first_degree_terms(degrees).where(F.col("degree_term") <= F.lit(cur))
    entries = enrolled_terms(enrollments).groupBy("pidm").agg(F.min("term").alias("entry")).where(F.col("entry") <= F.lit(cur))
    students = entries.join(known, "pidm", "left").where(F.col("degree_term").isNull() | (F.col("degree_term") >= F.col("entry"))).select(
        "pidm", "entry", F.col("degree_term").isNotNull().alias("finished"),
        F.size(F.filter(codes, lambda c: (c > F.col("entry")) & (c <= until))).alias("terms"))
    started = enrollments.select(F.col("enr_pidm").alias("pidm"), F.col("enr_term_code").alias("entry"), F.col("enr_program_code").alias("program")).distinct()
    ended = students.join(started, ["pidm", "entry"]).groupBy("program", "terms").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("finished").alias("degrees"))
    # From here on there is at most a row per program and term of the calendar.
    every = ended.groupBy("program").agg(F.max("terms").alias("last")).select("program", F.explode(F.sequence(F.lit(0), "last")).alias("terms"))
    steps = Window.partitionBy("program").orderBy("terms")
    rows = every.join(ended, ["program", "terms"], "left").fillna(0, ["ended", "degrees"]).withColumn(
        "at_risk", F.sum("ended").over(steps.rowsBetween(0, Window.unboundedFollowing)))
    share = F.product(1 - F.col("degrees") / F.col("at_risk")).over(steps.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("program", "terms", "at_risk", "degrees", share.alias("without_degree"))


def run_degree_completion_curves(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Degree completion by term since entry, for each program."""
    run = ReportRun.open(spark, base_dir, cfg)
    return completion_curves(run.src.term_calendar, run.src.enrollments, run.src.degrees_awarded, run.cur, cfg)
