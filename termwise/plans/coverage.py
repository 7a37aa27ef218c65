"""Which of the report's ordered rules decide cases, and which never do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from . import classify as cl
from . import roster as ro
from .roster import ReportRun


def rule_coverage(cases: DataFrame, tests: list[Column]) -> DataFrame:
    """rule, reached and lost for each of the ordered ``tests``, numbered from 1, and
    for the final else: the cases it is the first to hold for, and those it holds
    for after an earlier one. A NULL test does not hold. All rules are counted in one pass."""
    holds = F.array(*[F.coalesce(t, F.lit(False)) for t in [*tests, F.lit(True)]])
    numbered = cases.select(holds.alias("holds")).withColumn("first", F.array_position("holds", True))
    counts = [F.struct(F.lit(k).alias("rule"), F.count_if(F.col("first") == k).alias("reached"),
                       F.count_if(F.col("holds")[k - 1] & (F.col("first") < k)).alias("lost")) for k in range(1, len(tests) + 2)]
    return numbered.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def roster_rule_coverage(run: ReportRun) -> DataFrame:
    """Coverage of the graduation, class-standing and advisor rules over the cases
    that the jobs of these names decide. A lookup with several values counts as found."""
    cfg = run.cfg
    latest = ro.population_latest(run)
    outlooks = ro.with_graduation_lookups(ro.with_ug_credits(latest.select("pidm", "partnership").distinct(), run), run)
    standings = ro.with_cohort_year(ro.with_ug_credits(latest.select("pidm", "termcode", "deg_level", "partnership").distinct(), run), run)
    routes = latest.select("pidm", "deg_level", "partnership", "campus", "program").distinct()
    chains = {
        "graduation_status": rule_coverage(outlooks, cl.graduation_tests(cfg)),
        "school_year": rule_coverage(standings, cl.school_year_tests("deg_level", "partnership", "cohort_year", "credits", cfg)),
        "career_advisor": rule_coverage(routes, cl.career_advisor_tests("deg_level", "partnership", "campus", "program", cfg)),
    }
    named = [df.select(F.lit(name).alias("chain"), "rule", "reached", "lost") for name, df in chains.items()]
    return named[0].union(named[1]).union(named[2])


def run_roster_rule_coverage(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """How often each of the roster's rules decides, and how often an earlier one takes its case."""
    return roster_rule_coverage(ReportRun.open(spark, base_dir, cfg))
