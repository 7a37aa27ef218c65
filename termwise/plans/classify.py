"""Rule-based classification of report students: partnership group, credit
band, class standing, graduation outlook, career advisor, cohort year and the
course flag.

Rules are first-match CASE chains built from the config; a NULL test never
matches. All of them read the raw enrollment values, never another rule's
regrouped output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import AdvisorRule, ReportConfig
from ..functions.expressions import (band, concat_skip_null, course_is, mapped_or_same)
from ..operators.relational import single_value


def partnership_group(c: str | Column, cfg: ReportConfig) -> Column:
    """Report group of a raw partnership type; unmapped values pass through."""
    return mapped_or_same(c, cfg.partnership_groups)


def partnership_groups(enrollments: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Every distinct raw partnership type (NULL included) with its report group."""
    raw = enrollments.select(F.col("enr_partnership_type").alias("partnership_type")).distinct()
    return raw.select("partnership_type", partnership_group("partnership_type", cfg).alias("partnership_group"))


def credits_zero(credits: str = "credits") -> Column:
    return F.coalesce(F.col(credits), F.lit(0))


def credit_columns(level: str, credits: str, cfg: ReportConfig) -> tuple[Column, Column]:
    """(credits, credit_band) as the roster shows them: undergraduate level only."""
    is_ug = F.col(level) == cfg.undergrad_level
    c0 = credits_zero(credits).cast("decimal(7,2)")
    return (F.when(is_ug, c0), F.when(is_ug, band(c0, cfg.credit_bands)))


CONTINUING = "Continuing Senior"


def first_match(tests: list[Column], values: list[Column]) -> Column:
    """CASE over ordered rules: the value of the first test that holds."""
    expr = F.when(tests[0], values[0])
    for test, value in zip(tests[1:], values[1:]):
        expr = expr.when(test, value)
    return expr


def school_year_tests(level: str, partnership: str, year: str, credits: str, cfg: ReportConfig) -> list[Column]:
    """The ordered tests of class standing: masters level, cohort year, cohort year
    past the fourth, and the four credit standings."""
    lvl, part, yr, cr = F.col(level), F.col(partnership), F.col(year), F.col(credits)
    cohort = part == cfg.cohort_partnership
    other = part != cfg.cohort_partnership
    # Credit standings reuse the band limits: Sophomore, Junior, Senior bands.
    (_, lo2, hi2), (_, lo3, hi3), (_, lo4, _) = cfg.credit_bands[1:4]
    return [lvl == cfg.masters_level,
            cohort & yr.isin([code for code, standing in cfg.cohort_standings if standing != CONTINUING]),
            cohort & yr.isin([code for code, standing in cfg.cohort_standings if standing == CONTINUING]),
            other & (cr.isNull() | (cr < F.lit(lo2))), other & cr.between(F.lit(lo2), F.lit(hi2)),
            other & cr.between(F.lit(lo3), F.lit(hi3)), cr >= F.lit(lo4)]


def school_year(level: str, partnership: str, year: str, credits: str, cfg: ReportConfig) -> Column:
    """Class standing: Masters by level; cohort year for cohort students; else by credits."""
    by_year = first_match([F.col(year) == code for code, _ in cfg.cohort_standings], [F.lit(s) for _, s in cfg.cohort_standings])
    return first_match(school_year_tests(level, partnership, year, credits, cfg),
                       [F.lit("Masters"), by_year, by_year, *map(F.lit, ("Freshman", "Sophomore", "Junior", "Senior"))])


def _rule_test(rule: AdvisorRule, level: Column, partnership: Column, campus: Column,
               program: Column) -> Column:
    tests = []
    if rule.levels:
        tests.append(level.isin(list(rule.levels)))
    if rule.not_levels:
        tests.append(~level.isin(list(rule.not_levels)))
    if rule.partnerships:
        tests.append(partnership.isin(list(rule.partnerships)))
    if rule.not_partnerships:
        tests.append(~partnership.isin(list(rule.not_partnerships)))
    if rule.campuses:
        tests.append(campus.isin(list(rule.campuses)))
    if rule.not_campuses:
        tests.append(~campus.isin(list(rule.not_campuses)))
    if rule.programs:
        tests.append(program.isin(list(rule.programs)))
    if rule.any_of:
        alt = None
        for sub in rule.any_of:
            t = _rule_test(sub, level, partnership, campus, program)
            alt = t if alt is None else alt | t
        tests.append(alt)
    out = F.lit(True)
    for t in tests:
        out = out & t
    return out


def career_advisor_tests(level: str, partnership: str, campus: str, program: str, cfg: ReportConfig) -> list[Column]:
    """The ordered routing tests."""
    return [_rule_test(rule, *map(F.col, (level, partnership, campus, program))) for rule in cfg.advisor_rules]


def career_advisor(level: str, partnership: str, campus: str, program: str, cfg: ReportConfig) -> Column:
    """Fold the ordered routing rules into one CASE; NULL tests fall through."""
    return first_match(career_advisor_tests(level, partnership, campus, program, cfg),
                       [F.lit(rule.advisor) for rule in cfg.advisor_rules]).otherwise(F.lit(cfg.unassigned_advisor))


def cohort_year_lookup(members: DataFrame, years: DataFrame) -> DataFrame:
    """Cohort year code of each (member, term); NULL when no year row exists."""
    keys = (members.where(F.col("hp3_pidm").isNotNull())
            .select(F.col("hp3_pidm").alias("pidm"), F.col("hp3_term_code").alias("term_code"))
            .distinct())
    # Year rows of one (pidm, term) are copies of each other: keep one per key,
    # grouped on the join key so the join reuses that partitioning.
    one = years.dropDuplicates(["pidm", "term_code"])
    return keys.join(one, ["pidm", "term_code"], "left").select("pidm", "term_code", "year_code")


def course_registrants(registrations: DataFrame, cur: int | None, cfg: ReportConfig) -> DataFrame:
    """Distinct pidm registered this term in the flagged course with the flagged status."""
    hit = ((F.col("reg_term_code") == F.lit(cur))
           & course_is("reg_crse_subj_code", "reg_crse_numb", cfg.flag_course)
           & (F.col("reg_crse_status_code") == cfg.flag_status))
    return registrations.where(hit).select(F.col("reg_pidm").alias("pidm")).distinct()


def graduation_tests(cfg: ReportConfig, partnership: str = "partnership") -> list[Column]:
    """The ordered tests of the graduation outlook, from joined lookups (grad_*,
    app_*, near_*) and the projected terms."""
    part = F.col(partnership)
    return [F.col("grad_n") > 0, F.col("app_n") > 0, F.col("near_n") > 0,
            F.col("term_no_summer").isNull() | F.col("term_all").isNull(),
            part == cfg.cohort_partnership, part.isin(list(cfg.transfer_partnerships))]


def graduation_outcome(cfg: ReportConfig, pidm: str = "pidm", partnership: str = "partnership",
                       describe_several: bool = False) -> Column:
    """Graduation outlook; a lookup that found several values fails only when its
    arm is taken, or is described there with ``describe_several``."""
    grad = single_value("grad_n", "grad_desc", "degree term", pidm, describe_several)
    app = single_value("app_n", "app_desc", "open application", pidm, describe_several)
    near = single_value("near_n", "near_desc", "near completion", pidm, describe_several)
    return first_match(graduation_tests(cfg, partnership), [
        concat_skip_null(grad, F.lit(" Graduate")), concat_skip_null(app, F.lit(" Degree Applicant")),
        concat_skip_null(near, F.lit(" Estimated")), F.lit("N/A"), concat_skip_null("term_no_summer", F.lit(" Estimated")),
        concat_skip_null("term_all", F.lit(" Estimated"))]).otherwise(F.lit("Missed"))


def several_values(cfg: ReportConfig, partnership: str = "partnership") -> Column:
    """Name of the lookup for which the graduation outlook or the transfer label of a
    row would fail, NULL if neither would."""
    def where(count: str, name: str) -> Column:
        return F.when(F.col(count) > 1, F.lit(name))

    taken = first_match(graduation_tests(cfg, partnership)[:3],
                        [where("grad_n", "degree term"), where("app_n", "open application"), where("near_n", "near completion")])
    return F.coalesce(taken, F.when(F.col(partnership).isin(list(cfg.transfer_partnerships)), where("ms_n", "transfer milestone")))


def transfer_label(cfg: ReportConfig, pidm: str = "pidm", partnership: str = "partnership",
                   describe_several: bool = False) -> Column:
    """Milestone shown for transfer partnerships only; fails when several labels exist,
    or describes them with ``describe_several``."""
    return F.when(F.col(partnership).isin(list(cfg.transfer_partnerships)),
                  single_value("ms_n", "ms_label", "transfer milestone", pidm, describe_several))
