"""Academic calendar: award-year terms, the current term, numbered term
sequences, term labels and the credit-based graduation projection.

The calendar is a dimension with a handful of rows per year. The one scalar
the report needs from it, the current term, is resolved once per run and then
used as a literal, so that term filters reach the Parquet scans of the large
tables and prune them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.expressions import ceil_div_int, term_label, term_suffix
from ..operators.relational import MAX_BROADCAST_ROWS, bounded_broadcast


def _as_of_col(as_of: _dt.date | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of)


def award_year_condition(acyr: int, prefixes: Sequence[str], prior_prefix: str) -> Column:
    """Calendar rows of award year ``acyr``: its terms whose description starts
    with one of ``prefixes`` plus the ``prior_prefix`` terms filed under
    ``acyr - 1``. Prefix tests are case-sensitive."""
    desc = F.col("term_desc")
    starts = None
    for p in prefixes:
        starts = desc.startswith(p) if starts is None else starts | desc.startswith(p)
    this_year = (F.col("term_acyr_code") == acyr) & starts if starts is not None else F.lit(False)
    prior = (F.col("term_acyr_code") == acyr - 1) & desc.startswith(prior_prefix)
    return this_year | prior


def academic_year_terms(calendar: DataFrame, acyr: int, prefixes: Sequence[str],
                        prior_prefix: str) -> DataFrame:
    """Distinct term codes of award year ``acyr`` (see :func:`award_year_condition`)."""
    cond = award_year_condition(acyr, prefixes, prior_prefix)
    return calendar.where(cond).select(F.col("term_code").alias("termcode")).distinct()


def resolve_run_terms(calendar: DataFrame, cfg: ReportConfig) -> tuple[int | None, list[int], int]:
    """(current term, award-year terms, calendar rows) from one aggregate over
    the calendar: the only values a report run takes to the driver."""
    started = F.col("term_start_date") < _as_of_col(cfg.as_of)
    award = award_year_condition(cfg.acyr, cfg.award_year_prefixes, cfg.prior_year_prefix)
    row = calendar.agg(
        F.max(F.when(started, F.col("term_code"))).cast("int").alias("cur"),
        F.sort_array(F.collect_set(F.when(award, F.col("term_code")))).alias("award"),
        F.count(F.lit(1)).alias("n")).first()
    return row["cur"], list(row["award"]), int(row["n"])


def current_term_frame(calendar: DataFrame, as_of: _dt.date | None) -> DataFrame:
    """One row: the highest term that started strictly before ``as_of`` (NULL if none)."""
    started = calendar.where(F.col("term_start_date") < _as_of_col(as_of))
    return started.agg(F.max("term_code").cast("int").alias("current_term"))


def resolve_current_term(calendar: DataFrame, as_of: _dt.date | None) -> int | None:
    """The current term as a Python value: one aggregated scalar of the calendar."""
    return current_term_frame(calendar, as_of).first()["current_term"]


def term_sequence(calendar: DataFrame, cur: int | None,
                  suffixes: Sequence[int] | None = None) -> DataFrame:
    """Calendar terms from ``cur`` onward, optionally only those with the given
    suffixes, numbered 1, 2, 3 by ascending code.

    The numbering is a window without partitioning: it runs in one task, which
    is right for a calendar (a few rows per year) and nothing larger.
    """
    rows = calendar.where(F.col("term_code") >= F.lit(cur).cast("int"))
    if suffixes is not None:
        rows = rows.where(term_suffix("term_code").isin(list(suffixes)))
    w = Window.orderBy("term_code")
    return rows.select("term_code", "term_desc", "term_fa_proc_yr",
                       F.row_number().over(w).cast("int").alias("counter"))


def term_labels(enrollments: DataFrame) -> DataFrame:
    """Each distinct enrolled term code with its season-and-year label."""
    codes = enrollments.select(F.col("enr_term_code").alias("termcode")).distinct()
    return codes.select("termcode", term_label("termcode").alias("label"))


def remaining_terms(credits0: str | Column, cfg: ReportConfig) -> Column:
    """Terms of ``credits_per_term`` still needed to reach ``credits_required``."""
    c = F.col(credits0) if isinstance(credits0, str) else credits0
    return ceil_div_int(F.lit(cfg.credits_required) - c, cfg.credits_per_term)


def with_projected_terms(df: DataFrame, calendar: DataFrame, cur: int | None, cfg: ReportConfig,
                         credits0: str = "credits0", calendar_rows: int | None = None) -> DataFrame:
    """Add ``remaining_terms``, ``term_no_summer`` and ``term_all``: the term
    descriptions reached after that many terms on the regular-term calendar and
    on the full calendar (NULL when the count is not positive or runs past the
    calendar). Both sequences are subsets of the calendar and are broadcast
    when the calendar's row count (``calendar_rows``, else counted here) is
    within the broadcast bound.
    """
    no_summer = term_sequence(calendar, cur, cfg.regular_suffixes).select(
        F.col("counter").alias("__ns_counter"), F.col("term_desc").alias("term_no_summer"))
    every = term_sequence(calendar, cur).select(
        F.col("counter").alias("__all_counter"), F.col("term_desc").alias("term_all"))
    if calendar_rows is None:
        small = bounded_broadcast(calendar) is not calendar
    else:
        small = calendar_rows <= MAX_BROADCAST_ROWS
    if small:
        no_summer, every = F.broadcast(no_summer), F.broadcast(every)
    out = df.withColumn("remaining_terms", remaining_terms(credits0, cfg))
    out = out.join(no_summer, F.col("remaining_terms") == F.col("__ns_counter"), "left")
    out = out.join(every, F.col("remaining_terms") == F.col("__all_counter"), "left")
    return out.drop("__ns_counter", "__all_counter")
