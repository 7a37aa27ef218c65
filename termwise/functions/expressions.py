"""Column expressions shared by the report rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import SEASON_BY_SUFFIX


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_skip_null(*parts: str | Column) -> Column:
    """Concatenate text, treating NULL parts as empty (never NULL itself).

    Spark's ``concat`` is NULL when any part is; ``concat_ws`` with an empty
    separator skips NULL parts, which is the behaviour reports expect.
    """
    return F.concat_ws("", *[col(p) for p in parts])


def truncate_decimal(c: str | Column, places: int, precision: int = 9) -> Column:
    """Cut a decimal to ``places`` digits toward zero (never rounds)."""
    x = col(c)
    cut = F.when(x >= 0, F.floor(x, places)).otherwise(F.ceil(x, places))
    return cut.cast(T.DecimalType(precision, places))


def term_label(code: str | Column) -> Column:
    """``202090`` -> ``Fall 2020``, from the code's digits; other suffixes give NULL."""
    s = col(code).cast("string")
    suffix = F.substring(s, 5, 2)
    year = F.substring(s, 1, 4)
    expr = None
    for sfx, season in SEASON_BY_SUFFIX:
        arm = concat_skip_null(F.lit(season + " "), year)
        expr = F.when(suffix == sfx, arm) if expr is None else expr.when(suffix == sfx, arm)
    return expr


def term_suffix(code: str | Column) -> Column:
    """Season part of a YYYYSS code as an integer."""
    return F.pmod(col(code), F.lit(100))


def in_list(c: str | Column, values: Iterable) -> Column:
    return col(c).isin(list(values))


def not_in_list(c: str | Column, values: Iterable) -> Column:
    """``NOT IN`` over literals: NULL input gives NULL, which never passes a test."""
    return ~col(c).isin(list(values))


def band(c: str | Column, bands: Sequence[tuple[str, Decimal, Decimal | None]]) -> Column:
    """First band whose inclusive ``[lo, hi]`` holds the value; NULL when none does."""
    x = col(c)
    expr = None
    for label, lo, hi in bands:
        test = x >= F.lit(lo) if hi is None else x.between(F.lit(lo), F.lit(hi))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def mapped_or_same(c: str | Column, mapping: Sequence[tuple[str, str]]) -> Column:
    """Replace exact matches of ``mapping``'s keys; other values, NULL included, pass through."""
    x = col(c)
    expr = None
    for raw, group in mapping:
        expr = F.when(x == raw, F.lit(group)) if expr is None else expr.when(x == raw, F.lit(group))
    return x if expr is None else expr.otherwise(x)


def course_is(subject: str | Column, number: str | Column, course: str) -> Column:
    """``subject || ' ' || number = course`` with NULL parts counting as empty.

    When ``course`` holds exactly one blank, the concatenation can only equal it
    with ``subject`` the text before the blank and ``number`` the text after, so
    the test is split into two equalities that the Parquet reader can push down.
    """
    if course.count(" ") == 1:
        subj, numb = course.split(" ")
        return (col(subject) == subj) & (col(number) == numb)
    return concat_skip_null(subject, F.lit(" "), number) == course


def ceil_div_int(num: Column, den: Decimal | int) -> Column:
    """Exact ceiling of a decimal quotient, as an integer."""
    return F.ceil(num / F.lit(Decimal(den))).cast("int")
