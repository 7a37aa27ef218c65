"""Plain text, language and address of web pages."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>", re.I)
_TAG = re.compile(r"</?[a-z!?][^<>]*>", re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")


def plain_text(page: str | None) -> str:
    """Visible text, one line for each block of the page."""
    text = _HIDDEN.sub(" ", page or "").replace("\r", " ").replace("\n", " ")
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", text)))
    return _LINES.sub("\n", _BLANKS.sub(" ", text)).strip()


def page_text(page: Column) -> Column:
    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pages.map(plain_text)

    return of(page)


def declared_language(page: Column) -> Column:
    """Main part of the ``lang`` attribute of the html element, in lower case; null without one."""
    return F.nullif(F.lower(F.regexp_extract(page, r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})""", 1)), F.lit(""))


def host(url: Column) -> Column:
    return F.lower(F.try_parse_url(url, F.lit("HOST")))
