"""Reference SQL of the jobs, written for DuckDB over the source tables
registered as views under their table names. Tests run each job and its
reference query on the same files and compare the rows.

``{other_job}`` in a query stands for that job's query, and
``{other_job AS OF 2021-01-15}`` for the same with another "today". In
``{other_job MARKED}``, values that stop the job are texts that start with ``!``."""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDED = re.compile(r"\{([a-z]\w+)(?: AS OF ([\d-]+))?( MARKED)?\}")


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from the package (the file sits beside its job)."""
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(name)

    def included(found: re.Match) -> str:
        text = reference_sql(found[1]).replace("2021-04-15", found[2] or "2021-04-15")
        return text.replace("error(", "concat('!', ") if found[3] else text

    return _INCLUDED.sub(included, hits[0].read_text())


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
