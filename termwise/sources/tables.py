"""Declared schemas of the student-record extracts and a checked loader.

Every job reads its inputs through :func:`load_table`, which fails fast when a
declared column is missing or arrives with another type. Extract files drift
(a code column turning numeric, a timestamp gaining a zone); catching that at
load time is cheaper than a silently wrong report.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_TS, _D = T.TimestampNTZType(), T.DateType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "term_calendar": _schema(
        ("term_code", _I), ("term_desc", _S), ("term_acyr_code", _I),
        ("term_start_date", _D), ("term_fa_proc_yr", _S)),
    "students": _schema(
        ("stu_pidm", _L), ("stu_id", _S), ("stu_first", _S), ("stu_last", _S),
        ("stu_email", _S), ("stu_city", _S), ("stu_zip", _S), ("stu_state", _S)),
    "enrollments": _schema(
        ("enr_pidm", _L), ("enr_term_code", _I), ("enr_term_desc", _S), ("enr_category_code", _S),
        ("enr_hours_bill", _dec(7, 2)), ("enr_nds_code", _S), ("enr_level_code", _S),
        ("enr_degree_code", _S), ("enr_program_code", _S), ("enr_program_desc", _S),
        ("enr_major_desc", _S), ("enr_campus_code", _S), ("enr_advisor", _S),
        ("enr_partnership_type", _S), ("enr_college_code", _S), ("enr_activity_ts", _TS)),
    "gpa_lifetime": _schema(
        ("lgpa_pidm", _L), ("lgpa_level_code", _S), ("lgpa_overall_earned", _dec(7, 2)),
        ("lgpa_overall_gpa", _dec(9, 6))),
    "gpa_terms": _schema(
        ("tgpa_pidm", _L), ("tgpa_term_code", _I), ("tgpa_level_code", _S),
        ("tgpa_hours_attempted", _dec(7, 2)), ("tgpa_term_gpa", _dec(9, 6)),
        ("tgpa_cumulative_hrs_earned", _dec(7, 2))),
    "cohort_members": _schema(
        ("hp3_pidm", _L), ("hp3_term_code", _I), ("hp3_added_ts", _TS)),
    "cohort_years": _schema(
        ("pidm", _L), ("term_code", _I), ("year_code", _S)),
    "degree_applications": _schema(
        ("dap_pidm", _L), ("dap_term_code", _I), ("dap_term_desc", _S), ("dap_appl_ts", _TS)),
    "degrees_awarded": _schema(
        ("deg_pidm", _L), ("deg_term_code", _I), ("deg_term_desc", _S),
        ("deg_degree_code", _S), ("deg_level_code", _S)),
    "registrations": _schema(
        ("reg_pidm", _L), ("reg_term_code", _I), ("reg_crn", _S), ("reg_crse_subj_code", _S),
        ("reg_crse_numb", _S), ("reg_crse_status_code", _S), ("reg_credit_hr", _dec(5, 2)),
        ("reg_grade_code", _S), ("reg_activity_ts", _TS), ("reg_loaded_ts", _TS)),
    "enrollment_updates": _schema(
        ("upd_id", _L), ("upd_ts", _TS), ("upd_op", _S), ("enr_pidm", _L), ("enr_term_code", _I),
        ("enr_program_code", _S), ("enr_level_code", _S), ("enr_hours_bill", _dec(7, 2)),
        ("enr_campus_code", _S), ("enr_partnership_type", _S)),
}

# Per-table key columns (student key, term key) used by validation and quarantine.
STUDENT_KEY = {
    "students": "stu_pidm", "enrollments": "enr_pidm", "gpa_lifetime": "lgpa_pidm",
    "gpa_terms": "tgpa_pidm", "cohort_members": "hp3_pidm", "cohort_years": "pidm",
    "degree_applications": "dap_pidm", "degrees_awarded": "deg_pidm", "registrations": "reg_pidm",
    "enrollment_updates": "enr_pidm",
}
TERM_KEY = {
    "term_calendar": "term_code", "enrollments": "enr_term_code", "gpa_terms": "tgpa_term_code",
    "cohort_members": "hp3_term_code", "cohort_years": "term_code",
    "degree_applications": "dap_term_code", "degrees_awarded": "deg_term_code",
    "registrations": "reg_term_code", "enrollment_updates": "enr_term_code",
}


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in declared order, or raise."""
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for fld in declared.fields:
        if fld.name not in found:
            problems.append(f"missing column {fld.name}")
        elif found[fld.name] != fld.dataType:
            problems.append(
                f"column {fld.name} is {found[fld.name].simpleString()}, "
                f"declared {fld.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[fld.name for fld in declared.fields])


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table as Parquet and check it against its declared schema."""
    return check_schema(spark.read.parquet(table_path(base_dir, name)), name)


@dataclass(frozen=True)
class Sources:
    """Source tables of one extract folder, each read and checked once per
    ``Sources`` object (file listing and footer reads happen on first use)."""

    spark: SparkSession
    base_dir: str
    _loaded: dict = field(default_factory=dict, compare=False, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = load_table(self.spark, self.base_dir, name)
        return self._loaded[name]

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """The same sources with some tables replaced."""
        return Sources(self.spark, self.base_dir, self._loaded | tables)

    def of_students(self, pidms: DataFrame) -> "Sources":
        """Only the rows of the students in ``pidms`` (one column, ``pidm``). Rows
        without a student stay, as an exclusion list with a NULL excludes everyone."""
        def cut(name: str, key: str) -> DataFrame:
            table = self.table(name)
            return table.join(pidms, table[key] == pidms["pidm"], "left_semi").unionByName(table.where(F.col(key).isNull()))

        return self.with_tables(**{name: cut(name, key) for name, key in STUDENT_KEY.items()})
