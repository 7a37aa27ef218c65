"""Hand-built cases for the report rules, relational operators and skew splits.

Every row built in this module is made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from termwise.config import DEFAULT_CONFIG as CFG
from termwise.functions.expressions import concat_skip_null, course_is, term_label, truncate_decimal
from termwise.operators.relational import dense_sequence, exclude_null_aware, latest_rows
from termwise.plans import classify as cl
from termwise.plans import quality
from termwise.plans import term_calendar as cal
from termwise.sources.tables import SCHEMAS


def test_credit_bands_and_gaps(spark):
    vals = ["0", "44.9", "44.95", "45", "89.9", "89.95", "90", "134.95", "135", "-1"]
    df = spark.createDataFrame([(Decimal(v), "UG") for v in vals] + [(None, "UG"), (Decimal("50"), "GR")],
                               "credits decimal(7,2), deg_level string")
    credits, band = cl.credit_columns("deg_level", "credits", CFG)
    got = [(r[0], r[1]) for r in df.select(credits, band).collect()]
    assert [b for _, b in got] == ["< 45", "< 45", None, "45 - 89.9", "45 - 89.9", None, "90 - 134.9", None,
                                   ">= 135", None, "< 45", None]
    assert got[10][0] == Decimal("0.00") and got[11][0] is None


def test_school_year_arms(spark):
    rows = [("GE", "Pathways", "Y1", None), ("UG", "Pathways", "Y2", None), ("UG", "Pathways", "y2", Decimal("20")),
            ("UG", "Pathways", "Y7+", None), ("UG", "Day Time", None, Decimal("44.95")),
            ("UG", "Day Time", None, Decimal("89.95")), ("GR", "Day Time", None, Decimal("135")),
            ("UG", None, None, Decimal("20")), ("UG", "Day Time", None, None)]
    df = spark.createDataFrame(rows, "lvl string, part string, yr string, credits decimal(7,2)")
    got = [r[0] for r in df.select(cl.school_year("lvl", "part", "yr", "credits", CFG)).collect()]
    assert got == ["Masters", "Sophomore", None, "Continuing Senior", "Freshman", None, "Senior", None, "Freshman"]


def test_advisor_routing(spark):
    rows = [("UG", "Day Time", "NT", "BA GSE"), ("UG", "Day Time", "NT", "BA ECE"), ("UG", "Day Time", None, "BA BA"),
            ("GR", "Day Time", "CH", "BS MGT"), ("GR", None, "CH", "BA BA"), ("UG", "Partner online", "TA", "X"),
            ("UG", "Partner Online", "TA", "X"), ("UG", "Day Time", "WH", "BA BA"), ("UG", "Day Time", "TA", "AAS_CULA")]
    df = spark.createDataFrame(rows, "lvl string, part string, campus string, program string")
    got = [r[0] for r in df.select(cl.career_advisor("lvl", "part", "campus", "program", CFG)).collect()]
    assert got == ["ADVISOR_D", "ADVISOR_A", "Unassigned", "Graduate/Alumni Advisor", "ADVISOR_E", "ADVISOR_B",
                   "Unassigned", "ADVISOR_C", "ADVISOR_G"]


def test_partnership_groups_exact(spark):
    vals = ["Non-partnership", "Non-Partnership", "Day Time", "Day Time ", "Partner Online", "Partner online",
            "Univ Online", None]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    got = [r[0] for r in df.select(cl.partnership_group("p", CFG)).collect()]
    assert got == ["Transfer", "Non-Partnership", "Transfer", "Day Time ", "Univ Online", "Partner online",
                   "Univ Online", None]


def test_text_and_number_helpers(spark):
    df = spark.createDataFrame([(None, "L1", Decimal("3.999999"), 202120, "CAR", "218"),
                                ("A", None, Decimal("1.15"), 202090, "CAR 2", "18")],
                               "f string, l string, g decimal(9,6), t int, s string, n string")
    got = df.select(concat_skip_null("f", F.lit(" "), "l"), truncate_decimal("g", 2), term_label("t"),
                    course_is("s", "n", "CAR 218")).collect()
    assert tuple(got[0]) == (" L1", Decimal("3.99"), None, True)
    assert tuple(got[1]) == ("A ", Decimal("1.15"), "Fall 2020", False)


def test_latest_rows_keeps_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, 202130, "a"), (1, 202130, "b"), (1, 202090, "c"), (2, None, "d"),
                                (None, 202190, "e"), (3, 202010, "f")], "k long, t int, v string")
    got = sorted(tuple(r) for r in latest_rows(df, "k", "t").collect())
    assert got == [(1, 202130, "a"), (1, 202130, "b"), (3, 202010, "f")]


def test_not_in_semantics_per_term(spark):
    left = spark.createDataFrame([(1, 10), (2, 10), (None, 10), (1, 20), (None, 30), (5, 30)], "p long, t int")
    right = spark.createDataFrame([(1, 10), (None, 20), (9, 20)], "k long, rt int")
    got = sorted((tuple(r) for r in exclude_null_aware(left, right, left_key="p", right_key="k", left_part="t",
                                                       right_part="rt").collect()), key=repr)
    # term 10: 1 removed, NULL removed; term 20: a NULL member removes everything; term 30: no members.
    assert got == sorted([(2, 10), (None, 30), (5, 30)], key=repr)


def test_dense_sequence_numbers_every_row_once(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.lit("x").alias("d"))
    out = dense_sequence(df, ["k", "d"], "n", buckets=7)
    got = sorted((r.k, r.n) for r in out.collect())
    assert [n for _, n in got] == list(range(1, 5001))


def test_current_term_boundaries(spark, data_root):
    import os
    from termwise.sources.tables import load_table
    calendar = load_table(spark, os.path.join(data_root, "sf0.001"), "term_calendar")
    assert cal.resolve_current_term(calendar, dt.date(2021, 4, 15)) == 202130
    assert cal.resolve_current_term(calendar, dt.date(2021, 3, 29)) == 202120
    assert cal.resolve_current_term(calendar, dt.date(1990, 1, 1)) is None


def test_quarantine_regenerates_copies_in_chunks(spark):
    made_up = [Row(a=1, b="x")] * 10 + [Row(a=2, b="y")] * 2 + [Row(a=3, b=None)]
    df = spark.createDataFrame(made_up, "a int, b string")
    clean, bad = quality._quarantine(df, F.lit(None).cast("string"), ["a", "b"])
    assert sorted(tuple(r) for r in clean.collect()) == sorted([(1, "x"), (2, "y"), (3, None)], key=repr)
    copies = quality.copies_of(df.groupBy("a", "b").agg((F.count(F.lit(1)) - 1).alias("n")), "n", chunk=3)
    assert sorted(tuple(r)[:2] for r in copies.collect()) == [(1, "x")] * 9 + [(2, "y")]


def test_shared_email_pairs_split_into_buckets(spark):
    # Made-up contact rows: seven records share one address, in varied case and blanks.
    rows = [(i, "ID", "F", "L", (" Same@Example.EDU " if i % 2 else "same@example.edu"), None, None, None)
            for i in range(1, 8)] + [(8, "ID", "F", "L", None, None, None, None),
                                     (9, "ID", "F", "L", "", None, None, None),
                                     (10, "ID", "F", "L", "other@example.edu", None, None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["students"])
    got = sorted((r.pidm_a, r.pidm_b) for r in quality.duplicate_student_contacts(df, chunk=2).collect())
    assert got == [(a, b) for a in range(1, 8) for b in range(a + 1, 8)]


def test_schema_mismatch_fails_the_load(spark, tmp_path):
    from termwise.sources.tables import SchemaMismatch, check_schema
    bad = spark.createDataFrame([(1, "x")], "term_code string, term_desc string")
    with pytest.raises(SchemaMismatch):
        check_schema(bad, "term_calendar")


def _outcome_rows(spark, rows):
    schema = ("pidm long, partnership string, grad_n long, grad_desc string, app_n long, app_desc string, "
              "near_n long, near_desc string, term_no_summer string, term_all string")
    return spark.createDataFrame(rows, schema).select(cl.graduation_outcome(CFG).alias("g"))


def test_graduation_lookup_fails_only_in_the_taken_arm(spark):
    ok = _outcome_rows(spark, [
        (1, "Day Time", 1, "Fall 2020", 2, "Spring 2021", None, None, "Fall 2021", "Summer 2021"),
        (2, "Pathways", None, None, None, None, 1, None, "Fall 2021", "Summer 2021"),
        (3, "Pathways", None, None, None, None, None, None, "Fall 2021", "Summer 2021"),
        (4, "Day Time", None, None, None, None, None, None, "Fall 2021", "Summer 2021"),
        (5, "Non-partnership", None, None, None, None, None, None, "Fall 2021", "Summer 2021"),
        (6, "Day Time", None, None, None, None, None, None, None, "Summer 2021"),
    ]).collect()
    assert [r.g for r in ok] == ["Fall 2020 Graduate", " Estimated", "Fall 2021 Estimated",
                                 "Summer 2021 Estimated", "Missed", "N/A"]
    with pytest.raises(Exception, match="several values"):
        _outcome_rows(spark, [(7, "Day Time", None, None, 2, "Spring 2021", None, None, "x", "y")]).collect()
    with pytest.raises(Exception, match="several values"):
        _outcome_rows(spark, [(8, "Day Time", 2, "Fall 2020", None, None, None, None, "x", "y")]).collect()


def test_pairs_within_groups_forms_each_pair_once(spark):
    from termwise.operators.relational import pairs_within_groups
    rows = [("g1", i) for i in range(12)] + [("g1", 3), ("g2", 1), ("g3", 5), ("g3", 6)]
    df = spark.createDataFrame(rows, "g string, item int")
    got = sorted(tuple(r) for r in pairs_within_groups(df, ["g"], "item", chunk=4).collect())
    want = sorted([("g1", a, b) for a in range(12) for b in range(a + 1, 12)] + [("g3", 5, 6)])
    assert got == want


def test_run_terms_from_one_calendar_aggregate(spark, data_root):
    import os
    from termwise.sources.tables import load_table
    calendar = load_table(spark, os.path.join(data_root, "sf0.01"), "term_calendar")
    cur, award, n = cal.resolve_run_terms(calendar, CFG)
    assert cur == 202130 and award == [202060, 202090, 202110] and n == calendar.count()
    later = cal.resolve_run_terms(calendar, CFG.with_(as_of=dt.date(2021, 3, 29), acyr=2020))
    assert later[0] == 202120 and 202130 not in later[1]


def test_session_settings_helper():
    from pyspark.sql import SparkSession
    from termwise.session import RECOMMENDED, configure
    builder = configure(SparkSession.Builder(), 64)
    options = builder._options
    assert options["spark.sql.shuffle.partitions"] == "64"
    assert all(options[k] == v for k, v in RECOMMENDED.items())
