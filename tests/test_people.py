"""Persons behind student records, against reference SQL and a plain search."""

import itertools
import os
import random

import pytest

from termwise.operators.components import shared_value_links
from termwise.plans.people import match_names, person_crosswalk, run_student_person_crosswalk
from termwise.sources.tables import SCHEMAS
from termwise.sqlref import reference_sql

from .oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crosswalk_matches_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = run_student_person_crosswalk(spark, base)
    assert assert_same(found, base, reference_sql("student_person_crosswalk"))
    assert found.where("records > 1").count() > 0


def students(spark, rows):
    return spark.createDataFrame([(p, f"S{p}", first, last, email, None, code, None) for p, first, last, email, code in rows], SCHEMAS["students"])


def test_chains_of_both_kinds(spark):
    # Made-up people; 1-2 share an email, 2-3 a name and ZIP, 3-4 an email again.
    rows = [(4, "Zoe", "Ray", "z@x", "11111"), (1, "Ann", "Lee", "a@x", "12345"), (2, "ANN", "Day", " A@X ", "12345-1"), (3, "ann", "day", "Z@x", "12345"),
            (7, None, "Day", None, "12345"), (8, None, "Day", "no address", "12345"), (9, "Ann", "Day", None, None)]
    found = {r.pidm: (r.person_id, r.records) for r in person_crosswalk(students(spark, rows)).collect()}
    assert found == {p: (1, 4) for p in (1, 2, 3, 4)} | {p: (p, 1) for p in (7, 8, 9)}
    assert person_crosswalk(students(spark, rows).limit(0)).count() == 0


def test_a_shared_value_is_linked_in_linear_size(spark):
    rows = spark.range(5000).selectExpr("id AS pidm", "if(id % 3 = 0, 'shared', concat('own', id)) AS email")
    links = shared_value_links(rows, "email", "pidm", salts=16).collect()
    assert len(links) <= 5000 / 3 + 16
    # No node but the smallest of all gathers more than its group's share.
    most = max(len(list(g)) for _, g in itertools.groupby(sorted(r.hub for r in links)))
    assert most < 2 * 5000 / 3 / 16 + 16


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:]


def test_names_within_one_typing_error(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abé", k=rng.randint(1, 4)))
    people = [(p, word(), word(), None, rng.choice(["11111", "22222"])) for p in range(200)] + [(900, None, "x", None, "11111")]
    entries = [(i, f"{word()} {word()}".upper(), rng.choice(["11111", "22222", None])) for i in range(150)] + [(998, "", "11111"), (999, None, "11111")]
    found = match_names(spark.createDataFrame(entries, "entry_id long, name string, zip5 string"), students(spark, people)).collect()
    want = {}
    for i, name, code in entries:
        near = [p for p, f, l, _, z in people if f and name is not None and z == code and one_edit(name.lower(), f"{f} {l}")]
        want[i] = (len(near), near[0] if len(near) == 1 else None)
    assert {r.entry_id: (r.candidates, r.pidm) for r in found} == want and len(found) == len(entries)
