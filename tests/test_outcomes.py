"""Outcome jobs agree with reference SQL, or with a brute-force computation
in plain Python where SQL cannot state them simply."""

import os
from collections import defaultdict

import numpy as np
import pytest

from termwise.plans import outcomes

from .oracle import duck

JOBS = {
    "term_persistence": outcomes.run_term_persistence,
    "entry_cohort_outcomes": outcomes.run_entry_cohort_outcomes,
    "time_to_degree": outcomes.run_time_to_degree,
    "stop_out_returns": outcomes.run_stop_out_returns,
    "program_switches": outcomes.run_program_switches,
    "application_outcomes": outcomes.run_application_outcomes,
    "near_completion_without_application": outcomes.run_near_completion_without_application,
    "program_history_versions": outcomes.run_program_history_versions,
    "enrollment_state_projection": outcomes.run_enrollment_state_projection,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_program_history_versions_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    sets = defaultdict(lambda: defaultdict(set))
    for p, t, prog, camp, part, coach in duck(base, """
            SELECT enr_pidm, enr_term_code, enr_program_code, enr_campus_code, enr_partnership_type, enr_advisor
            FROM enrollments WHERE enr_pidm IS NOT NULL AND enr_term_code IS NOT NULL"""):
        sets[p][t].add((prog, camp, part, coach))
    want = []
    for p, terms in sets.items():
        order = sorted(terms)
        runs, start = [], 0
        for i in range(1, len(order) + 1):
            if i == len(order) or terms[order[i]] != terms[order[start]]:
                runs.append((order[start], order[i - 1], terms[order[start]]))
                start = i
        for frm, to, tuples in runs:
            for tup in tuples:
                want.append((p, frm, to) + tup + (to == order[-1],))
    got = [tuple(r) for r in outcomes.run_program_history_versions(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_state_projection_brute_force(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    codes = [r[0] for r in duck(base, "SELECT term_code FROM term_calendar WHERE term_code % 100 IN (10, 30, 90) "
                                      "ORDER BY 1")]
    enrolled = defaultdict(set)
    for p, t in duck(base, "SELECT DISTINCT enr_pidm, enr_term_code FROM enrollments "
                           "WHERE enr_pidm IS NOT NULL AND enr_term_code IS NOT NULL"):
        enrolled[p].add(t)
    degree = dict(duck(base, "SELECT deg_pidm, min(deg_term_code) FROM degrees_awarded GROUP BY 1"))

    def state(p, t):
        if p in degree and degree[p] <= t:
            return "G"
        if t in enrolled.get(p, ()):
            return "E"
        if enrolled.get(p) and min(enrolled[p]) < t:
            return "S"
        return None

    people = set(enrolled) | set(degree)
    idx = {"E": 0, "S": 1, "G": 2}
    m = np.zeros((3, 3))
    for a, b in zip(codes, codes[1:]):
        if 201990 <= a <= 202110:
            for p in people:
                sa = state(p, a)
                if sa:
                    m[idx[sa], idx[state(p, b)]] += 1
    pm = m / m.sum(axis=1, keepdims=True)
    v = np.zeros(3)
    for p in people:
        s = state(p, 202130)
        if s:
            v[idx[s]] += 1
    got = {(r.step, r.state): r.expected for r in outcomes.run_enrollment_state_projection(spark, base).collect()}
    for k in range(1, 7):
        v = v @ pm
        for s, i in idx.items():
            assert got[(k, s)] == pytest.approx(v[i], rel=1e-9)
