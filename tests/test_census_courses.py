"""Census and course jobs agree with reference SQL; approximate jobs stay
within their stated error against exact counts."""

import os

import pytest

from termwise.plans import census, courses
from termwise.sqlref import reference_sql

from .oracle import duck

JOBS = {
    "headcount_by_term_program": census.run_headcount_by_term_program,
    "enrollment_trend_by_term": census.run_enrollment_trend_by_term,
    "advisor_caseload": census.run_advisor_caseload,
    "credit_band_mix": census.run_credit_band_mix,
    "graduation_outlook_counts": census.run_graduation_outlook_counts,
    "course_demand_by_term": courses.run_course_demand_by_term,
    "course_drop_rates": courses.run_course_drop_rates,
    "course_pairs_same_term": courses.run_course_pairs_same_term,
    "billed_vs_registered_hours": courses.run_billed_vs_registered_hours,
    "grade_distribution_by_course": courses.run_grade_distribution_by_course,
    "section_demand_by_term": courses.run_section_demand_by_term,
    "frequent_courses": courses.run_frequent_courses,
}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_distinct_students_within_error(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = {(r[0], r[1], r[2]): r[4] for r in duck(base, reference_sql("course_demand_by_term")) if r[3] > 0}
    got = {(r.termcode, r.subject, r.number): r.students
           for r in courses.run_approx_distinct_students_by_course(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_gpa_quantiles_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    values = {}
    for t, lvl, g in duck(base, "SELECT tgpa_term_code, tgpa_level_code, tgpa_term_gpa FROM gpa_terms "
                                "WHERE tgpa_term_gpa IS NOT NULL"):
        values.setdefault((t, lvl), []).append(float(g))
    rows = courses.run_approx_term_gpa_quantiles(spark, base).collect()
    assert {(r.termcode, r.level) for r in rows} == set(values)
    for r in rows:
        vs = values[(r.termcode, r.level)]
        assert r.n == len(vs)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            v = float(v)
            assert sum(x <= v for x in vs) >= (q - 0.01) * len(vs)
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * len(vs)


def test_frequent_courses_thresholds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    true = {}
    for t, s, n, share in duck(base, """
        SELECT reg_term_code, reg_crse_subj_code, reg_crse_numb,
               count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY reg_term_code)
        FROM (SELECT DISTINCT * FROM registrations) r WHERE reg_crse_status_code IN ('RE', 'RW')
        GROUP BY 1, 2, 3"""):
        true[(t, s, n)] = share
    got = {(r.termcode, r.subject, r.number): r.share for r in courses.run_frequent_courses(spark, base).collect()}
    for k, share in true.items():
        if share >= 0.05:
            assert k in got
        if share < 0.04:
            assert k not in got
    for k, share in got.items():
        assert abs(share - true[k]) <= 0.005
