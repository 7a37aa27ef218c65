"""Rule coverage, roster refresh, registration pace, the research extract and course paths."""

import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termwise.config import DEFAULT_CONFIG
from termwise.plans import courses, coverage, refresh, research
from termwise.plans.merge import apply_changes, clean_changes
from termwise.plans.roster import ReportRun
from termwise.sources.sinks import checkpointed
from termwise.sources.tables import Sources

from .oracle import rows

JOBS = {
    "roster_rule_coverage": coverage.run_roster_rule_coverage,
    "roster_refresh": refresh.run_roster_refresh,
    "registration_pace": courses.run_registration_pace,
    "research_extract": research.run_research_extract,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batches_of_changes_lead_to_the_full_roster(spark, data_root, folder):
    run = ReportRun.open(spark, os.path.join(data_root, folder), DEFAULT_CONFIG)
    feed = run.src.enrollment_updates
    middle = feed.agg(F.percentile_approx("upd_id", 0.5)).first()[0]
    roster, left_out = refresh.split_roster(run)
    enrollments = run.src.enrollments
    for batch in (feed.where(F.col("upd_id") <= middle), feed.where(F.col("upd_id") > middle)):
        now = refresh.replace(run, src=run.src.with_tables(enrollments=enrollments))
        roster, left_out = map(checkpointed, refresh.refreshed(now, roster, left_out, batch))
        enrollments = apply_changes(enrollments, clean_changes(batch))
    whole = refresh.split_roster(refresh.replace(run, src=run.src.with_tables(enrollments=apply_changes(run.src.enrollments, clean_changes(feed)))))
    assert rows(roster.collect()) == rows(whole[0].collect())
    assert rows(left_out.collect()) == rows(whole[1].collect())


def test_released_groups_are_never_small(spark):
    # Made-up counts: one large group, two small ones that are large together, and one that stays small.
    counts = spark.createDataFrame([(2019, "UG", "IL", "606", 12), (2019, "UG", "IL", "601", 6), (2019, "UG", "IL", "602", 5), (2019, "GR", None, None, 3)],
                                   "entry_year int, level string, state string, zip3 string, students long")
    found = research.hide_small_groups(counts, 10).groupBy(*research.TRAITS).agg(F.sum("students")).collect()
    assert {tuple(r) for r in found} == {(2019, "UG", "IL", "606", 12), (2019, "UG", "IL", None, 11)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_course_paths_by_direct_counting(spark, data_root, folder):
    src = Sources(spark, os.path.join(data_root, folder))
    until = {}
    for r in src.degrees_awarded.collect():
        until[r.deg_pidm] = min(r.deg_term_code, until.get(r.deg_pidm, r.deg_term_code))
    taken = {p: {} for p in until}
    for r in src.registrations.where("reg_crse_status_code in ('RE', 'RW')").collect():
        if r.reg_term_code <= until.get(r.reg_pidm, 0):
            taken[r.reg_pidm].setdefault(r.reg_term_code, set()).add(f"{r.reg_crse_subj_code} {r.reg_crse_numb}")

    def followed(path, terms):
        left = list(path)
        for term in sorted(terms):
            if left and left[0] in terms[term]:
                left.pop(0)
        return not left

    # Paths of up to two courses are counted for everybody, longer ones where they are listed.
    counts = Counter()
    for terms in taken.values():
        counts.update({(c,) for cs in terms.values() for c in cs} | {(a, b) for s, t in itertools.combinations(sorted(terms), 2) for a in terms[s] for b in terms[t]})
    found = {tuple(r.path.split(" > ")): r for r in courses.run_graduate_course_paths(spark, os.path.join(data_root, folder)).collect()}
    assert {p: r.students for p, r in found.items() if r.courses <= 2} == {p: n for p, n in counts.items() if 10 * n >= len(until)}
    for path, r in found.items():
        assert r.courses == len(path) and r.students == sum(followed(path, t) for t in taken.values())
        assert len(path) == 1 or all(path[:k] + path[k + 1:] in found for k in range(len(path)))
