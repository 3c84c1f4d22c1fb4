"""Activity jobs: laws of withdrawal spells, and profiles against the exact values."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict

import pytest

from riskframe.plans import activity_jobs as aj
from riskframe.sources.tables import read_table

DAY = dt.date(2026, 1, 5)


def _weeks(spark, logins, step=7):
    rows = [("S1", DAY + dt.timedelta(days=step * i), n) for i, n in enumerate(logins)]
    return spark.createDataFrame(rows, "StudentID string, WeekOf date, LoginFrequency int")


def test_spell_ends_at_a_gap_an_unknown_week_and_a_normal_one(spark):
    # Half of the habit exactly isn't low; the first four weeks have no habit.
    found = aj.low_spells(_weeks(spark, [10, 10, 10, 10, 5, 1, 1, None, 1, 20, 0])).collect()
    spells = {(row.first_week - DAY).days // 7: row.weeks for row in found}
    assert spells == {5: 2, 8: 1, 10: 1}
    assert {row.habit for row in found if row.weeks == 2} == {9.0}


def test_low_days_that_are_not_a_week_apart_are_spells_of_their_own(spark):
    found = aj.low_spells(_weeks(spark, [10] * 8 + [1, 1], step=8)).collect()
    assert sorted(row.weeks for row in found) == [1, 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_lie_within_the_stated_error(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = defaultdict(list)
    for table, (day, fact_id, measures) in aj.PROFILED.items():
        for row in read_table(spark, root, table).select(
                fact_id, "StudentID", day, *measures).distinct().collect():
            semester = f"{row[day].year}-S{1 if row[day].month <= 6 else 2}"
            for measure in measures:
                if row[measure] is not None:
                    exact[measure, semester].append((row[measure], row.StudentID))
    found = aj.period_activity_profile(spark, root).collect()
    semesters = defaultdict(list)
    for measure, semester in exact:
        semesters[measure].append(semester)
    assert {(r.measure, r.first_semester, r.last_semester) for r in found} == {
        (m, a, b) for m, names in semesters.items() for a in names for b in names if a <= b}
    for row in found:
        facts = [fact for name in semesters[row.measure]
                 if row.first_semester <= name <= row.last_semester
                 for fact in exact[row.measure, name]]
        values, students = sorted(v for v, _ in facts), len({s for _, s in facts})
        assert row.n == len(values)
        assert abs(row.students - students) <= (1 if students < 20 else 0.05 * students)
        for share, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert first <= last
            slack = 0.02 * len(values) + 1
            assert first - slack <= share * len(values) <= last + slack


def test_profiles_are_answered_without_the_facts(spark, data_root):
    aj.period_activity_profile(spark, f"{data_root}/sf0.001").collect()
    files = aj.period_activity_profile(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and all("activity-summaries" in file for file in files)
