"""Semester aggregates of the daily and weekly facts, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from riskframe.operators import facts, panel
from riskframe.plans.common import Tables

CAMPUS = ("BehaviourID long, StudentID string, RecordDate date, AttendanceRate double, "
          "LibraryVisits int, DiningSwipes int, LateNightWiFiSessions int, RecreationFacilityUse int")


@pytest.fixture(scope="module")
def campus(spark):
    day, next_day = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    return spark.createDataFrame([
        (7, "a", day, 10.0, 9, 9, 9, 9), (3, "a", day, None, 1, 2, 3, 4), (3, "a", day, None, 1, 2, 3, 4),
        (8, "a", next_day, 50.0, 3, 4, 5, 6), (9, "b", day, 70.0, 0, 0, 0, 0)], CAMPUS)


def test_a_day_counts_once_with_its_first_row(campus):
    got = {row.StudentID: tuple(row)[1:] for row in panel.campus_by_semester(campus).collect()}
    assert got == {"a": ("2026-S1", 50.0, 2.0, 3.0, 4.0, 5.0), "b": ("2026-S1", 70.0, 0, 0, 0, 0)}


def test_facts_are_shuffled_once(campus):
    plan = panel.campus_by_semester(campus)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_large_facts_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 10)
    rows = spark.range(200).selectExpr("CAST(id % 50 AS STRING) AS StudentID", "id")
    assert facts._dealt_by_student(rows).rdd.getNumPartitions() == 20


def test_the_days_of_a_shared_account_are_spread(spark, monkeypatch):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 10)
    days = spark.range(2000).selectExpr(
        "id AS BehaviourID", "IF(id % 500 = 0, 'own', 'shared') AS StudentID",
        "date_add(DATE '2020-01-01', CAST(id AS INT)) AS RecordDate",
        "50.0D AS AttendanceRate", "1 AS LibraryVisits", "1 AS DiningSwipes",
        "1 AS LateNightWiFiSessions", "1 AS RecreationFacilityUse")
    sizes = [len(part) for part in panel.campus_daily(days).rdd.glom().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 1000


def test_panel_is_kept_again_after_the_cache_was_cleared(spark, data_root):
    for _ in range(2):
        assert Tables(spark, f"{data_root}/sf0.001").panel.storageLevel.useMemory
        spark.catalog.clearCache()
