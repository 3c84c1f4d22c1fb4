"""Roster patch rules on records and patches built here (made-up students)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskframe.operators import roster as ro
from riskframe.sources.schemas import struct_type

T0 = dt.datetime(2026, 10, 1, 9, 0)


def _patch(event_id, minutes, sid, fields, **values):
    row = {"event_id": event_id, "event_time": T0 + dt.timedelta(minutes=minutes), "user": "staff1",
           "id": sid, "set_fields": fields}
    for name in ["risk", "tier", "gpa", "attendance", "lmsLogins", "facilityAccess", "explanation",
                 "intervention", "shap"]:
        row[name] = values.get(name)
    return row


@pytest.fixture(scope="module")
def roster(spark):
    snap = spark.createDataFrame(
        [("S1", "Ana Example", "Biology", 2, 3.1, 2.9, 0.0, 80, 12, 4, 2, 3, 6, "low"),
         ("S2", "Ben Example", "History", None, None, 3.0, 3.2, 55, 4, 0, 0, 12, 3, "High"),
         ("S2", "Ben Example", "History", None, None, 3.0, 3.2, 55, 4, 0, 0, 12, 3, "High")],
        struct_type("student_snapshot"))
    return ro.base_roster(snap)


@pytest.fixture(scope="module")
def patches(spark):
    rows = [
        _patch(1, 0, "S1", ["risk", "tier"], risk=0.8, tier="high"),
        _patch(2, 10, "S1", ["tier"], tier=None),                       # explicit null clears
        _patch(3, 5, "S1", ["tier", "attendance"], tier="medium", attendance=40),  # late, older
        _patch(4, 1, "S9", ["risk"], risk=0.1),                         # unknown student
        _patch(5, 2, "S2", ["gpa"], gpa=[2.0]),
        _patch(5, 2, "S2", ["gpa"], gpa=[2.0]),                         # repeated event
    ]
    return spark.createDataFrame(rows, struct_type("roster_patch"))


def test_field_rules(roster, patches):
    out = {r.id: r for r in ro.apply_patches(roster, patches).collect()}
    assert set(out) == {"S1", "S2"}
    s1 = out["S1"]
    assert s1.risk == 0.8 and s1.tier is None and s1.attendance == 40
    assert s1.lastUpdated == dt.date(2026, 10, 1)
    assert out["S2"].gpa == [2.0] and out["S2"].year == 1 and out["S2"].risk is None


def test_result_does_not_depend_on_row_order(roster, patches):
    a = sorted(map(str, ro.apply_patches(roster, patches).collect()))
    b = sorted(map(str, ro.apply_patches(roster, patches.orderBy(F.desc("event_id")).repartition(3)).collect()))
    assert a == b


def test_audit_levels_follow_tier_after_each_patch(roster, patches):
    got = [(r.event_id, r.level) for r in ro.audit_trail(roster, patches).collect()]
    assert got == [(2, "info"), (3, "medium"), (5, "info"), (1, "high")]


def test_unknown_role_is_rejected(roster):
    with pytest.raises(ro.UnknownRoleError):
        ro.project_by_role(roster, "visitor")
    assert "shap" not in ro.project_by_role(roster, "welfare").columns
    assert "shap" in ro.project_by_role(roster, "admin").columns


def test_statistics_of_empty_roster(spark, roster):
    row = ro.risk_statistics(roster.limit(0)).first()
    assert (row.total, row.mean_risk) == (0, 0.0)
