"""Matched intervention effects on made-up predictions with a known effect."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from riskframe.plans import effect_jobs as ej

START = dt.datetime(2026, 3, 1)
PREDICTION = ("PredictionID long, StudentID string, ModelVersion string, RiskScore decimal(5,4), "
              "PredictionDate timestamp_ntz")
LOG = ("LogID long, StudentID string, PredictionID long, InterventionType string, "
       "DateLogged timestamp_ntz")


def _pairs(spark, scores, log):
    """``scores``: first and second score per student; ids are 10 * student and one more."""
    rows = []
    for student, (version, first, second) in scores.items():
        rows += [(10 * student, f"S{student}", version, Decimal(first), START),
                 (10 * student + 1, f"S{student}", version, Decimal(second), START + dt.timedelta(30))]
    predictions = spark.createDataFrame(rows, PREDICTION)
    found = ej.matched_pairs(predictions, spark.createDataFrame(log, LOG)).collect()
    return {row.PredictionID: row for row in found}


def test_match_is_the_nearest_untreated_score_of_the_same_version(spark):
    inside = START + dt.timedelta(5)
    scores = {1: ("a", "0.5000", "0.3000"), 2: ("a", "0.5200", "0.5000"), 3: ("a", "0.4800", "0.4500"),
              4: ("b", "0.5000", "0.9000"), 5: ("a", "0.9000", "0.1000"), 6: ("a", "0.5000", "0.1000"),
              7: ("b", "0.5500", "0.5000"), 8: ("b", "0.4499", "0.4000")}
    log = [(1, "S1", 10, "Proactive", inside), (2, "S1", 10, "Immediate", inside),
           (3, "S5", 50, "Immediate", inside), (4, "S9", 60, "Immediate", START + dt.timedelta(30)),
           (5, "S7", 70, "Preventive", START), (6, "S8", 80, "Preventive", START)]
    found = _pairs(spark, scores, log)
    # Student 6 is named by a prediction only, and logged too late to be treated.
    assert set(found) == {10, 50, 70, 80}
    assert (found[10].InterventionType, found[10].match_id) == ("Proactive", 20)
    assert abs(found[10].change + 0.2) < 1e-9 and abs(found[10].match_change + 0.02) < 1e-9
    assert found[50].match_id is None
    assert found[70].match_id == 40 and found[80].match_id is None


def test_a_known_effect_is_found_again(spark):
    inside = START + dt.timedelta(1)
    scores = {n: ("a", f"0.{4000 + 7 * n}", f"0.{4000 + 7 * n - (1500 if n % 2 else 500)}")
              for n in range(1, 61)}
    log = [(n, f"S{n}", 10 * n, "Immediate", inside) for n in scores if n % 2]
    pairs = _pairs(spark, scores, log).values()
    assert len(pairs) == 30
    assert all(abs(p.change - p.match_change + 0.1) < 1e-9 for p in pairs)
