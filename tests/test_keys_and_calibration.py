import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.operators.calibration import calibrate, fit_calibration
from riskframe.operators.keys import accepted_keys, carry
from riskframe.plans.maintenance_jobs import carry_key_updates
from riskframe.plans.monitoring_jobs import calibrate_risk_scores, with_outcome
from riskframe.sources.sinks import published
from riskframe.sources.tables import read_table


def test_colliding_keys_are_refused(spark):
    parent = spark.createDataFrame([(k,) for k in ("S1", "S2", "T2", "S3", "A3", "A4")], "id string")
    proposed = spark.createDataFrame([("S1", "A1"), ("S2", "A2"), ("T2", "A2"), ("S3", "A3"),
                                      ("A4", "A4")], "old string, new string")
    accepted, refused = accepted_keys(parent, "id", proposed)
    assert [tuple(r) for r in accepted.collect()] == [("S1", "A1")]
    assert sorted(r.old for r in refused.collect()) == ["A4", "S2", "S3", "T2"]


def test_changed_keys_touch_nothing_else(spark):
    rows = [("S1", 1, None), ("S1", 1, None), ("s1", 2, "x"), (None, 3, "y"), ("S2", 4, "")]
    table = spark.createDataFrame(rows, "k string, old int, new string")
    changes = spark.createDataFrame([("S1", "A1"), ("S2", None)], "old string, new string")
    found = carry(table, "k", changes)
    assert found.columns == table.columns
    change = {"S1": "A1", "S2": None}
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(
        str((change.get(k, k), *rest)) for k, *rest in rows)


def test_key_updates_leave_no_new_orphans(spark, data_root):
    root = f"{data_root}/sf0.001"
    first, second, third = [r.StudentID for r in read_table(spark, root, "student")
                            .orderBy("StudentID").limit(3).collect()]
    proposed = spark.createDataFrame([(first, "N1"), (second, third)], "old string, new string")
    found = {(r.table_name, r.column_name): r for r in
             carry_key_updates(spark, root, proposed).collect()}
    assert found["student", "StudentID"].rows_changed == 1
    for (table, column), row in found.items():
        before, parent = read_table(spark, root, table), "student"
        if column == "CounsellorID":
            parent = "counsellor"
        keys = read_table(spark, root, parent).select(column)
        orphans = before.filter(F.col(column).isNotNull()).join(keys, column, "left_anti").count()
        assert row.orphan_rows <= orphans
        if column == "StudentID":
            assert row.rows_changed == before.filter(F.col(column) == first).count()


def slow_isotonic(points):
    """Least-squares non-decreasing values by the min-max formula over all intervals."""
    def mean(a, b):
        part = points[a:b + 1]
        return sum(h for h, _ in part) / sum(n for _, n in part)
    last = len(points) - 1
    return [max(min(mean(a, b) for b in range(i, last + 1)) for a in range(i + 1))
            for i in range(len(points))]


def test_rates_match_the_min_max_formula(spark):
    pick = random.Random(7)
    rows = [(model, pick.randrange(25) / 25, pick.random() < 0.4) for model in "ab" for _ in range(200)]
    fitted = fit_calibration(spark.createDataFrame(rows, "model string, score double, hit boolean")
                             .repartition(5))
    found = {(r.model, r.score): r.rate for r in fitted.collect()}
    for model in "ab":
        scores = sorted({s for m, s, _ in rows if m == model})
        points = [(sum(h for m, s, h in rows if (m, s) == (model, at)),
                   sum((m, s) == (model, at) for m, s, _ in rows)) for at in scores]
        for score, want in zip(scores, slow_isotonic(points)):
            assert found[model, score] == pytest.approx(want)


def test_scores_between_and_beyond_fitted_ones(spark):
    fitted = spark.createDataFrame([("a", 0.2, 0.1), ("a", 0.4, 0.3), ("a", 0.8, 0.3)],
                                   "model string, score double, rate double")
    asked = spark.createDataFrame([("a", s) for s in (0.0, 0.2, 0.3, 0.5, 1.0)] + [("b", 0.5)],
                                  "model string, score double")
    found = {(r.model, r.score): r.rate for r in calibrate(asked, fitted).collect()}
    assert found == {("a", 0.0): 0.1, ("a", 0.2): 0.1, ("a", 0.3): pytest.approx(0.2),
                     ("a", 0.5): pytest.approx(0.3), ("a", 1.0): 0.3, ("b", 0.5): None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibrated_scores_keep_order_and_mean(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    predictions = read_table(spark, root, "risk_prediction")
    found = calibrate_risk_scores(spark, root)
    judged = with_outcome(predictions, read_table(spark, root, "academic_record")).select(
        "PredictionID", "adverse")
    rows = found.join(judged, "PredictionID").collect()
    assert len(rows) == predictions.count() and published(spark, "score-calibration")
    versions = defaultdict(list)
    for row in rows:
        versions[row.ModelVersion].append(row)
    for rows in versions.values():
        known = [r for r in rows if r.adverse is not None]
        if not known:
            assert all(r.calibrated is None for r in rows)
            continue
        rows.sort(key=lambda r: r.RiskScore)
        assert all(0 <= a.calibrated <= b.calibrated + 1e-12 <= 1 + 1e-9 for a, b in zip(rows, rows[1:]))
        assert sum(r.calibrated for r in known) == pytest.approx(sum(r.adverse for r in known))
