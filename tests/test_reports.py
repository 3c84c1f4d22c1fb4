"""Jobs without exact reference SQL, checked by their laws on the sample tables."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from riskframe.operators.panel import NUM15
from riskframe.plans import panel_jobs, profile_jobs, report_jobs, snapshot_jobs
from riskframe.sources.tables import MissingColumnsError, conform
from tests.oracle import duck_connection
from riskframe.plans.panel_sql import PANEL_CTE


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = profile_jobs.approx_feature_quantiles(spark, root).collect()
    con = duck_connection(root)
    for r in got:
        values = sorted(v[0] for v in con.execute(
            f"WITH {PANEL_CTE} SELECT CAST({r.feature} AS DOUBLE) FROM panel "
            f"WHERE {r.feature} IS NOT NULL").fetchall())
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r.value, rel_tol=1e-12, abs_tol=1e-12)]
        assert ranks, f"{r.feature} q={r.q}: value not among the feature's values"
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in range(ranks[0], ranks[-1] + 1))
    assert {r.feature for r in got} <= set(NUM15)


def test_approx_distinct_students_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {(r.Programme, r.Semester): r.students
           for r in report_jobs.approx_distinct_students(spark, root).collect()}
    con = duck_connection(root)
    exact = dict(((p, s), n) for p, s, n in con.execute("""
        SELECT st.Programme, CAST(year(c.RecordDate) AS VARCHAR) ||
               CASE WHEN month(c.RecordDate) <= 6 THEN '-S1' ELSE '-S2' END AS sem,
               count(DISTINCT c.StudentID)
        FROM campus_behaviour c JOIN student st ON st.StudentID = c.StudentID GROUP BY 1, 2
    """).fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 1 if n < 20 else 0)


def test_enforce_types_fails_with_a_count_on_impossible_gpa(spark, data_root):
    con = duck_connection(f"{data_root}/sf0.01")
    bad = con.execute(f"WITH {PANEL_CTE} SELECT count(*) FROM panel WHERE GPA < 0 OR GPA > 4").fetchall()[0][0]
    assert bad > 0
    with pytest.raises(Exception, match=f"{bad} rows have a GPA outside 0-4"):
        panel_jobs.enforce_types(spark, f"{data_root}/sf0.01").collect()


def test_reader_fails_on_missing_declared_column(spark):
    df = spark.createDataFrame([("S1",)], "StudentID string")
    with pytest.raises(MissingColumnsError):
        conform(df, "student")


def test_validate_dataset_counts_every_column(spark, data_root):
    row = snapshot_jobs.validate_dataset(spark, f"{data_root}/odd").first()
    con = duck_connection(f"{data_root}/odd")
    assert row.row_count == con.execute("SELECT count(*) FROM student_snapshot").fetchall()[0][0]
    assert row.column_count == 14 and row.valid is True
    assert row.null_counts["gpa_sem1"] == con.execute(
        "SELECT count(*) FROM student_snapshot WHERE gpa_sem1 IS NULL").fetchall()[0][0]


def test_ingest_of_missing_path_is_empty(spark, tmp_path):
    from riskframe.plans.roster_jobs import ingest_snapshot
    assert ingest_snapshot(spark, str(tmp_path)).count() == 0


def test_contribution_labels_carry_values(spark, data_root):
    rows = snapshot_jobs.contribution_labels(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) % 19 == 0
    labels = {r.feature: r.label for r in rows[:19]}
    assert labels["attendance"].startswith("Attendance at")
    assert "%" in labels["lms_logins"]
