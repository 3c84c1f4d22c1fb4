"""Panel preparation and maintenance jobs on the smallest sample tables."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from riskframe.plans import maintenance_jobs, preparation_jobs
from riskframe.sources.tables import read_table


def test_split_checks_all_pass(spark, data_root):
    rows = preparation_jobs.validate_splits(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 21
    assert all(r.passed for r in rows), [r.check for r in rows if not r.passed]


def test_oversampling_balances_train_and_keeps_held_out(spark, data_root):
    root = f"{data_root}/sf0.001"
    prep = preparation_jobs.prepare(spark, root)
    sets = preparation_jobs.training_sets(prep)
    train = {r.RiskBinary: r.n for r in sets.filter("split = 'train'").groupBy("RiskBinary")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert train[0] == train[1]
    held = prep.matrix.filter("split != 'train'").count()
    assert sets.filter("split != 'train'").count() == held
    assert sets.filter("split != 'train' AND SMOTESynthetic = 1").count() == 0


def test_split_sink_round_trip(spark, data_root):
    root = f"{data_root}/sf0.001"
    written = preparation_jobs.sink_training_splits(spark, root)
    prep = preparation_jobs.prepare(spark, root)
    expected = preparation_jobs.training_sets(prep).select("split", "features", "RiskBinary")
    key = lambda r: (r.split, r.RiskBinary, tuple(r.features))
    assert sorted(written.select("split", "features", "RiskBinary").collect(), key=key) == \
        sorted(expected.collect(), key=key)


def test_feature_store_is_unique_per_student_and_date(spark, data_root):
    store = preparation_jobs.feature_snapshot_store(spark, f"{data_root}/sf0.001")
    n = store.count()
    assert n > 0
    assert store.select("StudentID", "SnapshotDate").distinct().count() == n


def test_reload_twice_gives_the_same_tables(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    target = str(tmp_path / "warehouse")
    first = {r.table_name: r.rows_loaded for r in
             maintenance_jobs.reload_warehouse(spark, root, target).collect()}
    second = {r.table_name: r.rows_loaded for r in
              maintenance_jobs.reload_warehouse(spark, root, target).collect()}
    assert first == second and len(first) == 11 and first["processed_features"] == 0
    assert spark.read.parquet(f"{target}/student").count() == first["student"]


def test_insert_rerun_appends_nothing(spark, data_root):
    root = f"{data_root}/odd"
    cutoff = dt.datetime(2026, 7, 1)
    once = maintenance_jobs.insert_if_absent(spark, root, cutoff)
    lms = read_table(spark, root, "lms_activity")
    batch = lms.filter(F.col("RecordedAt") >= F.lit(cutoff).cast("timestamp_ntz")).distinct()
    again = maintenance_jobs.append_new_keys(once, batch)
    assert again.count() == once.count()
    assert once.groupBy("StudentID", "WeekOf").count().filter("count > 1").count() <= \
        lms.filter(F.col("RecordedAt") < F.lit(cutoff).cast("timestamp_ntz")).distinct() \
        .groupBy("StudentID", "WeekOf").count().filter("count > 1").count()


def test_kept_preparation_gives_labelled_rows_their_features(spark, data_root):
    from riskframe.plans import preparation_jobs as pj
    root = f"{data_root}/sf0.001"
    unlabelled = pj.prepare_unlabelled_rows(spark, root)
    prep = pj.prepare(spark, root)
    rows = prep.raw_panel.filter("GPA BETWEEN 0 AND 4")
    want = {r.RecordID: r.features for r in prep.matrix.collect()}
    # A part of the rows gets the same features as all of them.
    got = pj.apply_preparation(spark, rows.filter("RecordID % 3 = 0"), root).collect()
    assert got and all(r.features == want[r.RecordID] for r in got)
    found = unlabelled.collect()
    assert found and not want.keys() & {r.RecordID for r in found}
    assert {len(r.features) for r in found} == {len(prep.feature_names)}


def test_saved_preparation_is_loaded_and_belongs_to_its_tables(spark, data_root, monkeypatch):
    from riskframe.plans import preparation_jobs as pj
    root = f"{data_root}/sf0.001"
    first = sorted(map(str, pj.prepare_unlabelled_rows(spark, root).collect()))
    monkeypatch.setattr(pj, "fit_stages", None)
    assert sorted(map(str, pj.prepare_unlabelled_rows(spark, root).collect())) == first
    with pytest.raises(LookupError, match="no preparation"):
        pj.saved_preparation(spark, f"{data_root}/odd")
