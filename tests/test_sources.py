"""Reading what is really there: raw schemas, white space, replaced files, saved stages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators import cleaning
from riskframe.plans import panel_jobs, roster_jobs, snapshot_jobs
from riskframe.plans.report_jobs import json_members
from riskframe.sources.sinks import kept_stage, write_version
from riskframe.sources.tables import read_snapshot_csv, read_table


@pytest.fixture()
def snapshot(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/student_snapshot.parquet")


def test_dataset_check_reads_the_columns_that_are_there(spark, snapshot, tmp_path):
    snapshot.drop("attendance").withColumn("extra", F.lit(None).cast("int")).write.parquet(
        f"{tmp_path}/student_snapshot.parquet")
    row = snapshot_jobs.validate_dataset(spark, str(tmp_path)).first()
    assert not row.valid and row.column_count == len(snapshot.columns)
    assert row.null_counts["extra"] == row.row_count == snapshot.count()
    assert "attendance" not in row.null_counts


def test_csv_keeps_white_space_quotes_and_empty_texts(spark, snapshot):
    texts = ["Biology ", " x", "", None, 'say "hi", all', "two\nlines", '""', "\\"]
    rows = snapshot.limit(1).withColumn("programme", F.explode(F.array(*[F.lit(t) for t in texts])))
    path, back = write_version(spark, rows, "odd-texts", fmt="csv")
    for frame in (back, read_snapshot_csv(spark, path)):
        assert sorted(map(str, (r.programme for r in frame.collect()))) == sorted(map(str, texts))
    assert read_snapshot_csv(spark, f"{path}-missing").count() == 0


def test_replaced_files_are_read_afresh(spark, snapshot, tmp_path):
    path = f"{tmp_path}/student_snapshot.parquet"
    snapshot.limit(3).write.parquet(path)
    assert read_table(spark, str(tmp_path), "student_snapshot").count() == 3
    snapshot.limit(8).write.mode("overwrite").parquet(path)
    assert read_table(spark, str(tmp_path), "student_snapshot").count() == 8
    assert roster_jobs.read_snapshot(spark, str(tmp_path)).count() == 8


def test_one_hot_values_that_differ_in_case(spark):
    df = spark.createDataFrame([("Art",), ("ART",), (None,)], "g string")
    model = cleaning.OneHotEncoder(inputCols=["g"]).fit(df)
    assert model.feature_names() == ["g_ART", "g_Art"]
    assert [r.OneHot for r in model.transform(df).collect()] == [[0, 1], [1, 0], [0, 0]]


def test_json_members_keep_numbers_as_written(spark):
    texts = ['{"rate": 0.10, "eps":1e-3,"on": true, "name": "a\\"b", "l": [1.0, 2], "n": null}',
             '{"a": 1} x', "[1]", "", None, "{}"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.m for r in frame.select(json_members("t").alias("m")).collect()] == [
        {"rate": "0.10", "eps": "1e-3", "on": "true", "name": 'a"b', "l": "[1.0, 2]", "n": None},
        None, None, None, None, {}]


def test_kept_stages_apply_to_new_rows_in_another_session(spark, data_root):
    root = f"{data_root}/sf0.001"
    panel_jobs.impute_median(spark, root)
    capped = panel_jobs.cap_outliers(spark, root)
    median = kept_stage(spark.newSession(), cleaning.MedianImputerModel, "median")
    fences = kept_stage(spark.newSession(), cleaning.OutlierCapperModel, "fences")
    new = spark.range(1).select(*[F.lit(None).cast("double").alias(c) for c in median.getInputCols()])
    row = median.transform(new).first()
    assert [row[c] for c in median.getInputCols()] == list(median.fitted_values().values())
    low, high = fences.fences()["TotalMissed"]
    assert capped.filter(~F.col("TotalMissed").between(low, high)).count() == 0
