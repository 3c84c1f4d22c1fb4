"""Fitted cleaning stages on small frames built here, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators import cleaning


def test_median_interpolates_and_fills(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "id long, x double")
    model = cleaning.MedianImputer(inputCols=["x"]).fit(df)
    got = {r.id: r.x for r in model.transform(df).collect()}
    assert got[5] == 2.5
    assert got[4] == 10.0


def test_median_model_applies_to_new_rows_after_save(spark, tmp_path):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0)], "id long, x double")
    model = cleaning.MedianImputer(inputCols=["x"]).fit(df)
    path = str(tmp_path / "median")
    model.save(path)
    loaded = cleaning.MedianImputerModel.load(path)
    new = spark.createDataFrame([(9, None)], "id long, x double")
    assert loaded.transform(new).first().x == 2.0


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "g string")
    model = cleaning.ModeImputer(inputCols=["g"]).fit(df)
    assert [r.g for r in model.transform(df).collect()][-1] == "a"


def test_outlier_fences_and_counts(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    model = cleaning.OutlierCapper(inputCols=["x"]).fit(df)
    assert model.fences()["x"] == (-2.75, 9.25)
    values = [r.x for r in model.transform(df).collect()]
    assert values == [1.0, 2.0, 3.0, 9.25, None]
    assert model.outside_counts(df).first().values_capped == 1


def test_zero_iqr_flattens_to_q1(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (9.0,), (1.0,)], "x double")
    model = cleaning.OutlierCapper(inputCols=["x"]).fit(df)
    assert {r.x for r in model.transform(df).collect()} == {5.0}


def test_minmax_constant_column_gives_zero_and_no_clipping(spark):
    df = spark.createDataFrame([(1.0, 4.0), (3.0, 4.0)], "x double, c double")
    model = cleaning.MinMaxScaler(inputCols=["x", "c"]).fit(df)
    new = spark.createDataFrame([(5.0, 4.0), (None, None)], "x double, c double")
    rows = model.transform(new).collect()
    assert rows[0].x == 2.0 and rows[0].c == 0.0
    assert rows[1].x is None and rows[1].c is None


def test_one_hot_unseen_and_null_give_zeros(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "g string")
    model = cleaning.OneHotEncoder(inputCols=["g"]).fit(df)
    assert model.feature_names() == ["g_a", "g_b"]
    new = spark.createDataFrame([("z",), (None,), ("a",)], "g string")
    rows = model.transform(new).collect()
    assert [r.OneHot for r in rows] == [[0, 0], [0, 0], [1, 0]]


def test_enforce_types_rounds_and_fails_with_count(spark):
    ok = spark.createDataFrame([(1, 2.125, None), (2, 3.999, -0.5)],
                               "YearOfStudy long, GPA double, GPAChange double")
    rows = cleaning.enforce_types(ok).collect()
    assert rows[0].GPA == 2.12 and rows[0].GPAChange == 0.0 and rows[1].GPA == 4.0
    bad = spark.createDataFrame([(1, 4.5, 0.0), (1, -1.0, 0.0), (1, 2.0, 0.0)],
                                "YearOfStudy long, GPA double, GPAChange double")
    with pytest.raises(Exception, match="2 rows have a GPA outside 0-4"):
        cleaning.enforce_types(bad).collect()


def test_engagement_maxima_of_zero_count_as_one(spark):
    df = spark.createDataFrame([(0.0, 50.0, 0.0, 0.0, 0)],
                               "AvgLoginFrequency double, AvgAttendanceRate double, "
                               "AvgLibraryVisits double, AvgDiningSwipes double, TotalSubmitted long")
    model = cleaning.EngagementScore().fit(df)
    assert model.transform(df).first().EngagedBehaviourScore == 0.15
