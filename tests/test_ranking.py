"""Exact positions on inputs larger than the sample that range partitioning draws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskframe.operators.ranking import ordered_position

ROWS = 300_000


@pytest.fixture(scope="module")
def wide(spark):
    return spark.range(0, ROWS, 1, 23).select(
        F.col("id"), (F.xxhash64("id") % 1000).alias("score"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") % 7 == 0).cast("int"))
        .alias("label"), F.repeat(F.lit("payload "), 20).alias("payload"))


def test_positions_are_one_to_n_in_order(wide):
    ranked = ordered_position(wide, [], [F.desc("score"), F.col("id")])
    assert ranked.columns == [*wide.columns, "position"]
    found = ranked.select("score", "id", "position").toPandas().sort_values("position")
    assert found["position"].tolist() == list(range(1, ROWS + 1))

    expected = found.sort_values(["score", "id"], ascending=[False, True])
    assert expected["position"].is_monotonic_increasing


def test_null_groups_are_ranked_too(wide):
    ranked = ordered_position(wide, ["label"], [F.col("id")])
    for row in ranked.groupBy("label").agg(F.count("*").alias("n"), F.max("position").alias("last"),
                                           F.count_distinct("position").alias("distinct")).collect():
        assert row.n == row["last"] == row["distinct"]
    assert ranked.count() == ROWS
