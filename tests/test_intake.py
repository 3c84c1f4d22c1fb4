"""Intake of snapshot CSV files. All records, damaged ones included, are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskframe.streaming.intake import FIELDS, field_count

HEADER = ",".join(FIELDS)
GOOD = "2,3.1,2.9,,80,12,5,3,1,9,"


def _write(folder, name, *records):
    (folder / name).write_text("\n".join([HEADER, *records]) + "\n", encoding="utf-8", newline="")


def _written(spark, out, what):
    return spark.read.parquet(f"{out}/{what}").drop("batch_id").collect()


@pytest.mark.parametrize("text,fields", [
    ("", 1), ("a", 1), (",", 2), ('"a,b",c', 2), ('"a"",b",c', 2), ('a"b,c"d', 2), ('"",""', 2),
    ('"' + 'x"",' * 50_000 + '",y', 2)])
def test_field_count(spark, text, fields):
    row = spark.createDataFrame([(text,)], "text string").select(field_count(F.col("text"))).first()
    assert row[0] == fields
