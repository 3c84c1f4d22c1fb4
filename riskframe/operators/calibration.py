"""Isotonic calibration: the observed rate behind a score, never falling as scores rise."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pooled(rows: pd.DataFrame) -> pd.DataFrame:
    """Least-squares non-decreasing rates of scores with ``n`` rows and ``hits`` each.

    Neighbours whose rates fall are pooled until none does.
    """
    rows = rows.sort_values("score", ignore_index=True)
    blocks: list[list] = []  # hits, rows and scores of each pool
    for hits, n in zip(rows["hits"], rows["n"]):
        blocks.append([hits, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    rates = [hits / n for hits, n, scores in blocks for _ in range(scores)]
    return rows.assign(rate=rates)[["model", "score", "rate"]]


def fit_calibration(outcomes: DataFrame) -> DataFrame:
    """``rate`` per ``model`` and distinct ``score``, from rows with a boolean ``hit``.

    Rows are counted per score first. Scores have a fixed number of decimals, so what one
    task holds of a model is bounded however many predictions it made.
    """
    counts = outcomes.groupBy("model", "score").agg(
        F.count("*").alias("n"), F.count_if("hit").alias("hits"))
    kind = outcomes.schema["score"].dataType.simpleString()
    return counts.groupBy("model").applyInPandas(pooled, f"model string, score {kind}, rate double")


def calibrate(scores: DataFrame, fitted: DataFrame) -> DataFrame:
    """``rate`` for every distinct ``model`` and ``score`` of ``scores``.

    Linear between two fitted scores and constant beyond them; null for a model without any.
    """
    asked = scores.select("model", "score").distinct().join(fitted, ["model", "score"], "left")
    known = fitted.join(asked, ["model", "score"], "left_anti").select("model", "score", "rate")
    point = F.when(F.col("rate").isNotNull(), F.struct(F.col("score").cast("double").alias("at"),
                                                       "rate"))
    order = Window.partitionBy("model").orderBy("score")
    below = F.last(point, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first(point, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    placed = (asked.withColumn("asked", F.lit(True)).unionByName(known.withColumn("asked", F.lit(False)))
              .withColumns({"below": below, "above": above}).filter("asked"))
    return placed.select("model", "score", F.expr("""
        coalesce(rate, below.rate + (above.rate - below.rate) * (score - below.at)
                       / (above.at - below.at), below.rate, above.rate)""").alias("rate"))
