"""What interventions achieve, judged against similar students who had none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.ranking import ordered_position
from riskframe.plans.common import Tables
from riskframe.sources.sinks import write_version

WIDEST_GAP = 0.05


def with_follow_up(predictions: DataFrame) -> DataFrame:
    """Predictions that have a later one of the same student: ``until`` and ``change``.

    Neighbours meet by position, so a student with very many predictions stays spread.
    """
    rows = predictions.select("PredictionID", "StudentID", "ModelVersion", "RiskScore", "PredictionDate")
    placed = ordered_position(rows, ["StudentID"], [F.col("PredictionDate"), F.col("PredictionID")])
    following = placed.select("StudentID", (F.col("position") - 1).alias("position"),
                              F.col("PredictionDate").alias("until"), F.col("RiskScore").alias("_next"))
    return (placed.join(following, ["StudentID", "position"])
            .withColumn("change", (F.col("_next") - F.col("RiskScore")).cast("double"))
            .drop("position", "_next"))


def nearest_scores(treated: DataFrame, comparable: DataFrame) -> DataFrame:
    """For every treated model version and score, the comparable prediction nearest to it.

    Equally near ones go to the smallest id. Scores have four decimals, so both sides shrink
    to at most some ten thousand rows per version, whatever the number of predictions.
    """
    key = ["ModelVersion", "RiskScore"]
    offers = comparable.groupBy(*key).agg(
        F.min("PredictionID").alias("_id"), F.min_by("change", "PredictionID").alias("_change"))
    offers = offers.select(*key, F.struct(F.col("_id").alias("id"), F.col("RiskScore").alias("score"),
                                          F.col("_change").alias("change")).alias("_offer"))
    rows = treated.select(*key).distinct().unionByName(offers, allowMissingColumns=True)
    order = Window.partitionBy("ModelVersion").orderBy("RiskScore")
    below = F.last("_offer", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, 0))
    above = F.first("_offer", ignorenulls=True).over(order.rangeBetween(0, Window.unboundedFollowing))
    found = rows.withColumns({"_below": below, "_above": above}).filter("_offer IS NULL")

    def ranked(side: str):
        gap = F.abs(F.col(f"{side}.score") - F.col("RiskScore"))
        return F.when(gap <= F.lit(WIDEST_GAP).cast("decimal(5,4)"),
                      F.struct(gap.alias("gap"), F.col(f"{side}.id").alias("id"),
                               F.col(f"{side}.score").alias("score"),
                               F.col(f"{side}.change").alias("change")))

    return found.select(*key, F.least(ranked("_below"), ranked("_above")).alias("match"))


def matched_pairs(predictions: DataFrame, log: DataFrame) -> DataFrame:
    """Every prediction followed by an intervention, with its match among untreated students.

    The match columns are null where no comparable prediction of the same model version has
    a score within ``WIDEST_GAP``.
    """
    _, followed = write_version(predictions.sparkSession, with_follow_up(predictions), "followed")
    logged = log.select("PredictionID", "InterventionType", "DateLogged", "LogID")
    treated = (followed.join(logged, "PredictionID")
               .filter("DateLogged >= PredictionDate AND DateLogged < until")
               .groupBy("PredictionID", "ModelVersion", "RiskScore", "change")
               .agg(F.min_by("InterventionType", F.struct("DateLogged", "LogID"))
                    .alias("InterventionType")))
    named = log.select("StudentID").union(
        predictions.join(log, "PredictionID", "left_semi").select("StudentID")).distinct()
    comparable = followed.join(named, "StudentID", "left_anti")
    return (treated.join(nearest_scores(treated, comparable), ["ModelVersion", "RiskScore"])
            .select("InterventionType", "PredictionID", "ModelVersion", "RiskScore", "change",
                    F.col("match.id").alias("match_id"), F.col("match.score").alias("match_score"),
                    F.col("match.change").alias("match_change")))


def matched_intervention_effect(spark: SparkSession, root: str) -> DataFrame:
    """Change in risk after interventions, less the change of similar untreated students.

    ``score_gap`` tells how well the two sides balance: near zero, they started alike. The
    pairs are written, so that staff can look into single cases.
    """
    t = Tables(spark, root)
    _, pairs = write_version(spark, matched_pairs(t.risk_prediction, t.intervention_log),
                             "matched-interventions")
    matched = F.col("match_id").isNotNull()
    gap = (F.col("RiskScore") - F.col("match_score")).cast("double")
    return (pairs.groupBy("InterventionType")
            .agg(F.count("*").alias("treated"), F.count("match_id").alias("matched"),
                 F.avg(F.when(matched, F.col("change"))).alias("change"),
                 F.avg("match_change").alias("match_change"), F.avg(gap).alias("score_gap"))
            .select("InterventionType", "treated", "matched", "change", "match_change",
                    (F.col("change") - F.col("match_change")).alias("effect"), "score_gap"))
