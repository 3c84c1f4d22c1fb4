"""Rescoring: fresh risk scores and explanations for the records that staff work with."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import roster as ro
from riskframe.operators import snapshot as sn
from riskframe.operators.models import BoostedRiskModel
from riskframe.operators.scoring import risk_score_and_tier
from riskframe.operators.treeshap import EnsembleExplainer
from riskframe.plans import model_jobs as mj
from riskframe.plans.roster_jobs import current_roster, read_snapshot
from riskframe.sources.sinks import write_version
from riskframe.sources.tables import require_columns

RESCORED = ["risk", "tier", "shap", "explanation", "intervention", "lastUpdated"]
# Measures that a roster record doesn't hold.
SNAPSHOT_ONLY = ["library_visits", "after_hours_wifi", "assignment_submissions"]


def record_features(roster: DataFrame, snapshot: DataFrame, features: list[str]) -> DataFrame:
    """``student_id`` and the model's ``features`` from each record's current values.

    GPAs, attendance, logins and facility access come from the record, the other measures
    from the student's snapshot row. A missing value counts as 0. Fails with the names of
    features that can't be derived.
    """
    gpa, first = F.size("gpa"), F.try_element_at("gpa", F.lit(1))
    measures = (sn.distinct_snapshot(snapshot).select(F.col("student_id").alias("id"), *SNAPSHOT_ONLY)
                .dropDuplicates(["id"]))
    rows = roster.join(measures, "id", "left").select(
        F.col("id").alias("student_id"), first.alias("gpa_sem1"),
        *[F.when(gpa >= at, F.try_element_at("gpa", F.lit(at))).otherwise(first)
          .alias(f"gpa_sem{at}") for at in (2, 3)],
        "attendance", F.col("lmsLogins").alias("lms_logins"),
        F.col("facilityAccess").alias("facility_access"), *SNAPSHOT_ONLY)
    rows = sn.engineered(rows)
    require_columns(rows, features, "records to score")
    return rows.select("student_id", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                                               for c in features]).alias("features"))


def rescore(roster: DataFrame, snapshot: DataFrame, model: BoostedRiskModel,
            explainer: EnsembleExplainer, run_date: dt.date) -> DataFrame:
    """``roster`` with new risk, tier, contributions, explanation and actions.

    The six largest contributions to the high-risk output carry the value of their feature.
    Whatever patches had set in these fields is replaced; all other fields stay.
    """
    matrix = record_features(roster, snapshot, model.features)
    _, matrix = write_version(roster.sparkSession, matrix, "record-features")
    explained = mj.with_contributions(matrix, explainer)
    scored = mj.top_features(risk_score_and_tier(model.probabilities(explained)), model.features)
    values = F.map_from_arrays(F.array(*[F.lit(name) for name in model.features]), "features")
    shap = F.transform("top_features", lambda c: F.struct(
        c["feature"].alias("feature"), c["value"].alias("value"), c["dir"].alias("dir"),
        F.element_at("values", c["feature"]).alias("feature_value")))
    scores = scored.withColumn("values", values).select(F.col("student_id").alias("id"), "risk", "tier",
                                                        shap.alias("shap"))
    # Texts and actions start from the records too, which are scored only once.
    _, records = write_version(roster.sparkSession, roster.drop(*RESCORED).join(scores, "id"),
                               "rescored")
    texts = ro.explanation_text(records).select("id", "explanation")
    actions = ro.recommend_interventions(records).select("id", F.col("actions").alias("intervention"))
    return (records.join(texts, "id").join(actions, "id")
            .withColumn("lastUpdated", F.lit(run_date)).select(*ro.ROSTER_COLUMNS))


def rescore_with_saved_model(spark: SparkSession, root: str,
                             run_date: dt.date = mj.RUN_DATE) -> DataFrame:
    """Score the current roster with the model saved for its snapshot; write the new version.

    Nothing is fitted: fails when no model has been saved for this snapshot.
    """
    model, _ = mj.saved_model(spark, root)
    explainer = mj.high_class_explainer(model)
    rescored = rescore(current_roster(spark, root), read_snapshot(spark, root), model, explainer,
                       run_date)
    _, written = write_version(spark, rescored, "roster")
    return written


def rescore_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every roster record with its new risk, explanation and actions.

    The first run on a snapshot has its model fitted and saved by the scoring job.
    """
    mj.fit_boosted(spark, root)
    return rescore_with_saved_model(spark, root).select("id", *RESCORED)
