"""Warehouse reporting jobs: the four views, model monitoring and caseload reports.

Latest-row lookups use grouped ``max_by`` or a per-key maximum joined back,
never a window over a whole fact table, so a student with a very long history
does not become one oversized task.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import month_start, semester_end, semester_of
from riskframe.operators import scoring
from riskframe.operators.facts import first_per_key, last_per_key, latest_with_ties
from riskframe.operators.panel import dedupe_academic
from riskframe.operators.quantiles import grouped_exact_quantiles
from riskframe.plans.common import Tables

# Stored contribution names in their fixed tie-break order.
STORED_FEATURE_ORDER = [
    "NormLoginFrequency", "NormGPAChange", "NormAttendanceRate", "NormLibraryVisits",
    "NormLateNightSessions", "NormAssignmentsMissed", "NormDiningSwipes", "NormSessionDuration",
]


def latest_per_student(spark: SparkSession, root: str) -> DataFrame:
    """All predictions at each student's latest prediction time, ties kept."""
    return latest_with_ties(Tables(spark, root).risk_prediction, "StudentID", "PredictionDate")


def _latest_academic(academic: DataFrame) -> DataFrame:
    """Per student, the deduplicated academic row with the greatest Semester."""
    return last_per_key(academic, ["StudentID"],
                        [F.col("Semester"), -F.col("RecordID")])


def high_risk_feed(spark: SparkSession, root: str) -> DataFrame:
    """Students whose latest prediction is High, with their latest grades."""
    t = Tables(spark, root)
    preds = t.risk_prediction.select("PredictionID", "StudentID", "RiskScore", "RiskLabel",
                                     "PredictionDate", "Reviewed")
    high = latest_with_ties(preds, "StudentID", "PredictionDate").filter(
        F.col("RiskLabel") == "High")
    acad = _latest_academic(t.academic_record.select(
        "RecordID", "StudentID", "Semester", "GPA", "GPAChange", "AcademicStanding"))
    out = (high.join(t.student.select("StudentID", "FullName", "Programme", "YearOfStudy"),
                     "StudentID", "inner")
           .join(acad, "StudentID", "left"))
    return (out.orderBy(F.desc("RiskScore"), "StudentID", "PredictionID")
            .select("StudentID", "FullName", "Programme", "YearOfStudy", "RiskScore",
                    "RiskLabel", "PredictionDate", "Reviewed", "GPA", "GPAChange",
                    "AcademicStanding"))


def student_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every student beside their independently latest facts of each kind."""
    t = Tables(spark, root)
    preds = latest_with_ties(
        t.risk_prediction.select("StudentID", "RiskScore", "RiskLabel", "PredictionDate"),
        "StudentID", "PredictionDate")
    acad = _latest_academic(t.academic_record.select(
        "RecordID", "StudentID", "Semester", "GPA", "GPAChange", "AcademicStanding"))
    # The latest day first, then the smallest id among the few rows of that day: both are
    # hash aggregates, so the largest tables are never sorted.
    campus = first_per_key(latest_with_ties(
        t.campus_behaviour.select("BehaviourID", "StudentID", "RecordDate", "AttendanceRate",
                                  "LateNightWiFiSessions"), "StudentID", "RecordDate"),
        ["StudentID"], "BehaviourID")
    lms = first_per_key(latest_with_ties(
        t.lms_activity.select("ActivityID", "StudentID", "WeekOf", "LoginFrequency",
                              "AssignmentsMissed"), "StudentID", "WeekOf"),
        ["StudentID"], "ActivityID")
    out = (t.student.select("StudentID", "FullName", "Programme", "YearOfStudy", "Gender")
           .join(preds, "StudentID", "left")
           .join(acad, "StudentID", "left")
           .join(campus, "StudentID", "left")
           .join(lms, "StudentID", "left"))
    return out.select("StudentID", "FullName", "Programme", "YearOfStudy", "Gender",
                      "RiskScore", "RiskLabel", "PredictionDate", "GPA", "GPAChange",
                      "AcademicStanding", "AttendanceRate", "LateNightWiFiSessions",
                      "LoginFrequency", "AssignmentsMissed")


def top_shap_view(spark: SparkSession, root: str) -> DataFrame:
    """Stored contributions ranked five or better with a readable direction."""
    t = Tables(spark, root)
    shap = t.shap_explanation.filter(F.col("Rank") <= 5)
    preds = t.risk_prediction.select("PredictionID", "StudentID", "RiskLabel")
    direction = (F.when(F.col("SHAPValue") > 0, F.lit("Increases Risk"))
                 .when(F.col("SHAPValue") < 0, F.lit("Decreases Risk"))
                 .when(F.col("SHAPValue") == 0, F.lit("Neutral")))
    return (shap.join(preds, "PredictionID", "inner")
            .select("PredictionID", "StudentID", "RiskLabel", "Rank", "FeatureName",
                    "SHAPValue", "FeatureValue", direction.alias("SHAPDirection"))
            .orderBy("PredictionID", "Rank", "FeatureName"))


def intervention_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Interventions per type and outcome with distinct students and date span."""
    logs = Tables(spark, root).intervention_log
    return (logs.groupBy("InterventionType", "Outcome")
            .agg(F.count(F.lit(1)).alias("TotalInterventions"),
                 F.count_distinct("StudentID").alias("UniqueStudents"),
                 F.min("DateLogged").alias("EarliestIntervention"),
                 F.max("DateLogged").alias("LatestIntervention"))
            .orderBy("InterventionType", F.desc("TotalInterventions"), "Outcome"))


def _ranked_contributions(shap: DataFrame) -> DataFrame:
    """Deduplicated contributions ranked per prediction by |SHAPValue|.

    Ties follow the fixed feature order, then the name. The ranking window is
    per prediction, whose rows are bounded by the number of features, and
    ``rank <= k`` filters become a partial top-k before the shuffle.
    """
    one = first_per_key(shap.select("ExplanationID", "PredictionID", "FeatureName", "SHAPValue"),
                        ["PredictionID", "FeatureName"], "ExplanationID")
    order_pos = F.array_position(F.array(*[F.lit(n) for n in STORED_FEATURE_ORDER]),
                                 F.col("FeatureName"))
    order_pos = F.when(order_pos == 0, F.lit(len(STORED_FEATURE_ORDER) + 1)).otherwise(order_pos)
    w = Window.partitionBy("PredictionID").orderBy(
        F.desc(F.abs("SHAPValue")), order_pos, "FeatureName")
    return one.withColumn("position", F.row_number().over(w))


def top_contributions(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """The k largest stored contributions per prediction with their direction."""
    ranked = _ranked_contributions(Tables(spark, root).shap_explanation)
    return (ranked.filter(F.col("position") <= k)
            .select("PredictionID", F.col("position").cast("int").alias("position"),
                    "FeatureName", "SHAPValue",
                    F.when(F.col("SHAPValue") > 0, F.lit(1)).otherwise(F.lit(-1)).alias("dir")))


SUMMARY_SCHEMA = "struct<top_features:array<struct<feature:string,shap_value:double>>>"


def shap_summary_json(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top contributions packed as the summary document, beside the stored one."""
    t = Tables(spark, root)
    ranked = _ranked_contributions(t.shap_explanation).filter(F.col("position") <= k)
    packed = (ranked.groupBy("PredictionID")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "position", F.col("FeatureName").alias("feature"),
                  F.col("SHAPValue").alias("shap_value")))).alias("items"))
              .select("PredictionID",
                      F.transform("items", lambda e: F.struct(
                          e["feature"].alias("feature"),
                          e["shap_value"].alias("shap_value"))).alias("top_features")))
    # The parser ignores what follows a complete document. Read as a member of a larger
    # document, a text with anything after its end hides the mark behind it.
    whole = F.from_json(F.concat(F.lit('{"summary":'), "SHAPSummary", F.lit(',"end":1}')),
                        f"struct<summary:{SUMMARY_SCHEMA},end:int>")
    stored = t.risk_prediction.select(
        "PredictionID",
        F.when(whole["end"] == 1, whole["summary"]["top_features"]).alias("stored_top_features"))
    return packed.join(stored, "PredictionID", "left")


def global_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute stored contribution per feature, ranked, top five marked.

    The final ranking runs over one row per feature name, a small result.
    """
    shap = first_per_key(
        Tables(spark, root).shap_explanation.select("ExplanationID", "PredictionID",
                                                    "FeatureName", "SHAPValue"),
        ["PredictionID", "FeatureName"], "ExplanationID")
    means = shap.groupBy("FeatureName").agg(F.avg(F.abs("SHAPValue")).alias("mean_abs_shap"))
    w = Window.orderBy(F.desc("mean_abs_shap"), "FeatureName")
    return (means.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("top5", F.col("rank") <= 5))


@F.udf(T.MapType(T.StringType(), T.StringType()))
def json_members(text):
    """Members of a JSON object with each value as written, strings without their quotes.

    Null for anything else. Spark's parser would write numbers anew.
    """
    decoder = json.JSONDecoder()
    try:
        if not isinstance(json.loads(text or ""), dict):
            return None
    except ValueError:
        return None
    members, at = {}, text.index("{") + 1
    while (name := re.compile(r'[\s,]*(?=")').match(text, at)):
        key, at = decoder.raw_decode(text, name.end())
        start = re.compile(r"\s*:\s*").match(text, at).end()
        value, at = decoder.raw_decode(text, start)
        members[key] = value if value is None or isinstance(value, str) else text[start:at]
    return members


def active_model_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the active model version with its metrics and parameters."""
    t = Tables(spark, root)
    active = t.model_registry.filter(F.col("IsActive") == 1).select(
        "ModelVersion", "Algorithm", "AUC_ROC",
        json_members("HyperParameters").alias("hyperparameters"))
    return (t.risk_prediction.join(active, "ModelVersion", "inner")
            .select("PredictionID", "StudentID", "ModelVersion", "RiskScore", "RiskLabel",
                    "Algorithm", "AUC_ROC", "hyperparameters"))


def evaluate_classifier(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Classification metrics of stored scores against reviewed High labels.

    Threshold metrics are one grouped aggregate. Ranking metrics first reduce
    rows to (version, distinct score) counts, then run cumulative sums over
    each version's distinct scores, which are bounded by the score precision.
    """
    p = (Tables(spark, root).risk_prediction.filter(F.col("Reviewed") == 1)
         .select("ModelVersion", F.col("RiskScore").cast("double").alias("s"),
                 (F.col("RiskLabel") == "High").cast("int").alias("y")))
    p = p.withColumn("y", F.coalesce("y", F.lit(0)))
    pred_pos = F.col("s") >= F.lit(threshold)
    counts = p.groupBy("ModelVersion").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred_pos & (F.col("y") == 1)).alias("tp"),
        F.count_if(pred_pos & (F.col("y") == 0)).alias("fp"),
        F.count_if(~pred_pos & (F.col("y") == 1)).alias("fn"),
        F.count_if(~pred_pos & (F.col("y") == 0)).alias("tn"))
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    metrics = counts.select(
        "ModelVersion", "n",
        ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"))
    metrics = metrics.withColumn("f1", F.try_divide(
        F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))

    by_score = p.groupBy("ModelVersion", "s").agg(
        F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    asc = Window.partitionBy("ModelVersion").orderBy("s").rowsBetween(
        Window.unboundedPreceding, -1)
    desc = Window.partitionBy("ModelVersion").orderBy(F.desc("s")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = by_score.select(
        "ModelVersion", "pos", "neg",
        F.coalesce(F.sum("neg").over(asc), F.lit(0)).alias("neg_below"),
        F.sum("pos").over(desc).alias("tp_at"), F.sum("neg").over(desc).alias("fp_at"))
    areas = ranked.groupBy("ModelVersion").agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))).alias("u"),
        F.sum(F.col("pos") * F.col("tp_at") / (F.col("tp_at") + F.col("fp_at"))).alias("pr"))
    areas = areas.select(
        "ModelVersion",
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("u") / (F.col("P") * F.col("N"))).alias("auc_roc"),
        F.when(F.col("P") > 0, F.col("pr") / F.col("P")).alias("auc_pr"))
    return metrics.join(areas, "ModelVersion", "left").select(
        "ModelVersion", "n", "accuracy", "precision", "recall", "f1", "auc_roc", "auc_pr")


def risk_by_programme(spark: SparkSession, root: str) -> DataFrame:
    """Current risk mix per programme and year of study."""
    t = Tables(spark, root)
    current = last_per_key(
        t.risk_prediction.select("PredictionID", "StudentID", "RiskScore", "RiskLabel",
                                 "PredictionDate", "Reviewed"),
        ["StudentID"], [F.col("PredictionDate"), F.col("PredictionID")])
    joined = current.join(t.student.select("StudentID", "Programme", "YearOfStudy"),
                          "StudentID", "inner")
    label = F.col("RiskLabel")
    return joined.groupBy("Programme", "YearOfStudy").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(label == "High").alias("high"),
        F.count_if(label == "Medium").alias("medium"),
        F.count_if(label == "Low").alias("low"),
        F.avg(F.col("RiskScore").cast("double")).alias("mean_score"),
        F.avg((F.col("Reviewed") == 1).cast("double")).alias("reviewed_share"))


def counsellor_caseload(spark: SparkSession, root: str,
                        as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Per counsellor: interventions, students, open and overdue follow-ups."""
    t = Tables(spark, root)
    logs = t.intervention_log
    open_ = F.col("FollowUpDate").isNotNull() & F.col("Outcome").isNull()
    per = logs.groupBy("CounsellorID").agg(
        F.count(F.lit(1)).alias("interventions"),
        F.count_distinct("StudentID").alias("students"),
        F.count_if(open_).alias("open_follow_ups"),
        F.count_if(open_ & (F.col("FollowUpDate") < F.lit(as_of))).alias("overdue"),
        F.max("DateLogged").alias("last_logged"))
    out = t.counsellor.select("CounsellorID", "FullName", "IsActive").join(
        per, "CounsellorID", "left")
    return out.select("CounsellorID", "FullName", "IsActive",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["interventions", "students", "open_follow_ups", "overdue"]],
                      "last_logged")


def _hours_between(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double") / F.lit(3.6e9)


def review_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Review count, exact median and worst hours to review per version and label.

    The median is exact with bounded memory per group (``operators.quantiles``);
    a null label is a group of its own.
    """
    p = Tables(spark, root).risk_prediction.filter(
        (F.col("Reviewed") == 1) & F.col("ReviewedAt").isNotNull())
    p = p.select("ModelVersion", "RiskLabel", _hours_between("PredictionDate", "ReviewedAt").alias("h"))
    keys = ["ModelVersion", "RiskLabel"]
    counts = p.groupBy(*keys).agg(F.count(F.lit(1)).alias("reviews"), F.max("h").alias("max_hours"))
    medians = grouped_exact_quantiles(p, keys, "h", [0.5]).select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], F.col("quantile").alias("median_hours"))
    same = [counts[k].eqNullSafe(medians[f"_m_{k}"]) for k in keys]
    return counts.join(medians, same, "left").select(*keys, "reviews", "median_hours", "max_hours")


def model_version_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volume, mean score and High share per model version."""
    t = Tables(spark, root)
    monthly = (t.risk_prediction
               .groupBy("ModelVersion", month_start("PredictionDate").alias("month"))
               .agg(F.count(F.lit(1)).alias("predictions"),
                    F.avg(F.col("RiskScore").cast("double")).alias("mean_score"),
                    F.count_if(F.col("RiskLabel") == "High").alias("_h")))
    registry = t.model_registry.select("ModelVersion", F.col("IsActive").alias("is_active"))
    return (monthly.join(registry, "ModelVersion", "left")
            .select("ModelVersion", "month", "predictions", "mean_score",
                    (F.col("_h") / F.col("predictions")).alias("high_share"), "is_active"))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late fact rows arrive per table and month of the fact date.

    Only (id, fact date, recorded time) are read; rows that share an id are
    copies, so a distinct over those three columns drops exact repeats.
    """
    t = Tables(spark, root)
    parts = [
        ("lms_activity", t.lms_activity.select(
            "ActivityID", F.date_add("WeekOf", 7).alias("fact_date"), "RecordedAt")),
        ("campus_behaviour", t.campus_behaviour.select(
            "BehaviourID", F.date_add("RecordDate", 1).alias("fact_date"), "RecordedAt")),
        ("academic_record", t.academic_record.select(
            "RecordID", semester_end(F.col("Semester")).alias("fact_date"), "RecordedAt")),
    ]
    out = None
    for name, df in parts:
        facts = df.distinct().filter(F.col("fact_date").isNotNull())
        delay = F.datediff(F.to_date("RecordedAt"), F.col("fact_date"))
        agg = (facts.select(F.trunc("fact_date", "month").alias("month"), delay.alias("d"))
               .groupBy("month")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("d") > 14).alias("late_rows"),
                    F.max("d").cast("int").alias("max_delay_days"))
               .select(F.lit(name).alias("table_name"), "month", "rows", "late_rows",
                       "max_delay_days"))
        out = agg if out is None else out.unionByName(agg)
    return out


def programme_semester_gpa(spark: SparkSession, root: str) -> DataFrame:
    """Per programme and semester: students, mean GPA, at-risk and decline shares."""
    t = Tables(spark, root)
    acad = dedupe_academic(t.academic_record.select(
        "RecordID", "StudentID", "Semester", "GPA", "GPAChange", "AcademicStanding"))
    joined = acad.join(t.student.select("StudentID", "Programme"), "StudentID", "inner")
    at_risk = F.col("AcademicStanding").isin("Academic Probation", "Suspended")
    return joined.groupBy("Programme", "Semester").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg(F.col("GPA").cast("double")).alias("mean_gpa"),
        F.avg(F.coalesce(at_risk, F.lit(False)).cast("double")).alias("at_risk_share"),
        F.avg(F.coalesce(F.col("GPAChange") < -0.5, F.lit(False)).cast("double"))
        .alias("decline_share"))


def approx_distinct_students(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct students on campus per programme and semester.

    The feed is first reduced to distinct (student, semester) pairs with a
    map-side combine, so a hot account is one row per task before the join.
    """
    t = Tables(spark, root)
    pairs = (t.campus_behaviour.select("StudentID", semester_of("RecordDate").alias("Semester"))
             .distinct())
    joined = pairs.join(t.student.select("StudentID", "Programme"), "StudentID", "inner")
    return joined.groupBy("Programme", "Semester").agg(
        F.approx_count_distinct("StudentID", rsd).alias("students"))


def high_risk_without_intervention(spark: SparkSession, root: str,
                                   as_of: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """Latest-High students with no intervention logged since that prediction."""
    t = Tables(spark, root)
    high = latest_with_ties(
        t.risk_prediction.select("PredictionID", "StudentID", "RiskScore", "RiskLabel",
                                 "PredictionDate"),
        "StudentID", "PredictionDate").filter(F.col("RiskLabel") == "High")
    last_log = t.intervention_log.groupBy("StudentID").agg(F.max("DateLogged").alias("_last"))
    out = (high.join(last_log, "StudentID", "left")
           .filter(F.col("_last").isNull() | (F.col("_last") < F.col("PredictionDate"))))
    return out.select("PredictionID", "StudentID", "RiskScore", "PredictionDate",
                      F.datediff(F.lit(as_of.date()), F.to_date("PredictionDate"))
                      .cast("int").alias("days_waiting"))


def risk_score_and_tier(spark: SparkSession, root: str) -> DataFrame:
    """Risk score, tier and most probable class from three class probabilities.

    The probabilities are stand-ins derived from each prediction id (weights
    low 1 + k mod 7, medium k mod 5, high k mod 3, normalised), so the
    scoring rule can be exercised over every stored prediction.
    """
    k = F.col("PredictionID")
    w_low = F.lit(1) + F.pmod(k, F.lit(7))
    w_med = F.pmod(k, F.lit(5))
    w_high = F.pmod(k, F.lit(3))
    total = (w_low + w_med + w_high).cast("double")
    probs = Tables(spark, root).risk_prediction.select(
        "PredictionID", (w_low / total).alias("p_low"), (w_med / total).alias("p_medium"),
        (w_high / total).alias("p_high"))
    return scoring.risk_score_and_tier(probs)


def intervention_effect(spark: SparkSession, root: str) -> DataFrame:
    """Risk before and after each logged intervention.

    Before: the score of the prediction the intervention was logged for.
    After: the student's first prediction strictly after the intervention
    (greatest-first ties broken by PredictionID), found as an as-of lookup:
    predictions and interventions of one student are ordered on one time line
    and each intervention takes the next prediction after it. A student's time
    line holds only their own predictions and interventions.
    """
    t = Tables(spark, root)
    preds = t.risk_prediction.select("PredictionID", "StudentID", "RiskScore", "PredictionDate")
    logs = t.intervention_log.select("LogID", "StudentID", "PredictionID", "DateLogged",
                                     "InterventionType")
    timeline = preds.select(
        "StudentID", F.col("PredictionDate").alias("t"), F.lit(0).alias("kind"),
        F.col("PredictionID").alias("eid"),
        F.struct("PredictionID", "RiskScore", "PredictionDate").alias("pred")).unionByName(
        logs.select("StudentID", F.col("DateLogged").alias("t"), F.lit(1).alias("kind"),
                    F.col("LogID").alias("eid"), F.lit(None).cast(
                        "struct<PredictionID:bigint,RiskScore:decimal(5,4),PredictionDate:timestamp_ntz>")
                    .alias("pred")))
    # Read backwards in time, the next prediction is the last one seen: a running frame.
    ahead = Window.partitionBy("StudentID").orderBy(F.desc("t"), F.desc("kind"), F.desc("eid")
                                                    ).rowsBetween(Window.unboundedPreceding, -1)
    nxt = (timeline.withColumn("next_pred", F.last("pred", ignorenulls=True).over(ahead))
           .filter(F.col("kind") == 1)
           .select(F.col("eid").alias("LogID"), "next_pred"))
    # Predictions sort before an intervention logged at the same instant, so
    # "next" is strictly after it.
    before = preds.select(F.col("PredictionID"), F.col("RiskScore").alias("score_before"))
    out = (logs.join(before, "PredictionID", "inner").join(nxt, "LogID", "left"))
    after_ok = F.col("next_pred.PredictionDate") > F.col("DateLogged")
    return out.select(
        "LogID", "StudentID", "InterventionType", "DateLogged",
        F.col("score_before").cast("double").alias("score_before"),
        F.when(after_ok, F.col("next_pred.RiskScore").cast("double")).alias("score_after"),
        F.when(after_ok, (F.col("next_pred.RiskScore") - F.col("score_before")).cast("double"))
        .alias("score_change"),
        F.when(after_ok, F.datediff(F.to_date("next_pred.PredictionDate"), F.to_date("DateLogged")))
        .alias("days_to_next_prediction"))


def attendance_drop_alert(spark: SparkSession, root: str, drop_points: float = 10.0) -> DataFrame:
    """Semester-on-semester falls in mean campus attendance of more than ``drop_points``.

    Built on the semester campus means; each student's semesters are ordered
    by label, so the window holds one student's handful of semesters.
    """
    from riskframe.operators.panel import campus_by_semester as campus_means
    sem = campus_means(Tables(spark, root).campus_behaviour).select(
        "StudentID", "Semester", "AvgAttendanceRate")
    w = Window.partitionBy("StudentID").orderBy("Semester")
    prev = sem.withColumns({"PreviousSemester": F.lag("Semester").over(w),
                            "PreviousAttendance": F.lag("AvgAttendanceRate").over(w)})
    drop = F.col("PreviousAttendance") - F.col("AvgAttendanceRate")
    return (prev.filter(drop > drop_points)
            .select("StudentID", "Semester", "PreviousSemester",
                    F.col("PreviousAttendance").alias("previous_attendance"),
                    F.col("AvgAttendanceRate").alias("attendance"), drop.alias("drop_points")))
