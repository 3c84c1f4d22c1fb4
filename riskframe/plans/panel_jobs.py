"""Jobs that build, clean and derive features of the student-by-semester panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaning, features
from riskframe.operators import panel as panel_ops
from riskframe.operators.facts import latest_label as latest_label_op
from riskframe.plans.common import Tables
from riskframe.sources.sinks import keep_stage, store_path, write_version


def scan_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five panel sources, read with declared schemas.

    Predictions are reduced to reviewed ones. Each count is its own scan; the
    union runs them as independent stages.
    """
    t = Tables(spark, root)
    reviewed = (t.risk_prediction.filter(F.col("Reviewed") == 1)
                .select("StudentID", "RiskLabel", "PredictionDate", "PredictionID"))
    sources = [("student", t.student), ("lms_activity", t.lms_activity),
               ("academic_record", t.academic_record),
               ("campus_behaviour", t.campus_behaviour),
               ("reviewed_predictions", reviewed)]
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in sources]
    return reduce(DataFrame.unionByName, parts)


def lms_by_semester(spark: SparkSession, root: str) -> DataFrame:
    """Learning-platform activity per student and semester."""
    return panel_ops.lms_by_semester(Tables(spark, root).lms_activity)


def campus_by_semester(spark: SparkSession, root: str) -> DataFrame:
    """Campus behaviour means per student and semester."""
    return panel_ops.campus_by_semester(Tables(spark, root).campus_behaviour)


def latest_label(spark: SparkSession, root: str) -> DataFrame:
    """The label of each student's last reviewed prediction."""
    return latest_label_op(Tables(spark, root).risk_prediction)


def student_semester_panel(spark: SparkSession, root: str) -> DataFrame:
    """The labelled student-by-semester panel."""
    return Tables(spark, root).panel


def dedupe_panel(spark: SparkSession, root: str) -> DataFrame:
    """First academic row (smallest RecordID) per student and semester."""
    return panel_ops.dedupe_academic(Tables(spark, root).academic_record)


def gpa_change(spark: SparkSession, root: str) -> DataFrame:
    """Semester GPA change recomputed from the previous semester's GPA."""
    acad = panel_ops.dedupe_academic(
        Tables(spark, root).academic_record.select("RecordID", "StudentID", "Semester", "GPA"))
    return features.gpa_change(acad)


def credit_completion(spark: SparkSession, root: str) -> DataFrame:
    """Credit completion recomputed per academic row beside the stored value."""
    a = Tables(spark, root).academic_record.distinct()
    return a.select("RecordID", "StudentID", "Semester",
                    features.credit_completion_expr(F.col("CoursesPassed"), F.col("CoursesFailed"),
                                                    F.col("CoursesWithdrawn")).alias("CreditCompletion"),
                    F.col("CreditCompletion").alias("StoredCompletion"))


def academic_standing(spark: SparkSession, root: str) -> DataFrame:
    """Standing derived from GPA compared byte for byte with the stored one."""
    a = Tables(spark, root).academic_record.distinct()
    derived = features.academic_standing_expr(F.col("GPA"))
    return a.select("RecordID", "GPA", derived.alias("DerivedStanding"),
                    F.col("AcademicStanding").alias("StoredStanding"),
                    F.coalesce(derived == F.col("AcademicStanding"), F.lit(False)).alias("Matches"))


def fit_median_imputer(panel: DataFrame) -> cleaning.MedianImputerModel:
    return cleaning.MedianImputer(inputCols=panel_ops.NUM15).fit(panel)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen panel measures with nulls replaced by exact column medians."""
    panel = Tables(spark, root).panel
    model = keep_stage(spark, fit_median_imputer(panel), "median")
    return model.transform(panel).select("RecordID", *panel_ops.NUM15)


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Gender, standing and status with nulls replaced by the column's mode."""
    panel = Tables(spark, root).panel
    model = cleaning.ModeImputer(inputCols=["Gender", "AcademicStanding", "EnrolmentStatus"]).fit(panel)
    keep_stage(spark, model, "mode")
    return model.transform(panel).select("RecordID", "Gender", "AcademicStanding", "EnrolmentStatus")


def cap_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Median-imputed OUT6 measures clipped to their interquartile fences.

    The number of values outside the fences is kept as the report ``outliers_capped``.
    """
    panel = Tables(spark, root).panel
    imputed = fit_median_imputer(panel).transform(panel)
    capper = cleaning.OutlierCapper(inputCols=panel_ops.OUT6).fit(imputed)
    keep_stage(spark, capper, "fences")
    write_version(spark, capper.outside_counts(imputed), "outliers_capped",
                  path=store_path(spark, "reports/outliers_capped"))
    return capper.transform(imputed).select("RecordID", *panel_ops.OUT6)


def outliers_capped(spark: SparkSession, root: str) -> DataFrame:
    """Per OUT6 column, the number of imputed values strictly outside the fences."""
    panel = Tables(spark, root).panel
    imputed = fit_median_imputer(panel).transform(panel)
    capper = cleaning.OutlierCapper(inputCols=panel_ops.OUT6).fit(imputed)
    return capper.outside_counts(imputed)


def enforce_types(spark: SparkSession, root: str) -> DataFrame:
    """Typed year, GPA and GPA change; fails when any GPA is impossible."""
    panel = Tables(spark, root).panel
    return cleaning.enforce_types(panel).select("RecordID", "YearOfStudy", "GPA", "GPAChange")


def behaviour_flags(spark: SparkSession, root: str) -> DataFrame:
    """Academic decline, social withdrawal and digital disengagement flags."""
    return features.behaviour_flags(Tables(spark, root).panel).select(
        "RecordID", *features.FLAG_COLUMNS)


def engagement_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted engagement score scaled by panel-wide maxima."""
    panel = Tables(spark, root).panel
    model = keep_stage(spark, cleaning.EngagementScore().fit(panel), "engagement")
    return model.transform(panel).select("RecordID", "EngagedBehaviourScore")


def activity_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Assignment completion rate and late-night ratio per panel row."""
    return features.activity_ratios(Tables(spark, root).panel).select(
        "RecordID", "AssignmentCompletionRate", "LateNightRatio")


def gpa_tier(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal GPA tier from right-closed bins."""
    return features.gpa_tier(Tables(spark, root).panel).select("RecordID", "GPA", "GPATier")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Long one-hot indicators for gender, programme and academic standing."""
    panel = Tables(spark, root).panel
    model = cleaning.OneHotEncoder(inputCols=["Gender", "Programme", "AcademicStanding"]).fit(panel)
    keep_stage(spark, model, "one-hot")
    return model.transform_long(panel, "RecordID")


def encode_status_and_target(spark: SparkSession, root: str) -> DataFrame:
    """Active-student indicator and binary and three-class risk targets."""
    return features.encode_status_and_target(Tables(spark, root).panel).select(
        "RecordID", "IsActiveStudent", "RiskBinary", "RiskMulticlass")


def with_derived(panel: DataFrame) -> DataFrame:
    """Panel plus engagement score and activity ratios (fitted on this panel)."""
    scored = cleaning.EngagementScore().fit(panel).transform(panel)
    return features.activity_ratios(scored)


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen continuous features min-max scaled, one row per feature."""
    derived = with_derived(Tables(spark, root).panel)
    model = cleaning.MinMaxScaler(inputCols=panel_ops.CONT18).fit(derived)
    keep_stage(spark, model, "min-max")
    pairs = [F.struct(F.lit(c).alias("feature"), model.scaled_expr(c).alias("scaled"))
             for c in panel_ops.CONT18]
    return (derived.select("RecordID", F.explode(F.array(*pairs)).alias("p"))
            .select("RecordID", "p.feature", "p.scaled"))


def filter_reviewed_labels(spark: SparkSession, root: str) -> DataFrame:
    """Student, label, time and id of every reviewed prediction (the label source)."""
    return (Tables(spark, root).risk_prediction.filter(F.col("Reviewed") == 1)
            .select("StudentID", "RiskLabel", "PredictionDate", "PredictionID"))


def drop_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    """Student-semester rows before the label filter, minus those without a label.

    The panel's last step on its own: academic rows joined to their
    aggregates, attributes and latest reviewed label (left join), then rows
    whose label is missing or null dropped.
    """
    t = Tables(spark, root)
    base = panel_ops.dedupe_academic(t.academic_record.select(*panel_ops.ACADEMIC_COLUMNS))
    labels = latest_label_op(t.risk_prediction)
    joined = (base.join(panel_ops.lms_by_semester(t.lms_activity), ["StudentID", "Semester"], "left")
              .join(panel_ops.campus_by_semester(t.campus_behaviour), ["StudentID", "Semester"], "left")
              .join(t.student.select("StudentID", *panel_ops.STUDENT_ATTRIBUTES), "StudentID", "left")
              .join(labels, "StudentID", "left"))
    return joined.dropna(subset=["RiskLabel"]).select(*panel_ops.PANEL_COLUMNS)


def semester_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct fact date of the activity and campus feeds with its semester label."""
    t = Tables(spark, root)
    dates = (t.lms_activity.select(F.col("WeekOf").alias("fact_date"))
             .unionByName(t.campus_behaviour.select(F.col("RecordDate").alias("fact_date")))
             .distinct())
    from riskframe.functions.columns import semester_of
    return dates.select("fact_date", semester_of("fact_date").alias("Semester"))
