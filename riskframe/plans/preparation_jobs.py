"""Panel preparation: from raw tables to balanced training sets with reports.

Order: panel -> drop impossible GPAs -> median and mode imputation ->
outlier capping -> type enforcement -> derived features -> encoding ->
min-max scaling -> feature matrix -> stratified split -> SMOTE on train.
Every fitted stage keeps its values, so the same preparation applies to new
rows. Every fit reads the session's persisted panel, so the facts are
aggregated once however many stages are fitted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import semester_end
from riskframe.operators import cleaning, features, sampling
from riskframe.operators.panel import CAT3, CONT18, NUM15, OUT6, student_semester_panel
from riskframe.plans.common import Tables
from riskframe.plans.panel_jobs import with_derived
from riskframe.plans import profile_jobs
from riskframe.session import new_output_dir
from riskframe.sources.sinks import publish, published, store_path, write_version
from riskframe.sources.tables import tables_key

BASE_FEATURES = CONT18 + ["GPATier", "AcademicDeclineFlag", "SocialWithdrawalFlag",
                          "DigitalDisengagementFlag", "YearOfStudy", "IsActiveStudent"]
ONE_HOT_COLUMNS = ["Gender", "Programme", "AcademicStanding"]
KEYS = ["RecordID", "StudentID", "Semester"]


@dataclass
class Preparation:
    """Everything one preparation run produced."""
    raw_panel: DataFrame
    clean: DataFrame
    matrix: DataFrame
    feature_names: list[str]
    seed: int
    stages: dict = field(default_factory=dict)
    outliers: DataFrame | None = None
    impossible_gpa_rows: DataFrame | None = None

    @cached_property
    def train_balanced(self) -> DataFrame:
        """The training rows with the smaller class grown; made when first asked for."""
        train = self.matrix.filter(F.col("split") == "train")
        return sampling.smote(train, "RiskBinary", "RecordID", seed=self.seed)


def _written_panel(spark: SparkSession, root: str) -> DataFrame:
    """The session's persisted panel (see ``Tables.panel``)."""
    return Tables(spark, root).panel


PANEL_SOURCES = ("academic_record", "lms_activity", "campus_behaviour", "student",
                 "risk_prediction")


def fit_stages(panel: DataFrame) -> tuple[dict, DataFrame]:
    """Fit every stage of the preparation on ``panel``; also returns the prepared rows."""
    median = cleaning.MedianImputer(inputCols=NUM15).fit(panel)
    df = median.transform(panel)
    mode = cleaning.ModeImputer(inputCols=CAT3).fit(df)
    df = mode.transform(df)
    capper = cleaning.OutlierCapper(inputCols=OUT6).fit(df)
    df = cleaning.enforce_types(capper.transform(df))

    engagement = cleaning.EngagementScore().fit(df)
    df = features.activity_ratios(engagement.transform(df))
    df = features.gpa_tier(features.behaviour_flags(df))
    df = features.encode_status_and_target(df)
    onehot = cleaning.OneHotEncoder(inputCols=ONE_HOT_COLUMNS).fit(df)
    scaler = cleaning.MinMaxScaler(inputCols=CONT18).fit(df)
    stages = {"median": median, "mode": mode, "capper": capper, "engagement": engagement,
              "onehot": onehot, "scaler": scaler}
    return stages, scaler.transform(df)


def save_stages(stages: dict, path: str) -> None:
    for name, stage in stages.items():
        stage.write().save(f"{path}/{name}")


def load_stages(path: str) -> dict:
    return {name: kind.load(f"{path}/{name}") for name, kind in STAGE_CLASSES.items()}


def _preparation_name(spark: SparkSession, root: str) -> str:
    return f"preparations/{tables_key(spark, root, *PANEL_SOURCES)}"


def prepare(spark: SparkSession, root: str, seed: int = 42) -> Preparation:
    """Fit and apply the preparation; it is saved as one version for these tables."""
    raw = _written_panel(spark, root)
    gpa_ok = (F.col("GPA") >= 0) & (F.col("GPA") <= 4)
    panel = raw.filter(gpa_ok)
    stages, clean = fit_stages(panel)
    outliers = stages["capper"].outside_counts(
        stages["mode"].transform(stages["median"].transform(panel)))

    names = BASE_FEATURES + stages["onehot"].feature_names()
    matrix = clean.select(*KEYS, feature_vector(stages["onehot"]).alias("features"), "RiskBinary",
                          "RiskLabel")
    matrix = sampling.stratified_split(matrix, "RiskBinary", "RecordID", seed)
    path = new_output_dir(spark, "preparation")
    save_stages(stages, path)
    publish(spark, _preparation_name(spark, root), path)
    return Preparation(raw, clean, matrix, names, seed, stages, outliers, raw.filter(~gpa_ok))


def feature_vector(onehot: cleaning.OneHotModel) -> Column:
    """The base features, missing ones as 0, then the indicators of the fitted categories.

    Category values may differ only in case, which Spark column names cannot tell
    apart, so indicators go straight into the vector.
    """
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in BASE_FEATURES],
                   *[e.cast("double") for e in onehot.indicator_exprs()])


STAGE_CLASSES = {"median": cleaning.MedianImputerModel, "mode": cleaning.ModeImputerModel,
                 "capper": cleaning.OutlierCapperModel,
                 "engagement": cleaning.EngagementScoreModel, "onehot": cleaning.OneHotModel,
                 "scaler": cleaning.MinMaxModel}


def apply_stages(panel: DataFrame, stages: dict) -> DataFrame:
    """Keys, features and targets of panel rows by fitted stages.

    Nothing is fitted, so a row's features depend on that row alone. Rows must have a GPA
    within 0-4.
    """
    df = stages["capper"].transform(stages["mode"].transform(stages["median"].transform(panel)))
    df = features.activity_ratios(stages["engagement"].transform(cleaning.enforce_types(df)))
    df = features.encode_status_and_target(features.gpa_tier(features.behaviour_flags(df)))
    return stages["scaler"].transform(df).select(
        *KEYS, feature_vector(stages["onehot"]).alias("features"), "RiskBinary")


def saved_preparation(spark: SparkSession, root: str) -> dict:
    """The stages that any session has fitted on these tables; fails when there are none."""
    path = published(spark, _preparation_name(spark, root))
    if path is None:
        raise LookupError(f"no preparation has been fitted on the tables under {root}; "
                          "run a preparation job first")
    return load_stages(path)


def apply_preparation(spark: SparkSession, panel: DataFrame, root: str) -> DataFrame:
    """Model-ready features of new panel rows, by the preparation saved for these tables."""
    return apply_stages(panel, saved_preparation(spark, root)).drop("RiskBinary")


def prepare_unlabelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Features of the student-semesters without a reviewed label, so that they can be scored.

    The saved preparation is loaded by another session and not refitted; only where these
    tables have none yet is one fitted and saved first. The number of rows set aside for an
    impossible GPA is kept as the report ``unlabelled_rows_set_aside``.
    """
    if published(spark, _preparation_name(spark, root)) is None:
        prepare(spark, root)
    other = spark.newSession()
    t = Tables(other, root)
    panel = student_semester_panel(t.academic_record, t.lms_activity, t.campus_behaviour, t.student,
                                   t.risk_prediction, labelled=False)
    possible = F.coalesce(F.col("GPA").between(0, 4), F.lit(False))
    write_version(other, panel.agg(F.count_if(~possible).alias("rows")), "set-aside",
                  path=store_path(other, "reports/unlabelled_rows_set_aside"))
    return apply_preparation(other, panel.filter(possible), root)


def training_sets(prep: Preparation) -> DataFrame:
    """Train (oversampled), validation and test rows in one frame with ``split``."""
    train = prep.train_balanced.select(
        "RecordID", F.lit("train").alias("split"), "features", "RiskBinary", "SMOTESynthetic")
    held_out = prep.matrix.filter(F.col("split") != "train").select(
        "RecordID", "split", "features", "RiskBinary", F.lit(0).alias("SMOTESynthetic"))
    return train.unionByName(held_out)


def prepare_training_sets(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Whole preparation; writes the training sets and returns them read back."""
    prep = prepare(spark, root, seed)
    _, written = write_version(spark, training_sets(prep), "training_sets", partition_by=["split"])
    return written


def panel_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Keys, label and the feature vector: 24 base features, then one-hot columns.

    The names of the vector's positions, in order, are ``feature_names``.
    """
    prep = prepare(spark, root)
    return prep.matrix.select(*KEYS, "RiskLabel", "RiskBinary", "features",
                              F.array(*[F.lit(n) for n in prep.feature_names]).alias("feature_names"))


def stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Labelled panel rows assigned to train, validation and test by exact quotas."""
    panel = features.encode_status_and_target(Tables(spark, root).panel).select(
        "RecordID", "RiskBinary")
    return sampling.stratified_split(panel, "RiskBinary", "RecordID", seed).select(
        "RecordID", "RiskBinary", "split")


def smote_oversample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Train rows plus SMOTE rows over the eighteen scaled continuous features.

    Features are the median-imputed measures and the derived three, min-max
    scaled over the whole panel; a value still missing after imputation
    (a ratio with a zero divisor) counts as 0 for distances.
    """
    panel = _written_panel(spark, root)
    imputed = cleaning.MedianImputer(inputCols=NUM15).fit(panel).transform(panel)
    derived = with_derived(imputed)
    scaler = cleaning.MinMaxScaler(inputCols=CONT18).fit(derived)
    scaled = scaler.transform(features.encode_status_and_target(derived))
    vec = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in CONT18]).alias("features")
    rows = sampling.stratified_split(scaled.select("RecordID", vec, "RiskBinary"),
                                     "RiskBinary", "RecordID", seed)
    train = rows.filter(F.col("split") == "train").drop("split")
    return sampling.smote(train, "RiskBinary", "RecordID", seed=seed).select(
        "RecordID", "features", "RiskBinary", "SMOTESynthetic")


def sink_training_splits(spark: SparkSession, root: str) -> DataFrame:
    """Write features and binary label per split, partitioned by split; read back."""
    prep = prepare(spark, root)
    sets = training_sets(prep).select("split", "features", "RiskBinary")
    _, written = write_version(spark, sets, "splits", partition_by=["split"])
    return written


def _report_frames(spark: SparkSession, root: str, prep: Preparation) -> dict[str, DataFrame]:
    return {
        "missing_values": profile_jobs.missing_value_report(spark, root),
        "class_distribution": profile_jobs.class_distribution(spark, root),
        "summary_statistics": profile_jobs.summary_statistics(spark, root),
        "correlation_matrix": profile_jobs.correlation_matrix(spark, root),
        "outliers_capped": prep.outliers,
    }


def summary_rows(prep: Preparation) -> DataFrame:
    """The run summary as (section, item, value) rows, from measured counts."""
    spark = prep.raw_panel.sparkSession
    parts = [
        prep.raw_panel.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("shape").alias("section"), F.lit("raw_rows").alias("item"), "value"),
        spark.range(1).select(F.lit("shape").alias("section"), F.lit("raw_columns").alias("item"),
                              F.lit(len(prep.raw_panel.columns)).cast("long").alias("value")),
        prep.impossible_gpa_rows.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("shape").alias("section"), F.lit("rows_dropped_impossible_gpa").alias("item"),
            "value"),
        prep.clean.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("shape").alias("section"), F.lit("clean_rows").alias("item"), "value"),
        spark.range(1).select(F.lit("shape").alias("section"), F.lit("feature_count").alias("item"),
                              F.lit(len(prep.feature_names)).cast("long").alias("value")),
        prep.matrix.groupBy("split").agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("split_rows").alias("section"), F.col("split").alias("item"), "value"),
        prep.matrix.filter(F.col("split") == "train").groupBy("RiskBinary").agg(
            F.count(F.lit(1)).alias("value")).select(
            F.lit("train_class_before_smote").alias("section"),
            F.col("RiskBinary").cast("string").alias("item"), "value"),
        prep.train_balanced.groupBy("RiskBinary").agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("train_class_after_smote").alias("section"),
            F.col("RiskBinary").cast("string").alias("item"), "value"),
        prep.outliers.select(F.lit("values_capped").alias("section"),
                             F.col("column_name").alias("item"),
                             F.col("values_capped").cast("long").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preparation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw and clean shapes, feature count, split sizes, class counts, values capped."""
    return summary_rows(prepare(spark, root))


def sink_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the profiling reports as CSV and the run summary as JSON, read them back.

    Returns one row per written report with its format and the number of
    rows read back from the files.
    """
    prep = prepare(spark, root)
    out = []
    for name, frame in _report_frames(spark, root, prep).items():
        _, back = write_version(spark, frame.coalesce(1), f"reports/{name}", fmt="csv")
        out.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit("csv").alias("format"), "rows"))
    _, back = write_version(spark, summary_rows(prep).coalesce(1), "reports/run_summary", fmt="json")
    out.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("run_summary").alias("report"), F.lit("json").alias("format"), "rows"))
    result = out[0]
    for p in out[1:]:
        result = result.unionByName(p)
    return result


def validate_splits(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-one checks on the prepared sets, one row per check.

    Nulls per set (3), train continuous features within 0..1 (1), SMOTE grew
    train (1), equal widths (1), binary labels per set (3), held-out positive
    share strictly between 0 and 50% (2), and ten written outputs present.
    """
    prep = prepare(spark, root)
    sets = training_sets(prep)
    _, written = write_version(spark, sets, "training_sets", partition_by=["split"])
    n_cont = len(CONT18)
    per_split = written.groupBy("split").agg(
        F.bool_and(~F.exists("features", lambda v: v.isNull()) & F.col("RiskBinary").isNotNull())
        .alias("no_nulls"),
        F.bool_and(F.forall(F.slice("features", 1, n_cont), lambda v: (v >= 0) & (v <= 1)))
        .alias("in_range"),
        F.min(F.size("features")).alias("w_min"), F.max(F.size("features")).alias("w_max"),
        F.bool_and(F.col("RiskBinary").isin(0, 1)).alias("binary"),
        F.avg("RiskBinary").alias("pos_share"),
        F.count(F.lit(1)).alias("rows"))
    checks = []
    for s in ("train", "validation", "test"):
        sel = per_split.filter(F.col("split") == s)
        checks.append(sel.select(F.lit(f"no_nulls_{s}").alias("check"), F.col("no_nulls").alias("passed")))
        checks.append(sel.select(F.lit(f"binary_labels_{s}").alias("check"), F.col("binary").alias("passed")))
    checks.append(per_split.filter(F.col("split") == "train").select(
        F.lit("train_continuous_within_0_1").alias("check"), F.col("in_range").alias("passed")))
    for s in ("validation", "test"):
        checks.append(per_split.filter(F.col("split") == s).select(
            F.lit(f"positive_share_{s}").alias("check"),
            ((F.col("pos_share") > 0) & (F.col("pos_share") < 0.5)).alias("passed")))
    widths = per_split.agg((F.min("w_min") == F.max("w_max")).alias("passed"))
    checks.append(widths.select(F.lit("equal_widths").alias("check"), "passed"))
    before = prep.matrix.filter(F.col("split") == "train").agg(F.count(F.lit(1))).scalar()
    checks.append(per_split.filter(F.col("split") == "train").select(
        F.lit("smote_grew_train").alias("check"), (F.col("rows") > before).alias("passed")))
    reports = _report_frames(spark, root, prep)
    outputs = {"train_set": written.filter(F.col("split") == "train"),
               "validation_set": written.filter(F.col("split") == "validation"),
               "test_set": written.filter(F.col("split") == "test")}
    for name, frame in reports.items():
        _, back = write_version(spark, frame.coalesce(1), f"reports/{name}", fmt="csv")
        outputs[name] = back
    _, names_back = write_version(
        spark, spark.createDataFrame([(i, n) for i, n in enumerate(prep.feature_names)],
                                     "position int, feature string"), "feature_names")
    outputs["feature_names"] = names_back
    _, summary_back = write_version(spark, summary_rows(prep).coalesce(1), "reports/run_summary",
                                    fmt="json")
    outputs["run_summary"] = summary_back
    for name, frame in outputs.items():
        checks.append(frame.agg((F.count(F.lit(1)) > 0).alias("passed")).select(
            F.lit(f"output_{name}").alias("check"), "passed"))
    result = checks[0]
    for c in checks[1:]:
        result = result.unionByName(c)
    # A set without rows has no row above; its checks fail instead of going missing.
    names = [f"{check}_{s}" for check in ("no_nulls", "binary_labels")
             for s in ("train", "validation", "test")]
    names += ["train_continuous_within_0_1", "positive_share_validation", "positive_share_test",
              "equal_widths", "smote_grew_train", *(f"output_{name}" for name in outputs)]
    expected = spark.createDataFrame([(name,) for name in names], "check string")
    return expected.join(result, "check", "left").select(
        "check", F.coalesce("passed", F.lit(False)).alias("passed"))


def feature_snapshot_store(spark: SparkSession, root: str,
                           processed_at: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """Write the dated feature store from the prepared panel.

    One row per student and snapshot date (the end of the row's semester):
    eight scaled measures, the engagement score, two flags and the synthetic
    marker (0 for observed rows). Rows whose semester label cannot be dated
    are left out. The store is partitioned by SnapshotDate and rewritten with
    dynamic partition overwrite, so a rerun replaces only the dates it holds.
    """
    prep = prepare(spark, root)
    scaled = {"NormLoginFrequency": "AvgLoginFrequency", "NormGPAChange": "GPAChange",
              "NormAttendanceRate": "AvgAttendanceRate", "NormLibraryVisits": "AvgLibraryVisits",
              "NormLateNightSessions": "AvgLateNightSessions",
              "NormAssignmentsMissed": "TotalMissed", "NormDiningSwipes": "AvgDiningSwipes",
              "NormSessionDuration": "AvgSessionDuration"}
    snap = semester_end(F.col("Semester"))
    rows = prep.clean.filter(snap.isNotNull()).select(
        F.xxhash64("StudentID", snap).alias("FeatureID"), "StudentID",
        snap.alias("SnapshotDate"),
        *[F.col(src).cast("double").alias(dst) for dst, src in scaled.items()],
        F.col("EngagedBehaviourScore").cast("double").alias("EngagedBehaviourScore"),
        F.col("AcademicDeclineFlag").cast("int").alias("AcademicDeclineFlag"),
        F.col("SocialWithdrawalFlag").cast("int").alias("SocialWithdrawalFlag"),
        F.lit(0).alias("SMOTESynthetic"),
        F.lit(processed_at).cast("timestamp_ntz").alias("ProcessedAt"))
    path = store_path(spark, "processed_features")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("SnapshotDate").parquet(path))
    return spark.read.parquet(path)
