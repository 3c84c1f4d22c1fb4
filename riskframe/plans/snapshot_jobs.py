"""Jobs over the flat per-student snapshot: features, indicators and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import snapshot as sn
from riskframe.plans.roster_jobs import read_snapshot
from riskframe.sources.tables import file_state, table_path


def snapshot_gpa_features(spark: SparkSession, root: str) -> DataFrame:
    """GPA decline features per snapshot student."""
    s = sn.gpa_features(sn.distinct_snapshot(read_snapshot(spark, root)))
    return s.select("student_id", "gpa_decline", "gpa_sem2_decline", "gpa_sem3_decline",
                    "gpa_latest")


def snapshot_flags(spark: SparkSession, root: str) -> DataFrame:
    """Threshold flags and campus engagement per snapshot student."""
    s = sn.snapshot_flags(sn.distinct_snapshot(read_snapshot(spark, root)))
    return s.select("student_id", "attendance_critical", "attendance_low", "lms_very_low",
                    "lms_decline", "campus_engagement", "campus_isolated", "high_after_hours",
                    "low_assignments")


def behavioural_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted behavioural risk score from five threshold flags."""
    s = sn.engineered(sn.distinct_snapshot(read_snapshot(spark, root)))
    return s.select("student_id", "behavioural_risk_score")


def snapshot_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The nineteen model features per student in fixed order, with the label."""
    return sn.feature_matrix(read_snapshot(spark, root))


def gpa_trend_projection(spark: SparkSession, root: str) -> DataFrame:
    """Observed GPAs extended to eight semesters along the mean trend."""
    return sn.gpa_trend_projection(read_snapshot(spark, root))


def student_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Display indicators per snapshot student."""
    return sn.student_indicators(read_snapshot(spark, root))


def filter_by_programme(spark: SparkSession, root: str, q: str = "science") -> DataFrame:
    """Snapshot students whose programme contains ``q``, ignoring case."""
    return sn.filter_by_programme(read_snapshot(spark, root), q)


def validate_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts, nulls per column and validity of the snapshot."""
    path = table_path(root, "student_snapshot")
    exists = file_state(spark, path) is not None
    return sn.validate_dataset(spark.read.parquet(path) if exists else read_snapshot(spark, root))


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Missing required fields and range warnings per snapshot row."""
    return sn.validate_records(read_snapshot(spark, root))


def programme_academic_results(spark: SparkSession, root: str, q: str = "") -> DataFrame:
    """Programme GPA results per semester position and overall."""
    return sn.programme_academic_results(read_snapshot(spark, root), q)


def contribution_labels(spark: SparkSession, root: str) -> DataFrame:
    """Readable contribution labels per snapshot student and model feature."""
    return sn.contribution_labels(read_snapshot(spark, root))
