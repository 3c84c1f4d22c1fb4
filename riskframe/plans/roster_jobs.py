"""Roster jobs: ingest the snapshot, apply patches, and the staff-facing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import roster as ro
from riskframe.plans.common import Tables
from riskframe.sources.sinks import append_new, write_version
from riskframe.sources.tables import conform, file_state, table_path


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot with its declared schema; a missing path gives no rows."""
    path = table_path(root, "student_snapshot")
    if file_state(spark, path) is None:
        from riskframe.sources.schemas import struct_type
        return spark.createDataFrame([], struct_type("student_snapshot"))
    return conform(spark.read.parquet(path), "student_snapshot")


def current_roster(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot records with every applicable patch applied (not written)."""
    t = Tables(spark, root)
    return ro.apply_patches(ro.base_roster(read_snapshot(spark, root)), t.roster_patch)


def ingest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One nested roster record per snapshot row."""
    return ro.ingest_snapshot(read_snapshot(spark, root))


def apply_roster_patches(spark: SparkSession, root: str) -> DataFrame:
    """Apply all patches field by field and write the new roster version."""
    _, written = write_version(spark, current_roster(spark, root), "roster")
    return written


def project_by_role(spark: SparkSession, root: str, role: str = "welfare") -> DataFrame:
    """The patched roster as ``role`` may see it."""
    return ro.project_by_role(current_roster(spark, root), role)


def risk_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Totals, per-tier counts and mean risk of the patched roster."""
    return ro.risk_statistics(current_roster(spark, root))


def semester_class_averages(spark: SparkSession, root: str) -> DataFrame:
    """Class GPA mean and count at list positions 1..8."""
    return ro.semester_class_averages(current_roster(spark, root))


def risk_ranking(spark: SparkSession, root: str, tier: str = "all") -> DataFrame:
    """Roster by risk, highest first (nulls last, then id), optionally one tier."""
    from riskframe.operators.ranking import ordered_position
    r = current_roster(spark, root).select("id", "risk", "tier")
    if tier != "all":
        r = r.filter(F.col("tier") == tier)
    ranked = ordered_position(r, [], [F.desc_nulls_last("risk"), F.asc("id")], name="rank")
    return ranked.select("id", "risk", "tier", "rank")


def top_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """First three risk-raising contributions per record as percentages."""
    return ro.top_risk_factors(current_roster(spark, root))


def recommend_interventions(spark: SparkSession, root: str) -> DataFrame:
    """Intervention type and ordered actions per record by tier."""
    return ro.recommend_interventions(current_roster(spark, root))


def explanation_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain-language explanation per record by tier and name."""
    return ro.explanation_text(current_roster(spark, root))


def flatten_roster(spark: SparkSession, root: str) -> DataFrame:
    """Patch GPA lists flattened to three semester columns."""
    return ro.flatten_roster(Tables(spark, root).roster_patch)


def lookup_students(spark: SparkSession, root: str, ids: list[str] | None = None) -> DataFrame:
    """Records for a list of ids; by default every id named in a patch."""
    t = Tables(spark, root)
    wanted = (t.roster_patch.select("id") if ids is None
              else spark.createDataFrame([(i,) for i in ids], "id string"))
    return ro.lookup_students(current_roster(spark, root), wanted).select(
        "id", "name", "programme", "year", "risk", "tier", "lastUpdated")


def merge_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Risk and tier from each student's latest stored prediction; new version written."""
    t = Tables(spark, root)
    merged = ro.merge_predictions(ro.base_roster(read_snapshot(spark, root)), t.risk_prediction)
    _, written = write_version(spark, merged, "roster")
    return written.select("id", "risk", "tier", "lastUpdated")


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """One audit entry per applied patch, appended to the audit store, newest first."""
    t = Tables(spark, root)
    entries = ro.audit_trail(ro.base_roster(read_snapshot(spark, root)), t.roster_patch)
    _, written = write_version(spark, entries, "audit_entries")
    append_new(spark, written, "audit_trail", ["event_id"])
    return written.orderBy(F.desc("time"), F.desc("event_id"))


def filter_by_tier(spark: SparkSession, root: str, tier: str = "high") -> DataFrame:
    """Patched roster records of one tier (exact text); ``all`` keeps every record."""
    r = current_roster(spark, root)
    return r if tier == "all" else r.filter(F.col("tier") == tier)


def dashboard_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: roster total, records per tier, and active staff."""
    t = Tables(spark, root)
    active_staff = t.counsellor.agg(F.count_if(F.col("IsActive") == 1)).scalar()
    stats = ro.risk_statistics(current_roster(spark, root))
    return stats.select("total", "high", "medium", "low", active_staff.alias("active_staff"))


def scan_snapshot_csv(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the snapshot through headed CSV files and the declared schema.

    The snapshot is exported as CSV (the format the scoring service ingests)
    and read back with ``read_snapshot_csv``; every row comes back typed.
    """
    from riskframe.sources.tables import read_snapshot_csv
    path, _ = write_version(spark, read_snapshot(spark, root), "snapshot_csv", fmt="csv")
    return read_snapshot_csv(spark, path)
