"""Table maintenance: idempotent appends, cascading deletes and warehouse reloads.

Parquet tables have no MERGE or DELETE, so each job computes the new version
with joins (anti joins for "not already there", semi joins for "blocked")
and writes it whole to a fresh folder. A rerun after a stop writes the same
result again instead of appending twice.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.facts import first_per_key
from riskframe.operators.keys import accepted_keys, carry, carry_to_children, count_rows
from riskframe.plans.common import Tables
from riskframe.sources import schemas
from riskframe.sources.sinks import store_path, write_version


def insert_if_absent(spark: SparkSession, root: str,
                     cutoff: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Append weekly activity rows whose (StudentID, WeekOf) is new.

    Rows recorded before ``cutoff`` are the table; later rows are the batch.
    Within the batch only the smallest ActivityID of each key is a candidate.
    """
    lms = Tables(spark, root).lms_activity
    cut = F.lit(cutoff).cast("timestamp_ntz")
    target = lms.filter(F.col("RecordedAt") < cut).distinct()
    batch = lms.filter(F.col("RecordedAt") >= cut).distinct()
    return append_new_keys(target, batch)


def append_new_keys(target: DataFrame, batch: DataFrame,
                    keys: tuple[str, ...] = ("StudentID", "WeekOf"),
                    id_col: str = "ActivityID") -> DataFrame:
    """``target`` plus the batch rows whose natural key it lacks.

    Of batch rows sharing a key only the smallest id is a candidate; an anti
    join against the target's keys keeps the new ones. Running it again with
    the result as target appends nothing.
    """
    candidates = first_per_key(batch, list(keys), id_col)
    appended = candidates.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(appended.select(*target.columns))


CASCADE_TABLES = ["student", "lms_activity", "campus_behaviour", "academic_record",
                  "risk_prediction", "shap_explanation"]


def cascade_changes(spark: SparkSession, root: str) -> DataFrame:
    """Delete withdrawn students with their facts, predictions and contributions.

    A student with any logged intervention is blocked and kept whole.
    Every changed table is written as a new version; the result compares
    row counts before and after.
    """
    t = Tables(spark, root)
    withdrawn = t.student.filter(F.col("EnrolmentStatus") == "Withdrawn").select("StudentID")
    blocked = withdrawn.join(t.intervention_log.select("StudentID"), "StudentID", "left_semi")
    removed = withdrawn.join(blocked, "StudentID", "left_anti")
    removed_preds = t.risk_prediction.join(removed, "StudentID", "left_semi").select("PredictionID")
    after = {
        "student": t.student.join(removed, "StudentID", "left_anti"),
        "lms_activity": t.lms_activity.join(removed, "StudentID", "left_anti"),
        "campus_behaviour": t.campus_behaviour.join(removed, "StudentID", "left_anti"),
        "academic_record": t.academic_record.join(removed, "StudentID", "left_anti"),
        "risk_prediction": t.risk_prediction.join(removed, "StudentID", "left_anti"),
        "shap_explanation": t.shap_explanation.join(removed_preds, "PredictionID", "left_anti"),
    }
    parts = []
    for name in CASCADE_TABLES:
        _, written = write_version(spark, after[name], f"cascade/{name}")
        after_n = written.agg(F.count(F.lit(1))).scalar()
        parts.append(getattr(t, name).agg(F.count(F.lit(1)).alias("rows_before")).select(
            F.lit(name).alias("table_name"), "rows_before", after_n.alias("rows_after")))
    n_blocked = blocked.agg(F.count(F.lit(1))).scalar()
    parts.append(withdrawn.agg(F.count(F.lit(1)).alias("rows_before")).select(
        F.lit("blocked_students").alias("table_name"), "rows_before",
        n_blocked.alias("rows_after")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def carry_key_updates(spark: SparkSession, root: str, proposed: DataFrame) -> DataFrame:
    """Give students the ``proposed`` new ids and remove staff who left, in all tables.

    ``proposed`` has ``old`` and ``new`` ids. Those that would collide are refused, and kept
    as the report ``refused_student_ids``. Interventions of staff who left pass to the first
    active counsellor, and audit entries lose their name; without an active counsellor
    nobody is removed. Every changed table is written as a new version. Returns per key
    column the rows that changed and those without a parent afterwards.
    """
    t = Tables(spark, root)
    children = [(name, column) for name, column, parent, _ in schemas.FOREIGN_KEYS
                if parent in ("student", "counsellor")]
    before = {name: getattr(t, name) for name in
              ["student", "counsellor", *dict.fromkeys(name for name, _ in children)]}
    accepted, refused = accepted_keys(t.student, "StudentID", proposed)
    _, accepted = write_version(spark, accepted, "key-updates/accepted")
    write_version(spark, refused, "refused", path=store_path(spark, "reports/refused_student_ids"))

    heir = t.counsellor.filter("IsActive = 1").agg(F.min("CounsellorID")).first()[0]
    gone = (t.counsellor.filter((F.col("IsActive") == 0) & F.lit(heir is not None))
            .select(F.col("CounsellorID").alias("old"), F.lit(heir).cast("long").alias("new")))
    after = carry_to_children(before, "student", "StudentID", accepted)
    after["intervention_log"] = carry(after["intervention_log"], "CounsellorID", gone)
    after["audit_log"] = carry(after["audit_log"], "CounsellorID",
                               gone.withColumn("new", F.lit(None).cast("long")))
    after["counsellor"] = t.counsellor.join(gone, F.col("CounsellorID") == F.col("old"), "left_anti")
    after = {name: write_version(spark, table, f"key-updates/{name}")[1]
             for name, table in after.items()}

    out = None
    for name, column in [("student", "StudentID"), ("counsellor", "CounsellorID"), *children]:
        changes, parent = (accepted, "student") if column == "StudentID" else (gone, "counsellor")
        orphans = count_rows(after[name], column, after[parent], column, "left_anti")
        row = count_rows(before[name], column, changes, "old", "left_semi").select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("n").alias("rows_changed"), orphans.scalar().alias("orphan_rows"))
        out = row if out is None else out.union(row)
    return out


# Load order as waves: every table's parents are in an earlier wave.
LOAD_WAVES = [
    ["student", "counsellor", "model_registry"],
    ["lms_activity", "academic_record", "campus_behaviour", "processed_features", "risk_prediction"],
    ["shap_explanation", "intervention_log", "audit_log"],
]

RELOAD_INPUTS = ["student", "lms_activity", "campus_behaviour", "academic_record",
                 "risk_prediction", "shap_explanation", "model_registry", "counsellor",
                 "intervention_log", "audit_log"]


def reload_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the eleven warehouse tables from the raw files.

    Children are cleared before parents, then parents are loaded before
    children. Every column is cast to its declared type and exact repeats
    load once; dirty rows load as they are (checking is a separate job).
    Each table is overwritten whole, so a rerun after a stop gives the same
    tables. The feature store is cleared and left empty.
    """
    t = Tables(spark, root)
    base = warehouse or store_path(spark, "warehouse")
    # Clear children before parents: each table is overwritten with an empty
    # frame of its declared schema, so no file is deleted outside Spark's own
    # overwrite of the table it writes.
    for name in reversed(schemas.LOAD_ORDER):
        spark.createDataFrame([], schemas.struct_type(name)).write.mode("overwrite").parquet(
            f"{base}/{name}")

    def load(name: str) -> DataFrame:
        if name == "processed_features":
            df = spark.createDataFrame([], schemas.struct_type(name))
        else:
            df = getattr(t, name).distinct()
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        n = spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows_loaded"))
        return n.select(F.lit(name).alias("table_name"), "rows_loaded")

    # Parents load before children: each wave waits for the one before it,
    # and the tables of one wave load concurrently.
    loaded = []
    with ThreadPoolExecutor(max_workers=4) as pool:
        for wave in LOAD_WAVES:
            loaded.extend(pool.map(load, wave))
    out = loaded[0]
    for p in loaded[1:]:
        out = out.unionByName(p)
    return out
