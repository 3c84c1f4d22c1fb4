"""Writers: versioned tables in the shared work folder.

A job that produces a new version of a table writes it to a fresh folder and
reads it back, so later steps start from the written files rather than the
whole upstream lineage, and a rerun never appends to an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import new_output_dir, work_dir
from riskframe.sources.tables import CSV_OPTIONS, file_state

WRITE_CSV = {**CSV_OPTIONS, "emptyValue": '""'}


def write_version(spark: SparkSession, df: DataFrame, name: str,
                  partition_by: list[str] | None = None, fmt: str = "parquet",
                  path: str | None = None) -> tuple[str, DataFrame]:
    """Write ``df`` as a new version of ``name``; return (path, frame read back)."""
    target = path or new_output_dir(spark, name)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True).options(**WRITE_CSV)
    writer.save(target)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).options(**CSV_OPTIONS).schema(df.schema)
    return target, reader.load(target)


def store_path(spark: SparkSession, name: str) -> str:
    """Stable location of a long-lived store (for example the audit log)."""
    return f"{work_dir(spark)}/riskframe-store/{name}"


def keep_stage(spark: SparkSession, model, name: str):
    """Save a fitted stage under ``name``, where any later session finds it; return it."""
    model.write().overwrite().save(store_path(spark, f"fitted/{name}"))
    return model


def kept_stage(spark: SparkSession, model_class: type, name: str):
    """The stage of this class that was kept last under ``name``."""
    return model_class.load(store_path(spark, f"fitted/{name}"))


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make ``path`` what later runs find under ``name``.

    What lies there is complete by then, so a run that stops half way leaves the one before.
    """
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").text(
        store_path(spark, f"published/{name}"))


def published(spark: SparkSession, name: str) -> str | None:
    """The path published last under ``name``, by any session."""
    entry = store_path(spark, f"published/{name}")
    return spark.read.text(entry).first()[0] if _exists(spark, entry) else None


def _exists(spark: SparkSession, path: str) -> bool:
    return file_state(spark, f"{path}/_SUCCESS") is not None


def append_new(spark: SparkSession, df: DataFrame, store: str, key: list[str]) -> DataFrame:
    """Append rows of ``df`` whose key is not yet in the store; return them.

    Rerunning with the same input appends nothing, so a job that stops half
    way can simply run again.
    """
    path = store_path(spark, store)
    new = df
    if _exists(spark, path):
        new = df.join(spark.read.parquet(path).select(*key), key, "left_anti")
    staged_path, staged = write_version(spark, new, f"{store}-staged")
    staged.write.mode("append").parquet(path)
    return spark.read.parquet(staged_path)
