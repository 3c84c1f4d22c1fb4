"""Readers for the raw tables and the snapshot files.

Every table is one Parquet file or folder ``<root>/<name>.parquet``. Readers
cast each declared column to its declared type and fail on a missing one.
Projection and filters applied later still reach the Parquet scan, because
the cast is a plain ``select`` that Catalyst folds into the scan's read
schema.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources import schemas


class MissingColumnsError(ValueError):
    """A table or file lacks columns its declared schema requires."""


# White space is kept. A missing value is written as \N and read from that or from nothing
# between two commas; an empty text has quotes.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "emptyValue": "", "nullValue": "\\N", "escape": '"', "multiLine": True}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def file_state(spark: SparkSession, path: str) -> tuple | None:
    """Name, size and time of every file at ``path``, which change when its data do.

    None where nothing exists. Asks the file system that Spark reads from.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime())
                        for f in files.listStatus(place)))


def tables_key(spark: SparkSession, root: str, *names: str) -> str:
    """A name for these tables in their present state; it changes when a file does."""
    paths = [table_path(root, name) for name in names]
    state = repr([(path, file_state(spark, path)) for path in paths])
    return hashlib.sha256(state.encode()).hexdigest()[:32]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a raw frame to the declared schema of ``name``; fail on a gap."""
    declared = schemas.ALL_COLUMNS[name]
    present = set(df.columns)
    missing = [col for col, _, _ in declared if col not in present]
    if missing:
        raise MissingColumnsError(f"{name}: missing declared columns {missing}")
    # One SQL expression per column: building Column objects one call at a
    # time costs far more on the driver than parsing these strings once.
    return df.selectExpr(*[f"CAST(`{col}` AS {dtype.simpleString()}) AS `{col}`"
                           for col, dtype, _ in declared])


_RELATIONS: dict[tuple, DataFrame] = {}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The conformed relation is kept per application and state of the files, so
    jobs that run in the same session share one schema check instead of
    repeating it for every job, and replaced files are read afresh.
    """
    path = table_path(root, name)
    key = (spark.sparkContext.applicationId, path, file_state(spark, path))
    df = _RELATIONS.get(key)
    if df is None or df.sparkSession is not spark:
        df = conform(spark.read.parquet(table_path(root, name)), name)
        _RELATIONS[key] = df
    return df


def forget_tables() -> None:
    """Drop remembered relations (after the files under a root were replaced)."""
    _RELATIONS.clear()


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed snapshot CSV files with the declared 14-column schema.

    A path that does not exist gives an empty frame rather than an error, so
    a scheduled run with nothing to ingest is a no-op.
    """
    schema = schemas.struct_type("student_snapshot")
    if file_state(spark, path) is None:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("header", True)
            .option("enforceSchema", False).options(**CSV_OPTIONS).csv(path))


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what}: required columns missing: {missing}")
