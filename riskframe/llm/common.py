"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import new_output_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One Parquet table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and read it back.

    Later steps start from the written files: they are not recomputed when an
    executor is lost, and values that depend on partitioning stay fixed.
    """
    path = new_output_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def in_written_order(frame: DataFrame) -> DataFrame:
    """The rows of a frame read from files, in the order in which they were written.

    Spark deals files to partitions by size. File names hold the number of the partition that
    wrote them (compared as a number: from 100,000 on it has another digit), so it and the
    row number give the order back.
    """
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("part")
    order = [number, "_metadata.file_name", "_metadata.row_index"]
    placed = frame.select(F.struct("*").alias("row"), F.struct(*order).alias("written"))
    return (placed.repartitionByRange("written").sortWithinPartitions("written")
            .select("row.*"))


def null_safe(left: DataFrame, right: DataFrame, pairs: dict[str, str]) -> Column:
    """Join condition over ``{left column: right column}`` in which nulls are equal."""
    condition = F.lit(True)
    for ours, theirs in pairs.items():
        condition = condition & left[ours].eqNullSafe(right[theirs])
    return condition


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal ``keys`` is split between tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        changes = np.zeros(batch.num_rows, dtype=bool)
        for column in columns:
            changes[1:] |= column[1:] != column[:-1]
        if held:
            last = held[-1]
            changes[0] = any(last.column(key)[last.num_rows - 1].as_py() != column[0]
                             for key, column in zip(keys, columns))
        starts = np.flatnonzero(changes)
        if starts.size:
            cut = int(starts[-1])
            if held or cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
