"""Exact positions in a sort order without a single-partition window.

``row_number()`` over a window with no partition (or a few huge partitions)
moves every row into one task. Here the rows are range-partitioned on the sort
key and written once. Positions count rows inside each written part and add
what the earlier parts hold. Both come from the same files: the bounds of
range partitions are drawn from a sample, so computing the partitions twice
could give two different divisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.sinks import write_version


def running_total(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                  weight: Column, name: str) -> DataFrame:
    """Add the sum of ``weight`` over the rows before each row of its group.

    ``order_cols`` must make the order total (end with a unique key) for the
    result to be deterministic. Null group values form a group of their own.
    The table of parts has one row per part and group, however many rows there are.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + list(order_cols)
    placed = (df.withColumn("_weight", weight.cast("long")).repartitionByRange(parts, *keys)
              .withColumn("_part", F.spark_partition_id()))
    _, placed = write_version(df.sparkSession, placed, "ranked")

    before = (Window.unboundedPreceding, -1)
    sums = placed.groupBy("_part", *group_cols).agg(F.sum("_weight").alias("_sum"))
    offset = F.sum("_sum").over(Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(*before))
    offsets = sums.select(F.col("_part").alias("_of"),
                          *[F.col(c).alias(f"_of_{c}") for c in group_cols],
                          F.coalesce(offset, F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part", *group_cols).orderBy(*order_cols).rowsBetween(*before)
    local = placed.withColumn("_local", F.coalesce(F.sum("_weight").over(within), F.lit(0)))
    same = F.col("_part") == F.col("_of")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return (local.join(offsets, same).withColumn(name, F.col("_offset") + F.col("_local"))
            .select(*df.columns, name))


def ordered_position(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                     name: str = "position") -> DataFrame:
    """Add a 1-based position per group in ``order_cols`` order, which must be total."""
    ranked = running_total(df, group_cols, order_cols, F.lit(1), name)
    return ranked.withColumn(name, F.col(name) + 1)
