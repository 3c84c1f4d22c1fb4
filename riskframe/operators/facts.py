"""Row selection over fact tables: dedupe and latest-per-key.

Raw facts repeat: exact copies, and corrections that repeat a natural key
with a new id. These helpers pick rows with grouped ``min_by``/``max_by``
aggregates instead of windows. An aggregate combines map-side before the
shuffle, so a hot key (a shared placeholder account, say) collapses to one
row per task instead of landing whole in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task can sort this many fact rows in memory, even where it has little.
ROWS_PER_TASK = 250_000


def _packed(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def first_per_key(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """One row per key: the one with the smallest ``id_col``.

    Rows that share an id are copies, so exact repeats collapse too, and one
    ``min_by`` per column picks every value from that same row. Per-column
    aggregates keep fixed-width buffers, so Spark can hash-aggregate (a packed
    struct buffer would force a sort-based aggregate).
    """
    aggs = [F.min(id_col).alias(id_col)] + [
        F.min_by(c, id_col).alias(c) for c in df.columns if c not in keys and c != id_col]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def first_per_student_key(df: DataFrame, key: str, id_col: str, period: str) -> DataFrame:
    """One row per ``StudentID`` and ``key``: the one with the smallest ``id_col``.

    ``period`` is a column that ``key`` determines, such as the semester of a date. For facts
    that hardly repeat, where combining before the shuffle would widen every row and save none.
    The rows are dealt by student and period once, as they are, and later groupings by these
    need no further shuffle. So an account that many people share is spread over its periods.
    Inside a task the rows are sorted, and the number of tasks grows with that of the rows, so
    that the sort fits in memory.
    """
    keys = ["StudentID", period, key]
    values = df.drop(*keys)
    return (_dealt_by_student(df, period).groupBy(*keys)
            .agg(F.min_by(_packed(values), id_col).alias("_row"))
            .select(*[c if c in keys else f"_row.{c}" for c in df.columns]))


def _dealt_by_student(df: DataFrame, *more: str) -> DataFrame:
    # A given number of partitions is kept. Otherwise Spark would join them up to a size in
    # compressed bytes, which can be millions of rows.
    return df.repartition(max(1, df.count() // ROWS_PER_TASK), "StudentID", *more)


def last_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the one with the greatest ``struct(*order)``."""
    return (df.groupBy(*keys)
            .agg(F.max_by(_packed(df), F.struct(*order)).alias("_row"))
            .select("_row.*"))


def latest_with_ties(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Every row at its key's greatest ``time_col``, ties kept.

    The per-key maximum is a small aggregate joined back with a semi join on
    (key, time), so the fact side is shuffled once and never grouped whole.
    """
    latest = df.groupBy(key).agg(F.max(time_col).alias("_latest"))
    cond = (df[key] == latest[key]) & (df[time_col] == latest["_latest"])
    return df.join(latest, cond, "left_semi")


def latest_label(predictions: DataFrame) -> DataFrame:
    """Label of each student's last reviewed prediction.

    Last means greatest (PredictionDate, PredictionID); the label is copied
    as stored, null included.
    """
    return (predictions.filter(F.col("Reviewed") == 1)
            .groupBy("StudentID")
            .agg(F.max_by(F.col("RiskLabel"),
                          F.struct("PredictionDate", "PredictionID")).alias("RiskLabel")))
