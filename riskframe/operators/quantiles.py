"""Exact quantiles with bounded memory.

Spark's exact ``percentile`` merges every distinct value of a group in one
task. Here values are first counted, with a map-side combine, and the distinct
values are ranked by a distributed running total. The one or two values at each
wanted rank are then picked and interpolated linearly. No task or driver holds
more than its share of the distinct values, and inputs of every size take
the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ranking import running_total


def grouped_exact_quantiles(df: DataFrame, keys: list[str], value: str,
                            qs: list[float]) -> DataFrame:
    """``keys..., q, quantile`` for every group with a value that is neither null nor NaN.

    A null key is a group of its own.
    """
    values = df.select(*keys, F.col(value).cast("double").alias("_value"))
    counts = (values.filter("_value IS NOT NULL AND NOT isnan(_value)")
              .groupBy(*keys, "_value").agg(F.count("*").alias("_copies")))
    ranked = running_total(counts, keys, [F.col("_value")], F.col("_copies"), "_before")
    sizes = ranked.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    wanted = sizes.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        F.explode(F.array(*[F.struct(F.lit(float(q)).alias("q"),
                                     ((F.col("_size") - 1) * F.lit(float(q))).alias("rank"))
                            for q in qs])).alias("_wanted"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))

    def holds(rank):
        return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_copies"))

    rank = F.col("_wanted.rank")
    found = ranked.join(wanted, same & (holds(F.floor(rank)) | holds(F.ceil(rank))))
    low = F.max(F.when(holds(F.floor(rank)), F.col("_value")))
    high = F.max(F.when(holds(F.ceil(rank)), F.col("_value")))
    part = F.max(rank - F.floor(rank))
    return (found.groupBy(*keys, F.col("_wanted.q").alias("q"))
            .agg((low + part * (high - low)).alias("quantile")))


def exact_quantiles(df: DataFrame, cols: list[str],
                    qs: list[float]) -> dict[str, list[float | None]]:
    """{column: [quantile per q]} with linear interpolation; None for an empty column."""
    items = ", ".join(f"named_struct('feature', '{c}', 'value', CAST(`{c}` AS DOUBLE))" for c in cols)
    values = df.select(F.expr(f"explode(array({items})) AS p")).select("p.feature", "p.value")
    found = {(r["feature"], r["q"]): r["quantile"]
             for r in grouped_exact_quantiles(values, ["feature"], "value", qs).collect()}
    return {c: [found.get((c, float(q))) for q in qs] for c in cols}
