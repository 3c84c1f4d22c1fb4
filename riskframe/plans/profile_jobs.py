"""Profiling reports of the student-by-semester panel.

Wide statistics come from a single aggregate over the panel and are turned
into rows with ``stack``; per-feature work (bins, densities) runs on the
unpivoted panel joined to a small per-feature statistics table, bounded by
the number of features.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import round_even
from riskframe.operators import features
from riskframe.operators.cleaning import unpivot_expr
from riskframe.operators.quantiles import exact_quantiles, grouped_exact_quantiles
from riskframe.operators.panel import NUM15
from riskframe.plans.common import Tables
from riskframe.plans.panel_jobs import with_derived

HIST_FEATURES = ["AvgLoginFrequency", "TotalMissed", "TotalSubmitted", "AvgForumActivity",
                 "AvgSessionDuration", "TotalDownloads", "TotalQuizAttempts", "GPA", "GPAChange"]
BOX_FEATURES = ["GPA", "GPAChange", "AvgAttendanceRate", "AvgLoginFrequency", "TotalMissed",
                "AvgLateNightSessions"]
SUMMARY_EXTRA = ["EngagedBehaviourScore", "AssignmentCompletionRate", "LateNightRatio", "GPATier",
                 "AcademicDeclineFlag", "SocialWithdrawalFlag", "DigitalDisengagementFlag"]


def _long(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Unpivot ``cols`` to (feature, value double), dropping null values."""
    keep = keep or []
    return (df.select(*keep, unpivot_expr(cols))
            .select(*keep, "p.feature", "p.value").filter("value IS NOT NULL"))


def _stack(wide: DataFrame, names: list[str], value_cols: list[str], key: str = "feature") -> DataFrame:
    """Turn one wide row of ``<name>__<stat>`` columns into one row per name."""
    cols = ", ".join(
        f"'{n}', " + ", ".join(f"`{n}__{v}`" for v in value_cols) for n in names)
    return wide.selectExpr(f"stack({len(names)}, {cols}) AS ({key}, {', '.join(value_cols)})")


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Null count and percentage for each panel column that has nulls."""
    panel = Tables(spark, root).panel
    cols = panel.columns
    wide = panel.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"{c}__n") for c in cols])
    rows = wide.selectExpr(
        "_rows", f"stack({len(cols)}, " + ", ".join(f"'{c}', `{c}__n`" for c in cols)
        + ") AS (column_name, null_count)")
    pct = round_even(F.lit(100.0) * F.col("null_count") / F.col("_rows"), 2)
    return (rows.filter(F.col("null_count") > 0)
            .select("column_name", "null_count", pct.alias("null_pct"), (pct > 10).alias("flagged"))
            .orderBy(F.desc("null_count"), "column_name"))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per risk label and the largest-to-smallest class ratio.

    The ratio is a window over the per-label counts, a handful of rows.
    """
    counts = Tables(spark, root).panel.groupBy("RiskLabel").agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    return counts.withColumn(
        "imbalance_ratio",
        F.max("count").over(everything).cast("double") / F.min("count").over(everything))


def feature_histograms(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins per measure, the last bin closed on the right."""
    values = _long(Tables(spark, root).panel, HIST_FEATURES)
    stats = values.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    # Rounding in the division may put a value on an edge into the bin beside it.
    near = F.least(F.lit(bins), F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1)
    below = F.col("value") < F.col("lo") + (F.col("near") - 1) * width
    above = (F.col("value") >= F.col("lo") + F.col("near") * width) & (F.col("near") < bins)
    binned = (values.join(F.broadcast(stats), "feature")
              .withColumn("near", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(near))
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
                  F.col("near") - below.cast("int") + above.cast("int")))
              .groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select(
        "feature", "lo", "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1)))
                  .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(
        F.col("lo") + (F.col("bin") - 1) * width)
    upper = F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(
        F.col("lo") + F.col("bin") * width)
    return (grid.join(binned, ["feature", "bin"], "left")
            .select("feature", F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                    upper.alias("upper"), F.coalesce("count", F.lit(0)).alias("count")))


def feature_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each measure at evenly spaced points.

    Per feature (n values, sample sd s > 0, n >= 2): bandwidth s n^(-1/5) and
    ``points`` grid points from min to max. The per-feature statistics are one
    small aggregate (a row per feature). Values are reduced to distinct
    (feature, value, multiplicity) with a map-side combine; every partition
    then adds their weighted kernels onto the grids with NumPy and emits one
    partial sum per grid point, and the partial sums are added up per point. No value is
    paired with grid points as rows, and no feature is gathered in one task.
    """
    values = _long(Tables(spark, root).panel, HIST_FEATURES)
    stats = (values.groupBy("feature")
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
                  F.min("value").alias("lo"), F.max("value").alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    grids = {r["feature"]: (r["n"], r["h"], np.linspace(r["lo"], r["hi"], points))
             for r in stats.collect()}
    shared = spark.sparkContext.broadcast(grids)

    def partial_sums(batches):
        g = shared.value
        acc = {f: np.zeros(points) for f in g}
        for pdf in batches:
            for f, grp in pdf.groupby("feature"):
                if f not in g:
                    continue
                _, h, xs = g[f]
                v = grp["value"].to_numpy()
                m = grp["m"].to_numpy().astype(float)
                for start in range(0, len(v), 4096):
                    chunk = v[start:start + 4096]
                    kern = np.exp(-0.5 * ((xs[:, None] - chunk[None, :]) / h) ** 2)
                    acc[f] += kern @ m[start:start + 4096]
        rows = [(f, i + 1, float(a[i])) for f, a in acc.items() for i in range(points)]
        yield pd.DataFrame(rows, columns=["feature", "point", "k"])

    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("m"))
    partial = counts.mapInPandas(partial_sums, "feature string, point int, k double")
    summed = partial.groupBy("feature", "point").agg(F.sum("k").alias("k"))
    grid_rows = spark.createDataFrame(
        [(f, i + 1, float(xs[i]), int(n), float(h)) for f, (n, h, xs) in grids.items()
         for i in range(points)],
        "feature string, point int, x double, n long, h double")
    norm = F.lit(1.0) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return summed.join(grid_rows, ["feature", "point"]).select(
        "feature", "point", "x", (norm * F.col("k")).alias("density"))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlation, lower triangle of NUM15.

    Each panel row is expanded to its 105 (a, b) pairs inside the scan stage
    and aggregated per pair with a map-side combine. ``regr_sxx``,
    ``regr_syy`` and ``regr_sxy`` skip rows where either side is null, and
    ``try_divide`` gives null for zero variance or fewer than two rows.
    """
    panel = Tables(spark, root).panel
    items = ", ".join(
        f"named_struct('a', '{NUM15[i]}', 'b', '{NUM15[j]}', "
        f"'x', CAST(`{NUM15[i]}` AS DOUBLE), 'y', CAST(`{NUM15[j]}` AS DOUBLE))"
        for i in range(len(NUM15)) for j in range(i))
    long_pairs = panel.select(F.expr(f"explode(array({items})) AS p")).select("p.*")
    stats = long_pairs.groupBy("a", "b").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"))
    return stats.select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"),
                        F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
                        .alias("correlation"))


def box_stats_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of six measures per risk label.

    Quartiles are exact with bounded memory per (label, feature) group
    (``operators.quantiles``); whiskers and outlier counts come from two more
    passes joined to that small per-group table.
    """
    values = _long(Tables(spark, root).panel, BOX_FEATURES, keep=["RiskLabel"])
    keys = ["RiskLabel", "feature"]
    qt = grouped_exact_quantiles(values, keys, "value", [0.25, 0.5, 0.75])
    q = qt.groupBy(*keys).agg(*[F.max(F.when(F.col("q") == p, F.col("quantile"))).alias(name)
                                for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    iqr = F.col("q3") - F.col("q1")
    joined = values.join(F.broadcast(q), keys)
    whiskers = joined.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= F.col("q1") - 1.5 * iqr, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("q3") + 1.5 * iqr, F.col("value"))).alias("upper_whisker"))
    outside = (F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker"))
    counted = (values.join(whiskers.select(*keys, "lower_whisker", "upper_whisker"), keys)
               .groupBy(*keys).agg(F.count_if(outside).alias("outliers")))
    return whiskers.join(counted, keys).select(
        *keys, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def _summary_input(panel: DataFrame) -> DataFrame:
    derived = with_derived(panel)
    return features.behaviour_flags(features.gpa_tier(derived))


def summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max for the measures and derived features.

    Moments come from one grouped aggregate; the quartiles are the exact,
    bounded-memory quantiles of ``operators.quantiles`` (one value per feature
    and quartile reaches the driver) and are attached as a literal map.
    """
    df = _summary_input(Tables(spark, root).panel)
    names = NUM15 + SUMMARY_EXTRA
    quartiles = exact_quantiles(df, names, [0.25, 0.5, 0.75])
    lookup = F.create_map(*[x for n in names if quartiles[n][0] is not None
                            for x in (F.lit(n), F.array(*[F.lit(float(v)) for v in quartiles[n]]))])
    stats = (df.select(unpivot_expr(names)).select("p.feature", "p.value").groupBy("feature")
             .agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                  F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                  F.max("value").alias("max"))
             .withColumn("q", F.try_element_at(lookup, F.col("feature"))))
    return stats.select(
        "feature", F.col("count").cast("long").alias("count"),
        round_even(F.col("mean"), 4).alias("mean"),
        F.when(F.col("count") >= 2, round_even(F.col("std"), 4)).alias("std"),
        round_even(F.col("min"), 4).alias("min"), round_even(F.col("q")[0], 4).alias("p25"),
        round_even(F.col("q")[1], 4).alias("p50"), round_even(F.col("q")[2], 4).alias("p75"),
        round_even(F.col("max"), 4).alias("max"))


def flag_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of panel rows carrying each behaviour flag, in percent."""
    flagged = features.behaviour_flags(Tables(spark, root).panel)
    wide = flagged.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.sum(c).alias(f"{c}__n") for c in features.FLAG_COLUMNS])
    rows = wide.selectExpr(
        "_rows", f"stack({len(features.FLAG_COLUMNS)}, "
        + ", ".join(f"'{c}', `{c}__n`" for c in features.FLAG_COLUMNS) + ") AS (flag, flagged)")
    return rows.select("flag", F.col("_rows").alias("rows"),
                       F.coalesce(F.col("flagged"), F.lit(0)).cast("long").alias("flagged"),
                       (F.lit(100.0) * F.coalesce(F.col("flagged"), F.lit(0)) / F.col("_rows"))
                       .alias("rate_pct"))


def approx_feature_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of NUM15 with bounded memory (Greenwald-Khanna sketch)."""
    panel = Tables(spark, root).panel
    qs = [0.25, 0.5, 0.75]
    wide = panel.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(c)
                       for c in NUM15])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in NUM15])
    return (wide.select(F.explode(pairs).alias("p"))
            .filter(F.col("p.v").isNotNull())
            .select("p.feature", F.posexplode("p.v").alias("i", "value"))
            .select("feature", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1)
                    .alias("q"), "value"))
