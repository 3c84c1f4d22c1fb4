"""Fitted cleaning, scaling and encoding stages.

Each learning step is a ``pyspark.ml`` Estimator/Model pair: ``fit`` runs one
aggregate over the data and keeps a handful of values per column (medians,
quartiles, bounds, vocabularies), and the model applies them as plain column
expressions, so the same fitted values serve new rows, streams and saved
pipelines (``Pipeline``/``PipelineModel`` save and load them as params).
The fitted values are bounded by the number of columns and categories, never
by the number of rows.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import round_even
from riskframe.operators.quantiles import exact_quantiles


class _ColumnsParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns the stage works on",
                      typeConverter=TypeConverters.toListString)
    fitted = Param(Params._dummy(), "fitted", "fitted values as a JSON document",
                   typeConverter=TypeConverters.toString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)

    def fitted_values(self) -> dict:
        return json.loads(self.getOrDefault(self.fitted))


class _FittedModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: list[str] | None = None, fitted: str | None = None):
        super().__init__()
        kwargs = {k: v for k, v in (("inputCols", inputCols), ("fitted", fitted)) if v is not None}
        self._set(**kwargs)


class _ColumnsEstimator(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    model_class: type = _FittedModel

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _stats(self, df: DataFrame) -> dict:
        raise NotImplementedError

    def _fit(self, df: DataFrame):
        return self.model_class(inputCols=self.getInputCols(), fitted=json.dumps(self._stats(df)))


def _one_row(df: DataFrame, exprs: list) -> dict:
    """Run one global aggregate and return its single row as a dict."""
    return df.agg(*exprs).first().asDict(recursive=True)


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot ``cols`` to (feature, value double), nulls kept."""
    return df.select(unpivot_expr(cols)).select("p.feature", "p.value")


def unpivot_expr(cols: list[str], keep: list[str] | None = None):
    """``explode`` of (feature, value) structs as one SQL expression string."""
    items = ", ".join(f"named_struct('feature', '{c}', 'value', CAST(`{c}` AS DOUBLE))"
                      for c in cols)
    return F.expr(f"explode(array({items})) AS p")


def per_column(df: DataFrame, cols: list[str], stat) -> dict:
    """One statistic per column, computed as a grouped aggregate over the
    unpivoted values rather than one very wide aggregate (whose generated
    code grows past what the JIT compiles). Returns {column: value}; the
    result has one row per column, so collecting it is bounded."""
    rows = long_values(df, cols).groupBy("feature").agg(stat(F.col("value")).alias("s")).collect()
    got = {r["feature"]: r["s"] for r in rows}
    return {c: got.get(c) for c in cols}


# ---------------------------------------------------------------- medians ----

class MedianImputerModel(_FittedModel):
    """Replaces nulls with fitted medians; columns come out as double."""

    def _transform(self, df: DataFrame) -> DataFrame:
        medians = self.fitted_values()
        return df.withColumns({
            c: (F.coalesce(F.col(c).cast("double"), F.lit(medians[c]))
                if medians.get(c) is not None else F.col(c).cast("double"))
            for c in self.getInputCols()})


class MedianImputer(_ColumnsEstimator):
    """Exact median of each column (interpolated for an even count).

    Computed by ``quantiles.exact_quantiles``: exact, with memory bounded by
    the approximation accuracy rather than by the number of distinct values.
    """
    model_class = MedianImputerModel

    def _stats(self, df: DataFrame) -> dict:
        q = exact_quantiles(df, self.getInputCols(), [0.5])
        return {c: q[c][0] for c in self.getInputCols()}


# ------------------------------------------------------------------ modes ----

class ModeImputerModel(_FittedModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        modes = self.fitted_values()
        return df.withColumns({
            c: F.coalesce(F.col(c), F.lit(modes[c])) if modes.get(c) is not None else F.col(c)
            for c in self.getInputCols()})


class ModeImputer(_ColumnsEstimator):
    """Most frequent non-null value per column; ties go to the smallest value."""
    model_class = ModeImputerModel

    def _stats(self, df: DataFrame) -> dict:
        return _one_row(df, [F.mode(F.col(c), deterministic=True).alias(c)
                             for c in self.getInputCols()])


# -------------------------------------------------------------- capping ----

class OutlierCapperModel(_FittedModel):
    """Clips each column to [Q1 - 1.5 IQR, Q3 + 1.5 IQR]; nulls stay null."""

    def fences(self) -> dict:
        out = {}
        for c, (q1, q3) in self.fitted_values().items():
            if q1 is None:
                out[c] = (None, None)
            else:
                iqr = q3 - q1
                out[c] = (q1 - 1.5 * iqr, q3 + 1.5 * iqr)
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (lo, hi) in self.fences().items():
            x = F.col(c).cast("double")
            exprs[c] = x if lo is None else (
                F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x))
        return df.withColumns(exprs)

    def outside_counts(self, df: DataFrame) -> DataFrame:
        """Per column, how many values lie strictly outside the fences."""
        fences = self.fences()
        counts = []
        for c in self.getInputCols():
            lo, hi = fences[c]
            x = F.col(c).cast("double")
            cond = (x < lo) | (x > hi) if lo is not None else F.lit(False)
            counts.append(F.count_if(cond).alias(c))
        wide = df.agg(*counts)
        stack = ", ".join(f"'{c}', `{c}`" for c in self.getInputCols())
        return wide.selectExpr(
            f"stack({len(self.getInputCols())}, {stack}) as (column_name, values_capped)")


class OutlierCapper(_ColumnsEstimator):
    model_class = OutlierCapperModel

    def _stats(self, df: DataFrame) -> dict:
        q = exact_quantiles(df, self.getInputCols(), [0.25, 0.75])
        return {c: (q[c] if q[c][0] is not None else [None, None]) for c in self.getInputCols()}


# ------------------------------------------------------------ min-max ----

class MinMaxModel(_FittedModel):
    """(x - min) / (max - min); a constant column gives 0; no clipping."""

    def scaled_expr(self, c: str):
        lo, hi = self.fitted_values()[c]
        x = F.col(c).cast("double")
        if lo is None:
            return x
        if hi == lo:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(lo)) / F.lit(hi - lo)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.scaled_expr(c) for c in self.getInputCols()})


class MinMaxScaler(_ColumnsEstimator):
    model_class = MinMaxModel

    def _stats(self, df: DataFrame) -> dict:
        b = per_column(df, self.getInputCols(), lambda v: F.struct(F.min(v), F.max(v)))
        return {c: [b[c][0], b[c][1]] for c in self.getInputCols()}


# --------------------------------------------------------- engagement ----

ENGAGEMENT_SCALED = ["AvgLoginFrequency", "AvgLibraryVisits", "AvgDiningSwipes", "TotalSubmitted"]


class EngagementScoreModel(_FittedModel):
    """Weighted engagement score from table-wide maxima, 4 places halves even."""

    def _transform(self, df: DataFrame) -> DataFrame:
        m = self.fitted_values()

        def part(c: str):
            return F.col(c).cast("double") / F.lit(float(m[c]))

        score = (F.lit(0.25) * part("AvgLoginFrequency")
                 + F.lit(0.30) * F.col("AvgAttendanceRate").cast("double") / F.lit(100.0)
                 + F.lit(0.15) * part("AvgLibraryVisits")
                 + F.lit(0.15) * part("AvgDiningSwipes")
                 + F.lit(0.15) * part("TotalSubmitted"))
        return df.withColumn("EngagedBehaviourScore", round_even(score, 4))


class EngagementScore(_ColumnsEstimator):
    """Fits the maxima of the scaled inputs; a maximum of 0 or none counts as 1."""
    model_class = EngagementScoreModel

    def __init__(self):
        super().__init__(inputCols=ENGAGEMENT_SCALED)

    def _stats(self, df: DataFrame) -> dict:
        row = _one_row(df, [F.max(F.col(c).cast("double")).alias(c) for c in ENGAGEMENT_SCALED])
        return {c: (row[c] if row[c] not in (None, 0, 0.0) else 1.0) for c in ENGAGEMENT_SCALED}


# ------------------------------------------------------------ one-hot ----

class OneHotModel(_FittedModel):
    """0/1 indicator per fitted category; null or unseen values give zeros."""

    def feature_names(self) -> list[str]:
        vocab = self.fitted_values()
        return [f"{c}_{v}" for c in self.getInputCols() for v in vocab[c]]

    def _indicators(self) -> dict:
        vocab = self.fitted_values()
        return {f"{c}_{v}": F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))
                for c in self.getInputCols() for v in vocab[c]}

    def indicator_exprs(self) -> list:
        """The indicators as expressions, in ``feature_names`` order."""
        return list(self._indicators().values())

    def _transform(self, df: DataFrame) -> DataFrame:
        """Add ``OneHot``, the indicators as one array in ``feature_names`` order.

        Categories may differ only in case, which column names can't tell apart.
        """
        return df.withColumn("OneHot", F.array(*self.indicator_exprs()).cast("array<int>"))

    def transform_long(self, df: DataFrame, key: str) -> DataFrame:
        """One row per input row and feature: (key, feature, value)."""
        pairs = [F.struct(F.lit(name).alias("feature"), expr.alias("value"))
                 for name, expr in self._indicators().items()]
        if not pairs:
            return df.select(key, F.lit(None).cast("string").alias("feature"),
                             F.lit(None).cast("int").alias("value")).limit(0)
        return (df.select(key, F.explode(F.array(*pairs)).alias("p"))
                .select(key, "p.feature", "p.value"))


class OneHotEncoder(_ColumnsEstimator):
    """Vocabulary per column: its distinct non-null values in byte order."""
    model_class = OneHotModel

    def _stats(self, df: DataFrame) -> dict:
        row = _one_row(df, [F.array_sort(F.collect_set(F.col(c))).alias(c)
                            for c in self.getInputCols()])
        return {c: list(row[c] or []) for c in self.getInputCols()}


def enforce_types(df: DataFrame) -> DataFrame:
    """Year as int, GPA and GPA change to 2 places (halves even), null change 0.

    Fails, naming how many rows, when any GPA lies outside 0-4. The count is a
    scalar subquery evaluated once when the result runs, so the job stays lazy
    and still never emits a row from an impossible input.
    """
    out_of_range = (F.col("GPA") < 0) | (F.col("GPA") > 4)
    bad = df.agg(F.count_if(out_of_range).alias("n")).scalar()
    guard = F.when(bad == 0, F.lit(True)).otherwise(
        F.raise_error(F.concat(bad.cast("string"), F.lit(" rows have a GPA outside 0-4"))))
    return df.filter(guard).withColumns({
        "YearOfStudy": F.col("YearOfStudy").cast("int"),
        "GPA": round_even(F.col("GPA"), 2),
        "GPAChange": F.coalesce(round_even(F.col("GPAChange"), 2), F.lit(0.0)),
    })
