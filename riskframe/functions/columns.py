"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def semester_of(date_col: str | Column) -> Column:
    """'YYYY-S1' for January to June, 'YYYY-S2' for July to December."""
    d = col_(date_col)
    half = F.when(F.month(d) <= 6, F.lit("S1")).otherwise(F.lit("S2"))
    return F.concat(F.year(d).cast("string"), F.lit("-"), half)


def semester_end(semester: str | Column) -> Column:
    """Last day of an exactly written 'YYYY-S1' / 'YYYY-S2' label, else null."""
    s = col_(semester)
    year = F.substring(s, 1, 4)
    ok = s.rlike(r"^[0-9]{4}-S[12]$")
    return (F.when(ok & s.endswith("S1"), F.to_date(F.concat(year, F.lit("-06-30"))))
            .when(ok & s.endswith("S2"), F.to_date(F.concat(year, F.lit("-12-31")))))


def round_even(x: str | Column, places: int) -> Column:
    """Round a double to ``places`` decimals with halves to even.

    ``rint`` works on the scaled binary value, which is how NumPy and pandas
    round; Spark's own ``round`` and ``bround`` differ from them on some
    half-way doubles.
    """
    scale = float(10 ** places)
    return F.rint(col_(x).cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_up(x: str | Column) -> Column:
    """Nearest integer, halves away from zero for positive values."""
    return F.floor(col_(x).cast("double") + F.lit(0.5))


def flag(cond: Column) -> Column:
    """1 when the condition is true, 0 when false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when den is 0 or either side is null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(col_(ts)), "month")


def clip(x: str | Column, lo: float | Column, hi: float | Column) -> Column:
    """Clip to [lo, hi] keeping null as null (least/greatest would skip it)."""
    c = col_(x)
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(c < lo_c, lo_c).when(c > hi_c, hi_c).otherwise(c)
