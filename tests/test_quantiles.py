"""Bounded-memory exact quantiles equal NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np

from riskframe.operators.quantiles import exact_quantiles


def test_matches_numpy_with_ties_and_nulls(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=3000)
    b = np.concatenate([np.zeros(2500), rng.integers(0, 9, 500)]).astype(float)  # heavy ties
    rows = [(float(x), float(y)) for x, y in zip(a, b)] + [(None, None)] * 7
    df = spark.createDataFrame(rows, "a double, b double")
    qs = [0.25, 0.5, 0.75]
    got = exact_quantiles(df, ["a", "b"], qs)
    for col, arr in (("a", a), ("b", b)):
        want = np.quantile(arr, qs)
        assert np.allclose(got[col], want, rtol=0, atol=1e-12), (col, got[col], want)


def test_small_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None)],
                               "x double, y double")
    got = exact_quantiles(df, ["x", "y"], [0.25, 0.5, 0.75])
    assert got["x"] == [1.75, 2.5, 4.75]
    assert got["y"] == [None, None, None]


def test_grouped_quantiles_match_numpy_including_null_group(spark):
    from riskframe.operators.quantiles import grouped_exact_quantiles
    rng = np.random.default_rng(9)
    rows = []
    for g in ["a", "b", None]:
        vals = rng.integers(0, 50, 700).astype(float) if g != "b" else rng.normal(size=5)
        rows += [(g, float(x)) for x in vals]
    rows.append(("c", None))
    df = spark.createDataFrame(rows, "g string, x double")
    qs = [0.25, 0.5, 0.75]
    got = {(r.g, r.q): r.quantile for r in grouped_exact_quantiles(df, ["g"], "x", qs).collect()}
    for g in ["a", "b", None]:
        arr = np.array([x for k, x in rows if k == g and x is not None])
        for q, want in zip(qs, np.quantile(arr, qs)):
            assert abs(got[(g, q)] - want) < 1e-12
    assert not any(k == "c" for k, _ in got)
