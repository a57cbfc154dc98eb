"""Linear models fitted from distributed moments.

Least squares needs only ``X'X`` and ``X'y``: one aggregate of cross-products
(a p x p table, p the number of terms) reaches the driver, which solves the
small system. Standard errors, R squared and residual variance come from the
same moments.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardize_vector(df: DataFrame, in_col: str, out_col: str, train: Column) -> DataFrame:
    """Scale a vector column by the mean and sd of the training rows."""
    model = StandardScaler(inputCol=in_col, outputCol=out_col, withMean=True, withStd=True) \
        .fit(df.filter(train))
    return model.transform(df)


def moments(df: DataFrame, y: str, xs: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Cross-product sums of ``[1, xs...]`` and ``y`` per group, one row each."""
    terms = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y) * F.col(y)).alias("yy")]
    for i, a in enumerate(terms):
        aggs.append(F.sum(a * F.col(y)).alias(f"xy_{i}"))
        for j in range(i, len(terms)):
            aggs.append(F.sum(a * terms[j]).alias(f"xx_{i}_{j}"))
    return df.groupBy(*groups).agg(*aggs)


def solve_moments(row: dict, p: int):
    """Coefficients, X'X and X'y from one moments row (p terms incl. intercept)."""
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        xty[i] = row[f"xy_{i}"] or 0.0
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    return beta, xtx, xty


def ols(df: DataFrame, y: str, xs: Sequence[str]) -> dict:
    """Ordinary least squares with intercept: estimates, classical standard errors, R squared."""
    rows = df.filter(F.col(y).isNotNull())
    m = moments(rows, y, xs).first().asDict()
    p = len(xs) + 1
    beta, xtx, xty = solve_moments(m, p)
    n = m["n"]
    sse = m["yy"] - 2 * beta @ xty + beta @ xtx @ beta
    sy = m["xy_0"]
    sst = m["yy"] - sy * sy / n
    sigma2 = sse / (n - p) if n > p else float("nan")
    cov = sigma2 * np.linalg.pinv(xtx)
    se = np.sqrt(np.maximum(np.diag(cov), 0))
    return {"terms": ["intercept", *xs], "beta": beta, "se": se, "n": n,
            "r2": 1 - sse / sst if sst > 0 else float("nan"), "sse": sse}


def linear_predictor(beta: Sequence[float], xs: Sequence[str]) -> Column:
    """``b0 + sum b_i x_i`` as a column expression."""
    e = F.lit(float(beta[0]))
    for b, x in zip(beta[1:], xs):
        e = e + F.lit(float(b)) * F.col(x).cast("double")
    return e
