"""Lasso fits from sums of products instead of rows.

A least-squares lasso needs only the means, variances and covariances of its rows.
These are sums, so the fit of any set of rows follows from the sums of its parts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_sums(rows: DataFrame, period: str, columns: Sequence[str]) -> tuple[list, np.ndarray]:
    """Periods in order, and for each the sums of products of 1 and all ``columns``, a symmetric matrix."""
    terms = [F.lit(1.0), *[F.col(c).cast("double") for c in columns]]
    upper = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    found = sorted(rows.groupBy(period).agg(*[F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in upper]).collect())
    sums = np.zeros((len(found), len(terms), len(terms)))
    for (i, j), values in zip(upper, zip(*[r[1:] for r in found]) if found else [()] * len(upper)):
        sums[:, i, j] = sums[:, j, i] = values
    return [r[0] for r in found], sums


def lasso_fits(sums: np.ndarray, penalty: float, start: np.ndarray | None = None, tolerance: float = 1e-10,
               most_steps: int = 100_000) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of many lasso fits at once, by coordinate descent on their moments.

    ``sums`` has a matrix of ``product_sums`` for each fit, the label last. Features
    are standardized by their population deviation; constant ones get the weight 0.
    The fits minimize squared error / (2 n) + penalty * sum of |weight| with a free
    intercept. Returns the intercept and slopes for the raw features, and the
    standardized weights, from which a fit with another penalty can ``start``.
    """
    n = sums[:, :1, :1]
    means = sums[:, 0, 1:] / n[:, 0]
    spread = sums[:, 1:, 1:] / n - means[:, :, None] * means[:, None, :]
    variances = np.diagonal(spread, axis1=1, axis2=2)[:, :-1]
    varies = variances > 1e-10 * (means[:, :-1] ** 2 + 1e-12)
    deviations = np.sqrt(np.where(varies, variances, 1))
    together = spread[:, :-1, :-1] / (deviations[:, :, None] * deviations[:, None, :])
    target = spread[:, :-1, -1] / deviations
    weights = np.zeros_like(target) if start is None else start.copy()
    for _ in range(most_steps):
        moved = 0.0
        for j in range(weights.shape[1]):
            pull = target[:, j] - (together[:, j] * weights).sum(axis=1) + weights[:, j]
            fresh = np.where(varies[:, j], np.sign(pull) * np.maximum(np.abs(pull) - penalty, 0), 0)
            moved = max(moved, np.abs(fresh - weights[:, j]).max(initial=0))
            weights[:, j] = fresh
        if moved < tolerance:
            break
    slopes = weights / deviations
    return np.column_stack([means[:, -1] - (slopes * means[:, :-1]).sum(axis=1), slopes]), weights


def walk_forward_lasso(rows: DataFrame, period: str, label: str, features: Sequence[str], window: int,
                       penalties: Sequence[float]) -> list[tuple]:
    """``(penalty, period, n, rmse)`` of every period after the first ``window``, predicted from the ``window`` before it.

    One pass over the rows sums their products by period. Windows slide over these
    sums, and the squared error of a period follows from its own sums, so no row is
    read twice. Rows must have no nulls; their values are centred before summing.
    """
    columns = [*features, label]
    centre = rows.select(*[F.avg(c) for c in columns]).first()
    rows = rows.select(period, *[(F.col(c) - F.lit(m or 0.0)).alias(c) for c, m in zip(columns, centre, strict=True)])
    periods, sums = product_sums(rows, period, columns)
    if len(periods) <= window:
        return []
    until = np.concatenate([np.zeros((1, *sums.shape[1:])), sums.cumsum(axis=0)])
    trained, tested = until[window:-1] - until[:-window - 1], sums[window:]
    result, weights = [], None
    for penalty in sorted(penalties, reverse=True):
        coefficients, weights = lasso_fits(trained, penalty, weights)
        residual = np.column_stack([-coefficients, np.ones(len(coefficients))])
        squares = np.maximum(np.einsum("wi,wij,wj->w", residual, tested, residual), 0)
        result += [(float(penalty), p, int(round(n)), float(np.sqrt(s / n)))
                   for p, n, s in zip(periods[window:], tested[:, 0, 0], squares, strict=True)]
    return result
