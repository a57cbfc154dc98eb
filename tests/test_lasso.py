import numpy as np
import pytest

from augur.models.lasso import walk_forward_lasso


def lasso_of_rows(x, y, penalty, steps=20_000):
    """Proximal gradient descent on the rows themselves."""
    mean, deviation = x.mean(axis=0), x.std(axis=0)
    z = np.where(deviation > 0, (x - mean) / np.where(deviation > 0, deviation, 1), 0)
    w, rate = np.zeros(x.shape[1]), 1 / (np.linalg.norm(z, 2) ** 2 / len(y))
    for _ in range(steps):
        w = w + rate * z.T @ (y - y.mean() - z @ w) / len(y)
        w = np.sign(w) * np.maximum(np.abs(w) - rate * penalty, 0)
    return lambda new: y.mean() + np.where(deviation > 0, (new - mean) / np.where(deviation > 0, deviation, 1), 0) @ w


def test_every_window_equals_a_fit_on_its_rows(spark):
    rng = np.random.default_rng(3)
    day = rng.integers(0, 12, 240)
    x = np.column_stack([rng.normal(50, 5, 240), rng.normal(0, 1, 240), np.where(day < 6, 7.0, rng.normal(7, 1, 240))])
    x[:, 1] += x[:, 0] / 5
    y = x @ [0.3, 1.0, 0.5] + rng.normal(0, 1, 240)
    rows = spark.createDataFrame([(int(d), *map(float, a), float(b)) for d, a, b in zip(day, x, y)], "day int, a double, b double, c double, y double")
    found = walk_forward_lasso(rows, "day", "y", ["a", "b", "c"], 5, (0.01, 0.5))
    assert len(found) == 2 * 7
    for penalty, d, n, rmse in found:
        predict = lasso_of_rows(x[(day < d) & (day >= d - 5)], y[(day < d) & (day >= d - 5)], penalty)
        assert n == (day == d).sum()
        assert rmse == pytest.approx(np.sqrt(np.mean((y[day == d] - predict(x[day == d])) ** 2)), rel=1e-6)
    assert walk_forward_lasso(rows, "day", "y", ["a"], 12, (1.0,)) == []
    assert walk_forward_lasso(rows.limit(0), "day", "y", ["a"], 1, (1.0,)) == []
