"""The sorted one-feature neighbour search gives exactly the brute-force lists."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from augur.plans.customers import SPEND_KNN_CV_CURVE_SQL, spend_knn_cv_curve
from tests.oracle import assert_same


def _rows(seed, n, n_values, hot_share=0.0):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, n_values, n).astype(float)
    x[rng.random(n) < hot_share] = 3.0
    x[rng.random(n) < 0.03] = np.nan
    return pd.DataFrame({"id": rng.permutation(n * 3)[:n].astype("int64"), "x": x,
                         "fold": rng.integers(0, 5, n), "rep": rng.integers(1, 4, n),
                         "y": rng.normal(size=n)})


def _lists(df):
    return sorted(tuple(r) for r in df.select("id", *[c for c in ("rep",) if c in df.columns],
                                              "rank", "neighbour_id", "distance", "y").collect())


def _sdf(spark, pdf):
    return spark.createDataFrame(pdf).withColumn("x", F.when(~F.isnan("x"), F.col("x")))


def test_spend_curve_through_sorted_search(spark, small):
    assert_same(spend_knn_cv_curve(spark, small, method="sorted"), small, SPEND_KNN_CV_CURVE_SQL)


def _points(seed, n, hot_share=0.0, outliers=0):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({"id": rng.permutation(n * 3)[:n].astype("int64"),
                        "a": rng.normal(size=n).round(1), "b": rng.normal(size=n).round(1),
                        "fold": rng.integers(0, 4, n), "rep": rng.integers(1, 3, n), "y": rng.normal(size=n)})
    hot = rng.random(n) < hot_share
    pdf.loc[hot, ["a", "b"]] = [-120.5, 90.0]
    if outliers:
        pdf.loc[pdf.index[:outliers], ["a", "b"]] = [[40.0 + i, -30.0] for i in range(outliers)]
    pdf.loc[pdf.index[-2], "a"] = np.nan
    return pdf


def _grid_lists(df):
    return sorted((r.id, getattr(r, "rep", None) or 0, r.rank, r.neighbour_id, round(r.distance, 9), r.y)
                  for r in df.collect())


def test_repeated_cv_through_sorted_search(spark, small):
    from augur.plans.prospects import REPEATED_CV_SQL, repeated_cv
    assert_same(repeated_cv(spark, small, method="sorted"), small, REPEATED_CV_SQL)
