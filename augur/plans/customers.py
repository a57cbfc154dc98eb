"""Customer value from the order table: kNN cross-validation and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.functions.hashing import hash_u32
from augur.operators.neighbors import knn_cv_errors
from augur.tables import load


def customer_value(orders: DataFrame) -> DataFrame:
    """One row per customer (non-null ``o_custkey``): number of orders and total spend."""
    return orders.filter(F.col("o_custkey").isNotNull()).groupBy("o_custkey").agg(
        F.count(F.lit(1)).cast("double").alias("n_orders"),
        F.sum("o_totalprice").alias("spend"))


def knn_cv_curve(rows: DataFrame, id_col: str, features, label: str, k_max: int,
                 fold_col: str = "fold", method: str = "auto") -> DataFrame:
    """``(k, n, rmse)`` of k-nearest-neighbour means predicted across folds.

    The errors come from :func:`knn_cv_errors`, which searches once per
    distinct ``(fold, features)`` point: with few distinct points (counts,
    codes) the search is tiny whatever the number of rows.
    """
    err = knn_cv_errors(rows, id_col, features, label, k_max, fold_col=fold_col, method=method)
    return err.select("k", "n", F.sqrt(F.col("sse") / F.col("n_labelled")).alias("rmse"))


def spend_knn_cv_curve(spark: SparkSession, folder: str, k_max: int = 25,
                       n_folds: int = 5, seed: int = 42, method: str = "auto") -> DataFrame:
    """How many neighbours best predict a customer's spend from order count.

    Five hashed folds; each customer is predicted by the mean spend of its k
    nearest customers (by order count, ties to the lower key) in other folds.
    Beyond the broadcast budget the search is the sorted band join, so the
    job grows as ``n log n`` in the number of customers.
    """
    cv = customer_value(load(spark, folder, "orders")) \
        .withColumn("fold", F.pmod(hash_u32(seed, F.col("o_custkey")), F.lit(n_folds)))
    return knn_cv_curve(cv, "o_custkey", ["n_orders"], "spend", k_max, method=method)


SPEND_KNN_CV_CURVE_SQL = """
WITH c AS (
  SELECT o_custkey AS id, count(*) AS n_orders, sum(o_totalprice) AS spend,
         ('0x' || substr(md5('42:' || o_custkey), 1, 8))::UBIGINT % 5 AS fold
  FROM orders GROUP BY o_custkey),
p AS (
  SELECT q.id, q.spend AS actual, c2.spend AS nspend,
         row_number() OVER (PARTITION BY q.id ORDER BY abs(q.n_orders - c2.n_orders), c2.id) AS rk
  FROM c q JOIN c c2 ON q.fold <> c2.fold),
r AS (
  SELECT id, rk AS k, actual,
         avg(nspend) OVER (PARTITION BY id ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pred
  FROM p WHERE rk <= 25)
SELECT k::INTEGER AS k, count(*) AS n, sqrt(avg((actual - pred) * (actual - pred))) AS rmse
FROM r GROUP BY k ORDER BY k
"""
