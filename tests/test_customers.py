from augur.plans.customers import SPEND_KNN_CV_CURVE_SQL, spend_knn_cv_curve
from tests.oracle import assert_same


def test_spend_knn_cv_curve_matches_sql(spark, small):
    assert_same(spend_knn_cv_curve(spark, small), small, SPEND_KNN_CV_CURVE_SQL, key=["k"])


def test_spend_knn_cv_curve_known_values(spark, small):
    rows = {r.k: r for r in spend_knn_cv_curve(spark, small).collect()}
    assert len(rows) == 25
    assert round(rows[1].rmse, 2) == 591759.00
    assert all(r.n == 150 for r in rows.values())


def test_spend_knn_cv_curve_ignores_partitioning(spark, small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(spend_knn_cv_curve(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    b = sorted(spend_knn_cv_curve(spark, small).collect())
    assert a == b
