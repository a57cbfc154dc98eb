import pytest
from pyspark.sql import functions as F

from augur.plans import bikes


def jobs_of(spark, name, run):
    spark.sparkContext.setJobGroup(name, name)
    try:
        return run(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_grid_points_grow_in_the_same_passes(spark, small):
    rows, jobs = jobs_of(spark, "grid", lambda: bikes.grid_search(spark, small, rounds=3).collect())
    assert jobs < 2 * 3 * max(d for d, _ in bikes.GRID)
    assert [r.val_rmse for r in sorted(rows, key=lambda r: r["rank"])] == sorted(r.val_rmse for r in rows)


def test_refit_leaves_test_rows_out(spark, small):
    row, jobs = jobs_of(spark, "refit", lambda: bikes.refit_and_test(spark, small, rounds=3).first())
    n = bikes.labelled(spark, small).count()
    assert row.n_test == n - int(0.5 * n) - int(0.25 * n) and row.test_rmse > 0
    assert jobs < 4 * 3 * max(d for d, _ in bikes.GRID)


def test_stage_curve_ends_at_the_error_of_the_model(spark, small):
    last = bikes.boosting_stage_curve(spark, small, rounds=4).orderBy(F.desc("round")).first()
    scored = bikes._boosted(bikes.tree_data(spark, small), "holdout", [bikes._rental_booster()], 4)
    errors = dict(scored.groupBy("part").agg(F.sqrt(F.avg((F.col("label") - F.col("margins")[0]) ** 2))).collect())
    assert (last.train_rmse, last.val_rmse) == (pytest.approx(errors[0]), pytest.approx(errors[1]))


def test_forecast_does_not_see_the_rentals_it_predicts(spark, small):
    both = bikes.forecast_frame(spark, small).withColumn("known", F.col("rentals").isNotNull() & ~bikes.is_holdout())
    hidden = both.withColumn("rentals", F.when(F.col("known"), F.col("rentals")))
    one, other = (dict(bikes.forecast(d, F.col("known"), rounds=2).collect()) for d in (both, hidden))
    assert one == pytest.approx(other) and len(one) == both.filter("NOT known").count() and min(one.values()) >= 0
