import numpy as np
import pytest
from pyspark.sql import functions as F

from augur.plans import bikes, prospects, ratings


def _rmse(predicted, actual):
    return predicted.agg(F.sqrt(F.avg((F.col(predicted.columns[1]) - F.col(actual)) ** 2))).first()[0]


def test_bagged_trees_are_no_worse_than_one_tree(spark, medium):
    labels = bikes.tree_data(spark, medium).select("obs_id", "label")
    bagged, single = (_rmse(f(spark, medium).select("obs_id", "prediction").join(labels, "obs_id"), "label")
                      for f in (bikes.bagged_trees, bikes.regression_tree))
    assert bagged <= single


def test_factors_beat_the_movie_means(spark, medium):
    current = ratings.current_ratings(spark, medium).select("user_id", "movie_id", "rating")
    predicted = ratings.low_rank_recommender(spark, medium).cache()
    training = current.join(predicted, ["user_id", "movie_id"], "left_anti")
    means = training.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    both = predicted.join(current, ["user_id", "movie_id"]).join(means, "movie_id")
    assert _rmse(both.select("movie_id", "pred", "rating"), "rating") < _rmse(both.select("movie_id", "mean", "rating"), "rating")


def test_every_recommender_beats_predicting_three(spark, medium):
    found = ratings.rating_prediction_accuracy(spark, medium).collect()
    hidden = ratings.given_n(ratings.current_ratings(spark, medium)).filter(F.col("role") == "unknown")
    three = _rmse(hidden.select("movie_id", F.lit(3).alias("three"), "rating"), "rating")
    assert len(found) == 3
    for row in found:
        assert row.rmse < three and row.mse == pytest.approx(row.rmse ** 2)


def test_codings_share_folds_and_settings(spark, small):
    found = {r.coding: r for r in bikes.encoding_comparison(spark, small, rounds=5).collect()}
    assert set(found) == {"integer", "category", "dummy"}
    assert len({round(r.cv_sse / r.cv_rmse ** 2) for r in found.values()}) == 1


def test_boosted_spending_beats_the_mean_in_every_fold(spark, medium):
    fold = F.pmod(prospects.hash_u32(42, F.col("prospect_id")), F.lit(5)).cast("int").alias("fold")
    spent = [tuple(r) for r in prospects.buyers(prospects.prospects(spark, medium)).select(fold, "spending").collect()]
    found = prospects.regularized_boosting(spark, medium).collect()
    assert len(found) == 5
    for r in found:
        mean = np.mean([y for f, y in spent if f != r.fold])
        assert r.rmse < np.sqrt(np.mean([(y - mean) ** 2 for f, y in spent if f == r.fold]))
