from datetime import datetime, timedelta

from pyspark.sql import functions as F

from augur.plans import ratings
from augur.streaming import ratings as streams

START = datetime(2020, 1, 1)
COLUMNS = streams.RATING_SCHEMA


def _row(user, movie, rating, rated, logged):
    return user, movie, rating, START + timedelta(days=rated), START + timedelta(days=logged)


def test_batches_merge_into_the_table_of_one_load(spark, tmp_path):
    catalog = spark.createDataFrame([(1,), (2,)], "movie_id long")
    first = [_row(1, 1, 3, 0, 0), _row(1, 1, 3, 0, 0), _row(1, 2, 9, 0, 0), _row(2, 7, 4, 1, 1), _row(3, 2, None, 1, 1)]
    second = [_row(1, 1, 5, 4, 4), _row(1, 1, 4, 2, 40), _row(1, 1, 3, 0, 0), _row(2, 2, 1, 5, 5)]

    def load(rows, table):
        found = ratings.merge_log(spark.createDataFrame(rows, COLUMNS), catalog, str(tmp_path / table))
        return sorted((r.user_id, r.movie_id, r.rating, r.n_versions) for r in found.collect())

    assert load(first, "steps") == [(1, 1, 3, 1)]
    want = [(1, 1, 5, 3), (2, 2, 1, 1)]
    assert load(second, "steps") == load(second, "steps") == load(first + second, "whole") == want
    reasons = spark.read.parquet(str(tmp_path / "steps/quarantine")).select("reason").toPandas()["reason"]
    assert sorted(reasons) == ["null_rating", "rating_out_of_range", "unknown_movie"]


def test_stored_result_is_reused_until_the_log_changes(spark, tmp_path, small):
    store = str(tmp_path / "store")
    first = ratings.materialized_result_reuse(spark, small, store)
    again = ratings.materialized_result_reuse(spark, small, store)
    assert first.inputFiles() and sorted(first.inputFiles()) == sorted(again.inputFiles())


def test_streams_keep_very_late_rows_and_count_far_repeats_once(spark, tmp_path):
    source, base = tmp_path / "source", str(tmp_path)
    batches = [[_row(1, 1, 3, 0, 0)], [_row(2, 1, 5, 900, 900)], [_row(1, 1, 3, 0, 0), _row(3, 1, 4, 1, 901)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.parquet(str(source / f"chunk={i}"))
        streams.start_movie_stats(spark, f"{source}/*", f"{base}/stats-state", f"{base}/stats").awaitTermination()
        streams.start_window_counts(spark, f"{source}/*", f"{base}/days-state", f"{base}/days").awaitTermination()
    stats = spark.read.parquet(f"{base}/stats").first()
    assert (stats.n_ratings, stats.mean_rating, stats.last_rated_at) == (3, 4.0, START + timedelta(days=900))
    days = streams.latest_windows(spark, f"{base}/days").agg(F.count("*"), F.sum("n")).first()
    assert tuple(days) == (3, 3)


def test_small_files_share_a_batch(spark, tmp_path):
    rows = [_row(user, user % 3, 1 + user % 5, user, user) for user in range(60)]
    spark.createDataFrame(rows, COLUMNS).repartition(12).write.parquet(str(tmp_path / "source/chunk=0"))
    query = streams.start_movie_stats(spark, f"{tmp_path}/source/*", f"{tmp_path}/state", f"{tmp_path}/stats")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [60]
    assert spark.read.parquet(f"{tmp_path}/stats").agg(F.sum("n_ratings")).first()[0] == 60


def test_small_files_share_a_batch_of_window_counts(spark, tmp_path):
    rows = [_row(user, user % 3, 1 + user % 5, user % 4, user) for user in range(60)]
    spark.createDataFrame(rows, COLUMNS).repartition(12).write.parquet(str(tmp_path / "source/chunk=0"))
    streams.start_window_counts(spark, f"{tmp_path}/source/*", f"{tmp_path}/state", f"{tmp_path}/days").awaitTermination()
    days = spark.read.parquet(f"{tmp_path}/days")
    assert days.agg(F.countDistinct("batch_id"), F.count("*"), F.sum("n")).first() == (1, 12, 60)
