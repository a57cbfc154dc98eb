"""Per-movie rating statistics and daily window counts from a rating stream.

The rating log arrives as files in ``logged_at`` order. Both jobs keep their
running state in a checkpoint folder, so a restarted query resumes where it
stopped without losing or double-counting rows, and both write their result
table from ``foreachBatch``.

Exact repeated rows count once, however far apart they arrive, and no row is
too late: by default neither job has a watermark, so their state keeps every
accepted row. Sessions of ``augur.session`` hold that state on disk (RocksDB),
not in memory. Where the delay of rows is known to be bounded, pass it to bound
the state too; rows later than that are then dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at timestamp, logged_at timestamp"


def rating_stream(spark: SparkSession, source: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The rating log as a stream of Parquet files under ``source``.

    A micro-batch takes files up to a size in bytes, however many they are: each
    batch commits the whole state and writes results, which small files would
    otherwise repeat for every few of them.
    """
    return spark.readStream.schema(RATING_SCHEMA).option("maxBytesPerTrigger", bytes_per_trigger).parquet(source)


def _valid(df: DataFrame) -> DataFrame:
    return df.filter(F.col("rating").between(1, 5))


def _once(df: DataFrame, time: str, delay: str | None) -> DataFrame:
    """Rows without exact repeats; with a ``delay`` of ``time``, among rows no later than that."""
    return df.withWatermark(time, delay).dropDuplicatesWithinWatermark() if delay else df.dropDuplicates()


def movie_stats_stream(stream: DataFrame, disorder: str | None = None) -> DataFrame:
    """Running per-movie count, mean and last rating time of valid, de-duplicated rows."""
    d = _once(_valid(stream), "logged_at", disorder)
    return d.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
                                     F.max("rated_at").alias("last_rated_at"))


def start_movie_stats(spark: SparkSession, source: str, checkpoint: str, table: str,
                      available_now: bool = True) -> StreamingQuery:
    """Run the per-movie statistics; each micro-batch rewrites the (catalog-sized) result table."""
    stats = movie_stats_stream(rating_stream(spark, source))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    w = stats.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def window_counts_stream(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Valid ratings per movie and UTC day of ``rated_at``, late rows included."""
    d = _once(_valid(stream), "rated_at", lateness)
    return d.groupBy("movie_id", F.window("rated_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")) \
        .select("movie_id", F.to_date(F.col("w.start")).alias("day"), "n", "mean_rating")


def start_window_counts(spark: SparkSession, source: str, checkpoint: str, updates: str,
                        available_now: bool = True) -> StreamingQuery:
    """Run the daily window counts; every micro-batch appends its updated windows with its batch id."""
    counts = window_counts_stream(rating_stream(spark, source))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(updates)

    w = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def latest_windows(spark: SparkSession, updates: str) -> DataFrame:
    """The current value of every window: its row from the latest batch that updated it."""
    u = spark.read.parquet(updates)
    return u.groupBy("movie_id", "day").agg(F.max_by(F.struct("n", "mean_rating"), F.col("batch_id")).alias("v")) \
        .select("movie_id", "day", F.col("v.n").alias("n"), F.col("v.mean_rating").alias("mean_rating"))
