"""Movie and joke ratings: cleaning the raw log, profiles, normalization, the
given-n evaluation scheme, and random, popular, user-based, item-based and
low-rank recommenders with their top-N and rating-accuracy evaluations.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.functions.hashing import hash_u32
from augur.operators import recommend as rec
from augur.operators.ordering import with_position
from augur.session import scratch_path, shared_folder
from augur.sources.sinks import materialize, path_exists
from augur.tables import load

VALID_MIN, VALID_MAX = 1, 5
LIKE_MIN = 5          # binarized likes
GOOD_MIN = 4          # good ratings in the top-N protocol
N_SHOWN = 10
MAX_N = 20


def raw_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "movie_ratings")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "movies")


def _bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast a dimension table only when its row count is within the bound."""
    return F.broadcast(df) if df.count() <= max_rows else df


# ---------------------------------------------------------------- ingest

def classify_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct log rows with the first failed check as ``reason`` (null when valid)."""
    known = _bounded_broadcast(catalog.select("movie_id").distinct().withColumn("_known", F.lit(True)))
    d = log.distinct().join(known, "movie_id", "left")
    reason = F.when(F.col("rating").isNull(), "null_rating") \
        .when(~F.col("rating").between(VALID_MIN, VALID_MAX), "rating_out_of_range") \
        .when(F.col("_known").isNull(), "unknown_movie")
    return d.withColumn("reason", reason).drop("_known")


def latest_per_pair(valid: DataFrame) -> DataFrame:
    """The current rating of every (user, movie): latest rated_at, then logged_at, then rating."""
    return valid.groupBy("user_id", "movie_id").agg(
        F.max_by(F.struct("rating", "rated_at"), F.struct("rated_at", "logged_at", "rating")).alias("_b"),
        F.count(F.lit(1)).alias("n_versions")) \
        .select("user_id", "movie_id", F.col("_b.rating").alias("rating"), F.col("_b.rated_at").alias("rated_at"),
                "n_versions")


def ingest(log: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current ratings, quarantine)`` from a raw rating log."""
    c = classify_rows(log, catalog)
    valid = c.filter(F.col("reason").isNull()).drop("reason")
    return latest_per_pair(valid), c.filter(F.col("reason").isNotNull())


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(raw_ratings(spark, folder), movies(spark, folder))[0]


def merge_log(log: DataFrame, catalog: DataFrame, table: str) -> DataFrame:
    """Merge a batch of the raw log into the ratings ``table`` and return its current ratings.

    ``<table>/accepted`` and ``<table>/quarantine`` hold every distinct row once:
    a batch appends only rows that are not there yet. Repeating a batch, also
    after a stop midway, therefore changes nothing.
    """
    spark = log.sparkSession
    rows = classify_rows(log, catalog)
    valid = F.col("reason").isNull()
    for name, new in (("accepted", rows.filter(valid).drop("reason")), ("quarantine", rows.filter(~valid))):
        path = f"{table}/{name}"
        if path_exists(spark, path):
            new = new.subtract(spark.read.schema(new.schema).parquet(path))
        new.write.mode("append").parquet(path)
    return latest_per_pair(spark.read.parquet(f"{table}/accepted").distinct())


def rating_log_ingest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Clean ratings, one per user and movie, after merging the log into ``table``.

    Without ``table`` a new one is made under the shared checkpoint folder.
    """
    return merge_log(raw_ratings(spark, folder), movies(spark, folder), table or scratch_path(spark, "ratings"))


RATING_LOG_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM movie_ratings),
v AS (SELECT * FROM d WHERE rating BETWEEN 1 AND 5 AND movie_id IN (SELECT movie_id FROM movies))
SELECT user_id, movie_id, arg_max(rating, (rated_at, logged_at, rating)) AS rating,
       arg_max(rated_at, (rated_at, logged_at, rating)) AS rated_at, count(*) AS n_versions
FROM v GROUP BY user_id, movie_id
"""

_CURRENT_SQL = """cur AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at, logged_at, rating)) AS rating FROM (SELECT DISTINCT * FROM movie_ratings)
  WHERE rating BETWEEN 1 AND 5 AND movie_id IN (SELECT movie_id FROM movies) GROUP BY user_id, movie_id)"""


def distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct users, movies and pairs per year of rating and overall."""
    df = raw_ratings(spark, folder).withColumn("year", F.year("rated_at"))

    def agg(g):
        return g.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                     F.count_distinct("movie_id").alias("n_movies"),
                     F.count_distinct("user_id", "movie_id").alias("n_pairs"))

    return agg(df.groupBy("year")).unionByName(agg(df.groupBy()).select(F.lit(None).cast("int").alias("year"), "*"))


DISTINCT_COUNT_SQL = """
SELECT year(rated_at)::INTEGER AS year, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT (user_id, movie_id)) AS n_pairs FROM movie_ratings GROUP BY 1
UNION ALL
SELECT NULL, count(*), count(DISTINCT user_id), count(DISTINCT movie_id), count(DISTINCT (user_id, movie_id)) FROM movie_ratings
"""


def normalize_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ratings standardized by that user's mean and sample sd."""
    return rec.normalize(current_ratings(spark, folder)).select("user_id", "movie_id", "rating", "z")


NORMALIZE_RATINGS_SQL = "WITH " + _CURRENT_SQL + """,
s AS (SELECT user_id, avg(rating) AS m, stddev_samp(rating) AS sd FROM cur GROUP BY 1)
SELECT user_id, movie_id, rating, CASE WHEN coalesce(sd, 0) > 0 THEN (rating - m) / sd ELSE 0.0 END AS z FROM cur JOIN s USING (user_id)
"""


def rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Activity and mean rating per user and per movie, with their overall means."""
    cur = current_ratings(spark, folder).cache()
    users = cur.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).cast("double").alias("n"),
                                                          F.avg("rating").alias("mean")).withColumn("kind", F.lit("user"))
    films = cur.groupBy(F.col("movie_id").alias("id")).agg(F.count(F.lit(1)).cast("double").alias("n"),
                                                           F.avg("rating").alias("mean")).withColumn("kind", F.lit("movie"))
    both = users.unionByName(films)
    overall = both.groupBy("kind").agg(F.avg("n").alias("n"), F.avg("mean").alias("mean")) \
        .withColumn("id", F.lit(None).cast("long"))
    return both.unionByName(overall).select("kind", "id", "n", "mean")


RATING_PROFILE_SQL = "WITH " + _CURRENT_SQL + """,
e AS (SELECT 'user' AS kind, user_id AS id, count(*)::DOUBLE AS n, avg(rating) AS mean FROM cur GROUP BY 2
      UNION ALL SELECT 'movie', movie_id, count(*)::DOUBLE, avg(rating) FROM cur GROUP BY 2)
SELECT kind, id, n, mean FROM e UNION ALL SELECT kind, NULL, avg(n), avg(mean) FROM e GROUP BY kind
"""


def likes(cur: DataFrame, min_rating: int = LIKE_MIN) -> DataFrame:
    return cur.filter(F.col("rating") >= min_rating).select("user_id", "movie_id")


def binarize_ratings(spark: SparkSession, folder: str, min_likes: int = 10) -> DataFrame:
    """Likes (rating 5) of users with more than ten likes."""
    lk = likes(current_ratings(spark, folder))
    n = lk.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_likes")).filter(F.col("n_likes") > min_likes)
    return lk.join(n, "user_id")


BINARIZE_RATINGS_SQL = "WITH " + _CURRENT_SQL + """,
l AS (SELECT user_id, movie_id FROM cur WHERE rating >= 5),
n AS (SELECT user_id, count(*) AS n_likes FROM l GROUP BY 1 HAVING count(*) > 10)
SELECT user_id, movie_id, n_likes FROM l JOIN n USING (user_id)
"""


def recommend_random(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Ten unseen catalog movies per user in a per-user hashed order."""
    log = raw_ratings(spark, folder)
    users = log.select("user_id").distinct()
    return rec.random_unseen(users, log.select("user_id", "movie_id"), movies(spark, folder), n)


RECOMMEND_RANDOM_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM movie_ratings),
c AS (SELECT user_id, movie_id FROM u, movies WHERE NOT EXISTS
      (SELECT 1 FROM movie_ratings r WHERE r.user_id = u.user_id AND r.movie_id = movies.movie_id)),
r AS (SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY ('0x' || substr(md5(user_id || ':' || movie_id), 1, 8))::UBIGINT, movie_id) AS rank FROM c)
SELECT user_id, rank::INTEGER AS rank, movie_id FROM r WHERE rank <= 10
"""


def popularity(cur: DataFrame) -> DataFrame:
    """Raters per movie, ordered by raters, then higher mean, then lower id."""
    return cur.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_raters"), F.avg("rating").alias("_mean"))


def _ranked_popular(cur: DataFrame) -> DataFrame:
    """Movies with their ``position`` by popularity and ``n_raters``."""
    order = [F.col("n_raters").desc(), F.col("_mean").desc(), F.col("movie_id")]
    return with_position(popularity(cur), order).drop("_mean")


def recommend_popular(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten most popular movies each user has not rated."""
    cur = current_ratings(spark, folder).cache()
    ranked = _ranked_popular(cur)
    users = cur.select("user_id").distinct()
    top = rec.unseen_top(users, cur.select("user_id", "movie_id"), ranked.drop("n_raters"), n)
    return top.join(ranked.select("movie_id", "n_raters"), "movie_id").select("user_id", "rank", "movie_id", "n_raters")


RECOMMEND_POPULAR_SQL = "WITH " + _CURRENT_SQL + """,
p AS (SELECT movie_id, count(*) AS n_raters, avg(rating) AS m FROM cur GROUP BY 1),
c AS (SELECT u.user_id, p.* FROM (SELECT DISTINCT user_id FROM cur) u, p
      WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.user_id = u.user_id AND cur.movie_id = p.movie_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_raters DESC, m DESC, movie_id) AS rank FROM c)
SELECT user_id, rank::INTEGER AS rank, movie_id, n_raters FROM r WHERE rank <= 10
"""


def user_cf_binary(spark: SparkSession, folder: str, nn: int = 50, n: int = 10) -> DataFrame:
    """Top ten unliked movies scored by the Jaccard similarity of each user's 50 nearest likers."""
    lk = likes(current_ratings(spark, folder)).cache()
    midx, m = rec.dense_index(movies(spark, folder), "movie_id", "m_idx")
    nb = rec.user_neighbours(lk, lk, midx, m, nn, "jaccard", None)
    votes = nb.join(lk.withColumnRenamed("user_id", "neighbour_id"), "neighbour_id") \
        .groupBy("user_id", "movie_id").agg(F.sum("sim").alias("score"))
    votes = votes.join(lk, ["user_id", "movie_id"], "left_anti").filter(F.col("score") > 0)
    # A score is a sum of fractions; equal sums may differ in the last bit
    # with the order of addition, so ranks compare scores to 12 decimals.
    return rec.rank_within_user(votes, "score", n, tie_digits=12).select("user_id", "rank", "movie_id", "score")


USER_CF_BINARY_SQL = "WITH " + _CURRENT_SQL + """,
l AS (SELECT user_id, movie_id FROM cur WHERE rating >= 5),
c AS (SELECT user_id, count(*) AS n FROM l GROUP BY 1),
i AS (SELECT a.user_id AS u, b.user_id AS v, count(*) AS inter FROM l a JOIN l b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id GROUP BY 1, 2),
s AS (SELECT u, v, inter / (cu.n + cv.n - inter) AS sim FROM i JOIN c cu ON cu.user_id = u JOIN c cv ON cv.user_id = v),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY u ORDER BY sim DESC, v) AS rk FROM s WHERE sim > 0) WHERE rk <= 50),
sc AS (SELECT nb.u AS user_id, l.movie_id, sum(sim) AS score FROM nb JOIN l ON l.user_id = nb.v GROUP BY 1, 2),
f AS (SELECT * FROM sc WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM l WHERE l.user_id = sc.user_id AND l.movie_id = sc.movie_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id) AS rank FROM f)
SELECT user_id, rank::INTEGER AS rank, movie_id, score FROM r WHERE rank <= 10
"""


def _cf_predictions(z: DataFrame, nb: DataFrame, stats: DataFrame) -> DataFrame:
    """mean_u + sd_u * (sum sim * z_vm) / (sum sim) over neighbours v who rated m."""
    j = nb.join(z.select(F.col("user_id").alias("neighbour_id"), "movie_id", F.col("z").alias("z_v")), "neighbour_id")
    agg = j.groupBy("user_id", "movie_id").agg((F.sum(F.col("sim") * F.col("z_v")) / F.sum("sim")).alias("_w"))
    return agg.join(stats, "user_id").select(
        "user_id", "movie_id",
        (F.col("mean_u") + F.coalesce(F.col("sd_u"), F.lit(0.0)) * F.col("_w")).alias("pred"))


def user_cf_ratings(spark: SparkSession, folder: str, nn: int = 50) -> DataFrame:
    """Ratings predicted from the normalized ratings of each user's 50 most similar users."""
    cur = current_ratings(spark, folder)
    z = rec.normalize(cur).cache()
    midx, m = rec.dense_index(movies(spark, folder), "movie_id", "m_idx")
    nb = rec.user_neighbours(z, z, midx, m, nn, "cosine", "z")
    pred = _cf_predictions(z, nb, rec.user_stats(cur))
    return pred.join(z.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")


def item_cf(spark: SparkSession, folder: str, nn: int = 30) -> DataFrame:
    """Similarity-weighted mean of the user's z over the 30 most similar movies, mapped back."""
    cur = current_ratings(spark, folder).cache()
    z = rec.normalize(cur).cache()
    nb = rec.item_neighbours(z.select("user_id", "movie_id", "z"), nn)
    return _item_predictions(z, nb, rec.user_stats(cur))


#: Known ratings in one part of the users; each meets a few dozen movies it is a neighbour of.
_RATINGS_PER_PART = 50_000


def _item_predictions(z_known: DataFrame, item_nb: DataFrame, stats: DataFrame, damping: float = 0.0) -> DataFrame:
    """mean_u + sd_u * (sum sim * z_uj) / (sum sim + damping) over the neighbours j of an unrated m that u rated.

    Ratings are dealt out by user once. What they predict is many times larger
    and is added up where it arises, without being shuffled.
    """
    # item_nb: (movie_id = m, neighbour_id = j, sim). As its own neighbour, m marks the users who rated it.
    item_nb = item_nb.cache()
    own = item_nb.select("movie_id").distinct().select("movie_id", F.col("movie_id").alias("neighbour_id"), F.lit(None).cast("double"), F.lit(True))
    near = _bounded_broadcast(item_nb.select("movie_id", "neighbour_id", "sim", F.lit(None).cast("boolean").alias("_rated")).union(own))
    zj = z_known.select("user_id", F.col("movie_id").alias("neighbour_id"), F.col("z").alias("z_j")) \
        .join(stats.select("user_id", "mean_u", F.coalesce("sd_u", F.lit(0.0)).alias("sd_u")), "user_id")
    zj = zj.repartition(z_known.count() // _RATINGS_PER_PART + 1, "user_id")
    agg = zj.join(near, "neighbour_id").groupBy("user_id", "movie_id", "mean_u", "sd_u").agg(
        (F.sum(F.col("sim") * F.col("z_j")) / (F.sum("sim") + damping)).alias("_w"), F.max("_rated").alias("_rated"))
    return agg.filter("_rated IS NULL").select("user_id", "movie_id", (F.col("mean_u") + F.col("sd_u") * F.col("_w")).alias("pred"))


# ---------------------------------------------------------------- low rank

def _als(train: DataFrame, uidx: DataFrame, midx: DataFrame, rank: int = 30):
    data = train.join(uidx, "user_id").join(midx, "movie_id")
    model = ALS(rank=rank, maxIter=10, regParam=0.1, userCol="u_idx", itemCol="m_idx", ratingCol="rating",
                coldStartStrategy="drop", seed=42).fit(data)
    return model


def low_rank_predictions(train: DataFrame, pairs: DataFrame, damping: float = 10.0) -> DataFrame:
    """``pred`` for the pairs whose user and movie both have training ratings.

    The overall mean and the users' and movies' deviations from it are taken
    out first, so the 30 factors explain only what is left. ``damping`` counts
    as that many average ratings, which keeps rarely seen users and movies near
    the mean.
    """
    mean = train.agg(F.avg("rating")).first()[0]
    n = F.count(F.lit(1)) + damping
    films = train.groupBy("movie_id").agg((F.sum(F.col("rating") - mean) / n).alias("_m"))
    rated = train.join(films, "movie_id")
    users = rated.groupBy("user_id").agg((F.sum(F.col("rating") - mean - F.col("_m")) / n).alias("_u"))
    expected = F.lit(mean) + F.col("_m") + F.col("_u")
    uidx, _ = rec.dense_index(train, "user_id", "u_idx")
    midx, _ = rec.dense_index(train, "movie_id", "m_idx")
    rest = rated.join(users, "user_id").select("user_id", "movie_id", (F.col("rating") - expected).cast("float").alias("rating"))
    placed = pairs.select("user_id", "movie_id").join(films, "movie_id").join(users, "user_id") \
        .join(uidx, "user_id").join(midx, "movie_id")
    return _als(rest, uidx, midx).transform(placed) \
        .select("user_id", "movie_id", (expected + F.col("prediction")).alias("pred"))


def low_rank_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-30 factor model fitted on observed training ratings; held-out pair predictions."""
    hold = F.pmod(hash_u32(42, F.col("user_id"), F.col("movie_id")), F.lit(10)) == 0
    cur = current_ratings(spark, folder).withColumn("_hold", hold).cache()
    return low_rank_predictions(cur.filter(~F.col("_hold")), cur.filter("_hold"))


# ---------------------------------------------------------------- given-n protocol

def given_n(cur: DataFrame, n_shown: int = N_SHOWN, min_ratings: int = 10, test_mod: int = 10) -> DataFrame:
    """Roles 'train', 'known' and 'unknown' for users with more than ``min_ratings`` ratings."""
    counts = cur.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > min_ratings)
    d = cur.join(counts, "user_id", "left_semi") \
        .withColumn("_test", F.pmod(hash_u32(42, F.col("user_id")), F.lit(test_mod)) < 1) \
        .withColumn("_mh", hash_u32(42, F.col("movie_id")))
    w = Window.partitionBy("user_id").orderBy("_mh", "movie_id")
    d = d.withColumn("_r", F.row_number().over(w))
    role = F.when(~F.col("_test"), "train").when(F.col("_r") <= n_shown, "known").otherwise("unknown")
    return d.withColumn("role", role).drop("_test", "_mh", "_r")


def given_n_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test users; each test user's ten shown ratings and the hidden rest."""
    g = given_n(current_ratings(spark, folder))
    return g.select("user_id", "movie_id", "role", "rating", (F.col("rating") >= GOOD_MIN).alias("good"))


GIVEN_N_SCHEME_SQL = "WITH " + _CURRENT_SQL + """,
e AS (SELECT * FROM cur WHERE user_id IN (SELECT user_id FROM cur GROUP BY 1 HAVING count(*) > 10)),
r AS (SELECT *, ('0x' || substr(md5('42:' || user_id), 1, 8))::UBIGINT % 10 < 1 AS test,
             row_number() OVER (PARTITION BY user_id ORDER BY ('0x' || substr(md5('42:' || movie_id), 1, 8))::UBIGINT, movie_id) AS rk FROM e)
SELECT user_id, movie_id, CASE WHEN NOT test THEN 'train' WHEN rk <= 10 THEN 'known' ELSE 'unknown' END AS role,
       rating, rating >= 4 AS good FROM r
"""


def _fill(primary: DataFrame, fallback: DataFrame, users: DataFrame, shown: DataFrame, n: int) -> DataFrame:
    """Top-n lists: scored movies first, then the popularity order, never a shown movie."""
    fb = rec.unseen_top(users, shown, fallback, n).withColumn("_o", F.col("rank") + F.lit(1_000_000))
    pr = primary.select("user_id", "movie_id", F.col("rank").alias("_o"))
    both = pr.unionByName(fb.select("user_id", "movie_id", "_o")).groupBy("user_id", "movie_id").agg(F.min("_o").alias("_o"))
    w = Window.partitionBy("user_id").orderBy("_o", "movie_id")
    return both.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def top_n_lists(spark: SparkSession, folder: str, n: int = MAX_N) -> tuple[DataFrame, DataFrame, int]:
    """Lists of every algorithm for every test user, the hidden ratings and the catalog size."""
    g = given_n(current_ratings(spark, folder)).cache()
    train = g.filter(F.col("role") == "train")
    shown = g.filter(F.col("role") == "known")
    hidden = g.filter(F.col("role") == "unknown")
    users = shown.select("user_id").distinct()
    ranked_pop = _ranked_popular(train).drop("n_raters")
    seen = shown.select("user_id", "movie_id")
    lists = {"random": rec.random_unseen(users, seen, movies(spark, folder), n),
             "popular": rec.unseen_top(users, seen, ranked_pop, n)}
    midx, m = rec.dense_index(movies(spark, folder), "movie_id", "m_idx")
    good_train = train.filter(F.col("rating") >= GOOD_MIN).select("user_id", "movie_id")
    good_shown = shown.filter(F.col("rating") >= GOOD_MIN).select("user_id", "movie_id")
    nb = rec.user_neighbours(good_shown, good_train, midx, m, 50, "jaccard", None)
    ub = nb.join(good_train.withColumnRenamed("user_id", "neighbour_id"), "neighbour_id") \
        .groupBy("user_id", "movie_id").agg(F.sum("sim").alias("score")) \
        .join(seen, ["user_id", "movie_id"], "left_anti")
    lists["user_based"] = _fill(rec.rank_within_user(ub, "score", n), ranked_pop, users, seen, n)
    z_train = rec.normalize(train.select("user_id", "movie_id", "rating"))
    inb = rec.item_neighbours(z_train.select("user_id", "movie_id", "z"), 30)
    z_shown = rec.normalize(shown.select("user_id", "movie_id", "rating"))
    ib = inb.join(z_shown.select("user_id", F.col("movie_id").alias("neighbour_id"), "z"), "neighbour_id") \
        .groupBy("user_id", "movie_id").agg(F.sum(F.col("sim") * F.col("z")).alias("score")) \
        .join(seen, ["user_id", "movie_id"], "left_anti").filter(F.col("score") > 0)
    lists["item_based"] = _fill(rec.rank_within_user(ib, "score", n), ranked_pop, users, seen, n)
    fit_rows = train.unionByName(shown).select("user_id", "movie_id", F.col("rating").cast("float"))
    uidx, _ = rec.dense_index(fit_rows, "user_id", "u_idx")
    model = _als(fit_rows, uidx, midx)
    recs = model.recommendForUserSubset(users.join(uidx, "user_id").select("u_idx"), n + N_SHOWN)
    lr = recs.select("u_idx", F.posexplode("recommendations").alias("_p", "r")) \
        .select("u_idx", F.col("r.m_idx").alias("m_idx"), F.col("_p").alias("_pos")) \
        .join(uidx, "u_idx").join(midx, "m_idx").join(seen, ["user_id", "movie_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("_pos")
    lr = lr.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    lists["low_rank"] = _fill(lr.select("user_id", "movie_id", "rank"), ranked_pop, users, seen, n)
    out = None
    for name, df in lists.items():
        d = df.select(F.lit(name).alias("algorithm"), "user_id", "rank", "movie_id")
        out = d if out is None else out.unionByName(d)
    return out, hidden, m


def recommender_top_n_evaluation(spark: SparkSession, folder: str, n: int = MAX_N) -> DataFrame:
    """Mean confusion counts, precision, recall, TPR and FPR per algorithm and list length."""
    lists, hidden, n_items = top_n_lists(spark, folder, n)
    hl = hidden.filter(F.col("rating") >= GOOD_MIN).select("user_id", "movie_id", F.lit(1).alias("_hit"))
    n_hl = hidden.groupBy("user_id").agg(F.count_if(F.col("rating") >= GOOD_MIN).alias("_pos"))
    j = lists.join(hl, ["user_id", "movie_id"], "left").fillna({"_hit": 0})
    w = Window.partitionBy("algorithm", "user_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    c = j.withColumn("tp", F.sum("_hit").over(w)).join(n_hl, "user_id")
    universe = n_items - N_SHOWN
    c = c.select("algorithm", F.col("rank").alias("n"), F.col("tp").cast("double"),
                 (F.col("rank") - F.col("tp")).cast("double").alias("fp"),
                 (F.col("_pos") - F.col("tp")).cast("double").alias("fn"), "_pos")
    c = c.withColumn("tn", F.lit(universe) - F.col("n") - F.col("fn"))
    return c.groupBy("algorithm", F.col("n").cast("int").alias("n")).agg(
        F.avg("tp").alias("tp"), F.avg("fp").alias("fp"), F.avg("fn").alias("fn"), F.avg("tn").alias("tn"),
        F.avg(F.col("tp") / F.col("n")).alias("precision"),
        F.avg(F.when(F.col("_pos") > 0, F.col("tp") / F.col("_pos"))).alias("recall"),
        F.avg(F.when(F.col("_pos") > 0, F.col("tp") / F.col("_pos"))).alias("tpr"),
        F.avg(F.col("fp") / (F.lit(universe) - F.col("_pos"))).alias("fpr"))


def rating_prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MSE and MAE on hidden ratings of test users for user-based, item-based and low-rank models."""
    g = given_n(current_ratings(spark, folder)).cache()
    train = g.filter(F.col("role") == "train").select("user_id", "movie_id", "rating")
    shown = g.filter(F.col("role") == "known").select("user_id", "movie_id", "rating")
    hidden = g.filter(F.col("role") == "unknown").select("user_id", "movie_id", "rating")
    midx, m = rec.dense_index(movies(spark, folder), "movie_id", "m_idx")
    z_train = rec.normalize(train).cache()
    z_shown = rec.normalize(shown)
    st_shown = rec.user_stats(shown)
    nb = rec.user_neighbours(z_shown, z_train, midx, m, 50, "cosine", "z")
    preds = {"user_based": _cf_predictions(z_train, nb, st_shown)}
    inb = rec.item_neighbours(z_train.select("user_id", "movie_id", "z"), 30)
    # Few of a movie's neighbours are among ten shown ratings: damping pulls such predictions to the user's mean.
    preds["item_based"] = _item_predictions(z_shown.select("user_id", "movie_id", "z"), inb, st_shown, damping=1.0)
    preds["low_rank"] = low_rank_predictions(train.unionByName(shown), hidden)
    out = None
    for name, p in preds.items():
        e = hidden.join(p, ["user_id", "movie_id"], "left").groupBy().agg(
            F.count("pred").alias("n"), F.count_if(F.col("pred").isNull()).alias("n_missing"),
            F.avg((F.col("rating") - F.col("pred")) ** 2).alias("mse"),
            F.avg(F.abs(F.col("rating") - F.col("pred"))).alias("mae")) \
            .select(F.lit(name).alias("algorithm"), "n", "n_missing", F.sqrt("mse").alias("rmse"), "mse", "mae")
        out = e if out is None else out.unionByName(e)
    return out


# ---------------------------------------------------------------- other rating sources

def joke_long(wide: DataFrame, unrated: float = 99.0) -> DataFrame:
    """One row per user and rated joke (position p is joke p); 99, null and NaN are unrated."""
    return wide.select("user_id", F.posexplode("scores").alias("_p", "rating")) \
        .filter(F.col("rating").isNotNull() & ~F.isnan("rating") & (F.col("rating") != unrated)) \
        .select("user_id", (F.col("_p") + 1).cast("int").alias("joke_id"), "rating")


def joke_count_mismatches(wide: DataFrame) -> DataFrame:
    """Users whose stated ``n_rated`` differs from their count of rated jokes."""
    cnt = joke_long(wide).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_found"))
    return wide.select("user_id", "n_rated").join(cnt, "user_id", "left").fillna({"n_found": 0}) \
        .filter(F.col("n_rated") != F.col("n_found"))


def joke_matrix_to_ratings(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The wide joke matrix as long ratings; the stated-count mismatches are written alongside."""
    wide = load(spark, folder, "joke_ratings")
    base = out_path or scratch_path(spark, "jokes")
    long = joke_long(wide)
    long.write.mode("overwrite").parquet(f"{base}/ratings")
    joke_count_mismatches(wide).write.mode("overwrite").parquet(f"{base}/count_mismatches")
    return spark.read.parquet(f"{base}/ratings")


JOKE_MATRIX_TO_RATINGS_SQL = """
SELECT user_id, p::INTEGER AS joke_id, v AS rating FROM (
  SELECT user_id, unnest(generate_series(1, len(scores))) AS p, unnest(scores) AS v FROM joke_ratings)
WHERE v IS NOT NULL AND NOT isnan(v) AND v <> 99.0
"""


def title_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned name, year in final parentheses, and a first-letter label of each title."""
    t = F.trim(F.col("title"))
    pat = r"^(.*)\((\d{4})\)$"
    has = t.rlike(pat)
    year = F.when(has, F.regexp_extract(t, pat, 2).cast("int"))
    name0 = F.when(has, F.regexp_extract(t, pat, 1)).otherwise(t)
    name = F.regexp_replace(F.trim(name0), r"\s+", " ")
    df = movies(spark, folder).select("movie_id", name.alias("name"), year.alias("title_year"))
    initial = F.upper(F.substring("name", 1, 1))
    return df.withColumn("initial", initial).withColumn(
        "label", F.when(F.col("title_year").isNotNull(), F.concat(F.col("initial"), F.lit("_"), F.col("title_year").cast("string")))
        .otherwise(F.col("initial")))


TITLE_PARTS_SQL = r"""
WITH t AS (SELECT movie_id, trim(title) AS t FROM movies),
p AS (SELECT movie_id, CASE WHEN regexp_matches(t, '^(.*)\((\d{4})\)$') THEN regexp_extract(t, '^(.*)\((\d{4})\)$', 1) ELSE t END AS n0,
             CASE WHEN regexp_matches(t, '^(.*)\((\d{4})\)$') THEN regexp_extract(t, '^(.*)\((\d{4})\)$', 2)::INTEGER END AS title_year FROM t),
q AS (SELECT movie_id, regexp_replace(trim(n0), '\s+', ' ', 'g') AS name, title_year FROM p)
SELECT movie_id, name, title_year, upper(substr(name, 1, 1)) AS initial,
       CASE WHEN title_year IS NOT NULL THEN upper(substr(name, 1, 1)) || '_' || title_year ELSE upper(substr(name, 1, 1)) END AS label FROM q
"""


# ---------------------------------------------------------------- per-movie statistics

def movie_stats(log: DataFrame) -> DataFrame:
    """Counted rows (rating 1..5, exact repeats once) per movie: count, mean and last rating time."""
    v = log.filter(F.col("rating").between(VALID_MIN, VALID_MAX)).distinct()
    return v.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
                                     F.max("rated_at").alias("last_rated_at"))


MOVIE_STATS_SQL = """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM (SELECT DISTINCT * FROM movie_ratings WHERE rating BETWEEN 1 AND 5) GROUP BY movie_id
"""


def materialized_result_reuse(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Per-movie rating statistics computed once per (content, parameters) key and reused.

    Without ``store`` results lie in the shared checkpoint folder, so later sessions reuse them.
    """
    log = raw_ratings(spark, folder)
    return materialize(spark, store or f"{shared_folder(spark)}/results", "movie_stats",
                       {"min": VALID_MIN, "max": VALID_MAX}, log, movie_stats)


WINDOW_COUNTS_SQL = """
SELECT movie_id, rated_at::DATE AS day, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * FROM movie_ratings WHERE rating BETWEEN 1 AND 5) GROUP BY 1, 2
"""
