"""Hourly bike rentals: profiling, calendar features, design matrices, folds,
least-squares cross-validation, trees (grown, pruned, bagged, forests,
boosted), grid search and the demand forecast.

Labelled rows have ``rentals``; rows equal in ``obs_id`` are copies and count
once. The holdout is the fifth of labelled rows whose hashed id is 0 mod 5.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.functions.hashing import hash_u32
from augur.functions.numeric import floor_at, label_above, logistic, round_half_even
from augur.models.boosting import Booster, boost
from augur.models.common import assemble
from augur.models.linear import linear_predictor, moments, solve_moments
from augur.models.trees import leaf_expr, leaf_sums, read_tree, regression_prune_table
from augur.operators.combine import bind_columns as bind_columns_op, bind_rows as bind_rows_op
from augur.operators.ordering import with_position
from augur.operators.prepare import orthonormal_basis
from augur.operators.profile import box_stats as _box_stats, exact_quantiles, mean_with_error as _mean_se
from augur.session import scratch_path
from augur.tables import load

ID = "obs_id"
_HOLD_SQL = "('0x' || substr(md5('42:' || obs_id), 1, 8))::UBIGINT % 5 = 0"


def hours(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "bike_hours")


def distinct_hours(spark: SparkSession, folder: str) -> DataFrame:
    """One row per obs_id (repeated rows are exact copies)."""
    return hours(spark, folder).dropDuplicates([ID])


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_hours(spark, folder).filter(F.col("rentals").isNotNull())


def is_holdout():
    return F.pmod(hash_u32(42, F.col(ID)), F.lit(5)) == 0


def hour_of_day():
    return F.hour("obs_hour")


# ---------------------------------------------------------------- profiling

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated percentiles of rentals per station and over all stations."""
    rows = labelled(spark, folder).select(ID, "station_id", F.col("rentals").cast("double").alias("v"))
    per = exact_quantiles(rows, ["station_id"], "v", PROBS, tiebreak=[ID])
    overall = exact_quantiles(rows.select(ID, "v"), [], "v", PROBS, tiebreak=[ID]) \
        .select(F.lit(None).cast("long").alias("station_id"), "p", "quantile")
    return per.unionByName(overall).withColumnRenamed("quantile", "value")


QUANTILES_SQL = """
WITH d AS (SELECT DISTINCT obs_id, station_id, rentals::DOUBLE AS v FROM bike_hours WHERE rentals IS NOT NULL),
s AS (SELECT station_id, quantile_cont(v, [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]) AS q FROM d GROUP BY station_id
      UNION ALL SELECT NULL, quantile_cont(v, [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]) FROM d)
SELECT station_id, [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0][i] AS p, q[i] AS value FROM s, range(1, 8) t(i)
"""


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outliers of rentals per weather code."""
    return _box_stats(labelled(spark, folder), "weather", "rentals", ID)


BOX_STATS_SQL = """
WITH d AS (SELECT DISTINCT obs_id, weather, rentals::DOUBLE AS v FROM bike_hours WHERE rentals IS NOT NULL),
q AS (SELECT weather, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM d GROUP BY weather),
w AS (SELECT q.weather, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM d JOIN q USING (weather) GROUP BY q.weather)
SELECT weather, n, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM d WHERE d.weather = q.weather AND (v < lower_whisker OR v > upper_whisker)) AS n_outliers
FROM q JOIN w USING (weather)
"""


def mean_with_error(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rentals per hour of day with standard error."""
    return _mean_se(labelled(spark, folder), hour_of_day(), F.col("rentals").cast("double"), "hour")


MEAN_WITH_ERROR_SQL = """
WITH d AS (SELECT DISTINCT obs_id, hour(obs_hour) AS hour, rentals FROM bike_hours WHERE rentals IS NOT NULL)
SELECT hour::INTEGER AS hour, count(*) AS n, avg(rentals) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(rentals) / sqrt(count(*)) END AS se FROM d GROUP BY hour
"""


def calendar(ts: str = "obs_hour") -> dict:
    """Calendar fields of a UTC timestamp: days since 1970, year, month, Monday-first dow, hour."""
    dow = ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")
    return {"days": F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"), "year": F.year(ts),
            "month": F.month(ts), "dow": dow, "hour": F.hour(ts)}


def date_features(spark: SparkSession, folder: str) -> DataFrame:
    """Days since 1970, year, month, day of week (Monday 1), hour and weekend flag."""
    c = calendar()
    return hours(spark, folder).select(ID, *[v.alias(k) for k, v in c.items()]) \
        .withColumn("weekend", F.col("dow") >= 6)


DATE_FEATURES_SQL = """
SELECT obs_id, floor(epoch(obs_hour) / 86400)::INTEGER AS days, year(obs_hour)::INTEGER AS year,
       month(obs_hour)::INTEGER AS month, isodow(obs_hour)::INTEGER AS dow, hour(obs_hour)::INTEGER AS hour,
       isodow(obs_hour) >= 6 AS weekend FROM bike_hours
"""

FACTORS = ["season", "weather", "hour", "workingday"]
NUMERICS = ["temp", "atemp", "humidity", "windspeed"]


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns plus dummies of each factor with its smallest present level dropped."""
    df = hours(spark, folder).withColumn("hour", hour_of_day())
    levels_row = df.agg(*[F.sort_array(F.collect_set(f)).alias(f) for f in FACTORS]).first()
    parts = [F.col(c).cast("double") for c in NUMERICS]
    for f in FACTORS:
        for lv in levels_row[f][1:]:
            parts.append((F.col(f) == F.lit(lv)).cast("double"))
    return df.select(ID, F.array(*parts).alias("features"))


def orthogonal_polynomials(spark: SparkSession, folder: str) -> DataFrame:
    """Orthonormal polynomial basis of temperature, degrees 1 to 4, over distinct hours."""
    df = distinct_hours(spark, folder).select(ID, "temp")
    return orthonormal_basis(df, "temp", 4).select(ID, "p1", "p2", "p3", "p4")


# ---------------------------------------------------------------- folds and CV

def fold_table(df: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """Round-robin and block folds over the hashed order of distinct labelled hours."""
    n = df.count()
    b = round(n / k)
    if b <= 0 or (k - 1) * b >= n:
        raise ValueError(f"{n} rows cannot fill {k} block folds")
    pos = with_position(df.select(ID).withColumn("_h", hash_u32(seed, F.col(ID))), [F.col("_h"), F.col(ID)])
    i = F.col("position") - 1
    return pos.select(ID, (F.pmod(i, F.lit(k)) + 1).cast("int").alias("fold_rr"),
                      F.least(F.floor(i / b) + 1, F.lit(k)).cast("int").alias("fold_block"))


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Ten folds of labelled hours, round-robin and in contiguous blocks."""
    return fold_table(labelled(spark, folder))


ASSIGN_FOLDS_SQL = """
WITH d AS (SELECT DISTINCT obs_id FROM bike_hours WHERE rentals IS NOT NULL),
o AS (SELECT obs_id, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || obs_id), 1, 8))::UBIGINT, obs_id) - 1 AS i,
             count(*) OVER () AS n FROM d)
SELECT obs_id, (i % 10 + 1)::INTEGER AS fold_rr, least(floor(i / round_even(n / 10, 0)) + 1, 10)::INTEGER AS fold_block FROM o
"""


def labelled_folds(spark: SparkSession, folder: str) -> DataFrame:
    lab = labelled(spark, folder)
    return lab.join(fold_table(lab), ID)


CV_SETTINGS = {"temp": ["temp"], "temp_hum": ["temp", "humidity"], "temp_hum_wind": ["temp", "humidity", "windspeed"]}


def cv_ols(rows: DataFrame, y: str, xs: list[str], fold: str = "fold_rr") -> DataFrame:
    """Held-out squared errors of least squares fitted without each fold, from per-fold moments.

    Training moments of a fold are the total minus that fold's own, so one
    aggregate serves every fold.
    """
    per = {r[fold]: r.asDict() for r in moments(rows, y, xs, [fold]).collect()}
    keys = [k for k in next(iter(per.values())) if k != fold]
    total = {k: sum(r[k] for r in per.values()) for k in keys}
    p = len(xs) + 1
    coef = {}
    for f, r in per.items():
        train = {k: total[k] - r[k] for k in keys}
        coef[f] = solve_moments(train, p)[0]
    pred = None
    for f, beta in coef.items():
        e = linear_predictor(beta, xs)
        pred = F.when(F.col(fold) == f, e) if pred is None else pred.when(F.col(fold) == f, e)
    return rows.select(fold, (F.col(y) - pred).alias("err"))


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-fold CV squared error of least-squares rental models, summed over folds."""
    rows = labelled_folds(spark, folder).withColumn("rentals", F.col("rentals").cast("double")).cache()
    out = None
    for name, xs in CV_SETTINGS.items():
        e = cv_ols(rows, "rentals", xs).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("err") ** 2).alias("sse")) \
            .select(F.lit(name).alias("setting"), "n", "sse", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))
        out = e if out is None else out.unionByName(e)
    return out


def _poly_fold_errors(rows: DataFrame, max_degree: int, k: int = 10) -> DataFrame:
    """Held-out squared errors per fold and degree of polynomial least squares in temp.

    temp is standardized by the training rows of each fold. Every row is
    expanded to the k folds (in the map stage, before the partial aggregate)
    so that one aggregate gives the power moments of every fold's training set.
    """
    st = {r["fold_rr"]: r for r in rows.groupBy("fold_rr").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temp").alias("s"), F.sum(F.col("temp") ** 2).alias("ss")).collect()}
    N = sum(r["n"] for r in st.values())
    S = sum(r["s"] for r in st.values())
    SS = sum(r["ss"] for r in st.values())
    mu, sd = {}, {}
    for f, r in st.items():
        n, s, ss = N - r["n"], S - r["s"], SS - r["ss"]
        mu[f] = s / n
        sd[f] = math.sqrt(max((ss - s * s / n) / (n - 1), 1e-300))
    folds = sorted(st)
    mu_c = F.create_map(*[x for f in folds for x in (F.lit(f), F.lit(mu[f]))])
    sd_c = F.create_map(*[x for f in folds for x in (F.lit(f), F.lit(sd[f]))])
    ex = rows.select("fold_rr", "temp", "rentals", F.explode(F.array(*[F.lit(f) for f in folds])).alias("_fit"))
    ex = ex.filter(F.col("_fit") != F.col("fold_rr"))
    z = (F.col("temp") - mu_c[F.col("_fit")]) / sd_c[F.col("_fit")]
    aggs = [F.sum(z ** j).alias(f"z{j}") for j in range(2 * max_degree + 1)] + \
           [F.sum(F.col("rentals") * z ** j).alias(f"yz{j}") for j in range(max_degree + 1)]
    mom = {r["_fit"]: r for r in ex.groupBy("_fit").agg(*aggs).collect()}
    coef = {}
    for f in folds:
        m = mom[f]
        for d in range(1, max_degree + 1):
            A = np.array([[m[f"z{i + j}"] for j in range(d + 1)] for i in range(d + 1)])
            b = np.array([m[f"yz{i}"] for i in range(d + 1)])
            coef[(f, d)] = np.linalg.lstsq(A, b, rcond=None)[0]
    own_z = (F.col("temp") - mu_c[F.col("fold_rr")]) / sd_c[F.col("fold_rr")]
    errs = []
    for d in range(1, max_degree + 1):
        pred = None
        for f in folds:
            e = F.lit(0.0)
            for j, c in enumerate(coef[(f, d)]):
                e = e + F.lit(float(c)) * F.col("_z") ** j
            pred = F.when(F.col("fold_rr") == f, e) if pred is None else pred.when(F.col("fold_rr") == f, e)
        errs.append(F.struct(F.lit(d).alias("degree"), ((F.col("rentals") - pred) ** 2).alias("se")))
    scored = rows.withColumn("_z", own_z).select("fold_rr", F.explode(F.array(*errs)).alias("e"))
    return scored.groupBy("fold_rr", "e.degree").agg(F.count(F.lit(1)).alias("n"), F.sum("e.se").alias("sse"))


def _poly_rows(spark, folder):
    return labelled_folds(spark, folder).select("fold_rr", F.col("temp").cast("double"),
                                                F.col("rentals").cast("double")).cache()


def polynomial_degree_cv(spark: SparkSession, folder: str, max_degree: int = 10) -> DataFrame:
    """CV RMSE of polynomial fits in temperature, degrees 1..10, and the best degree."""
    e = _poly_fold_errors(_poly_rows(spark, folder), max_degree)
    per = e.groupBy("degree").agg(F.sqrt(F.sum("sse") / F.sum("n")).alias("cv_rmse"))
    w = Window.orderBy("cv_rmse", "degree")
    return per.withColumn("best", F.row_number().over(w) == 1).select(F.col("degree").cast("int"), "cv_rmse", "best")


def one_se_rule(spark: SparkSession, folder: str, max_degree: int = 10) -> DataFrame:
    """Lowest polynomial degree whose CV error is within one standard error of the best."""
    e = _poly_fold_errors(_poly_rows(spark, folder), max_degree)
    per = e.withColumn("mse", F.col("sse") / F.col("n")).groupBy("degree").agg(
        F.avg("mse").alias("mean"), (F.stddev_samp("mse") / F.sqrt(F.count(F.lit(1)))).alias("se"))
    best = per.orderBy("mean", "degree").first()
    cut = best["mean"] + best["se"]
    out = per.withColumn("within", F.col("mean") <= F.lit(cut))
    chosen = out.filter("within").agg(F.min("degree")).first()[0]
    return out.select(F.col("degree").cast("int"), "mean", "se", "within", (F.col("degree") == chosen).alias("chosen"))


# ---------------------------------------------------------------- trees

TREE_FEATURES = ["hour", "workingday", "season", "weather", "temp", "humidity", "windspeed"]


def tree_data(spark: SparkSession, folder: str) -> DataFrame:
    df = labelled(spark, folder).withColumn("hour", hour_of_day()).withColumn("holdout", is_holdout()) \
        .withColumn("label", F.col("rentals").cast("double"))
    for c in TREE_FEATURES:
        df = df.withColumn(c, F.col(c).cast("double"))
    return assemble(df, TREE_FEATURES).cache()


def _rental_tree(train, depth=8):
    return DecisionTreeRegressor(maxDepth=depth, minInstancesPerNode=20, maxBins=64, seed=42).fit(train)


def regression_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Squared-error tree of rentals (depth 8, 20 rows per leaf); holdout prediction and leaf."""
    data = tree_data(spark, folder)
    model = _rental_tree(data.filter(~F.col("holdout")))
    leaf = leaf_expr(read_tree(model), [F.col(c) for c in TREE_FEATURES])
    return model.transform(data.filter(F.col("holdout"))).select(ID, "prediction", leaf.cast("int").alias("leaf"))


def tree_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves of the rental tree as segments: size, fitted value and rank by value."""
    data = tree_data(spark, folder)
    train = data.filter(~F.col("holdout"))
    model = _rental_tree(train)
    leaf = leaf_expr(read_tree(model), [F.col(c) for c in TREE_FEATURES])
    seg = train.groupBy(leaf.cast("int").alias("leaf")).agg(F.count(F.lit(1)).alias("n_train"),
                                                           F.avg("label").alias("fitted"))
    w = Window.orderBy(F.col("fitted").desc(), "leaf")
    return seg.withColumn("segment_rank", F.row_number().over(w))


def prune_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Weakest-link pruning sequence of a depth-12 rental tree with holdout RMSE."""
    data = tree_data(spark, folder)
    train, hold = data.filter(~F.col("holdout")), data.filter(F.col("holdout"))
    model = _rental_tree(train, depth=12)
    rows = regression_prune_table(model, train, hold, TREE_FEATURES, "label")
    return spark.createDataFrame(rows, "n_leaves int, alpha double, train_sse double, holdout_rmse double")


def _holdout_predictions(data, estimator):
    model = estimator.fit(data.filter(~F.col("holdout")))
    return model.transform(data.filter(F.col("holdout"))).select(ID, "prediction")


def bagged_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of 50 deep trees on bootstrap resamples, every feature tried at every split.

    The mean evens out what each tree overfits, so leaves may be small.
    """
    est = RandomForestRegressor(numTrees=50, featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0,
                                maxDepth=12, minInstancesPerNode=2, maxBins=64, seed=42)
    return _holdout_predictions(tree_data(spark, folder), est)


def forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest of rentals, a third of the features tried per split."""
    est = RandomForestRegressor(numTrees=100, featureSubsetStrategy="onethird", maxDepth=12,
                                minInstancesPerNode=5, maxBins=64, seed=42)
    return _holdout_predictions(tree_data(spark, folder), est)


def _rental_booster(depth: int = 5, rate: float = 0.1, held: tuple[int, ...] = (1,)) -> Booster:
    return Booster(depth=depth, rate=rate, penalty=0.0, held=held)


def _boosted(data: DataFrame, part: str, models: list[Booster], rounds: int = 100, errors: list | None = None) -> DataFrame:
    """``part``, ``label`` and the ``margins`` that the models predict; parts held by all of them do not cut bins."""
    held = set.intersection(*(set(m.held) for m in models))
    rows = data.select(ID, F.col(part).cast("int").alias("part"), "label", F.array(*TREE_FEATURES).alias("x"))
    return boost(rows, "x", "label", models, rounds, "part", errors=errors, cut_by=~F.col("part").isin(*held))


def boosted_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees of rentals, squared error, 100 rounds at shrinkage 0.1."""
    return _boosted(tree_data(spark, folder), "holdout", [_rental_booster()]).filter("part = 1") \
        .select(ID, F.col("margins")[0].alias("prediction"))


def boosting_stage_curve(spark: SparkSession, folder: str, rounds: int = 200) -> DataFrame:
    """Train and validation RMSE after every boosting round, and the best round."""
    data, errors = tree_data(spark, folder), []
    _boosted(data, "holdout", [_rental_booster()], rounds, errors)
    sizes = data.agg(F.count_if(~F.col("holdout")), F.count_if("holdout")).first()
    curve = np.sqrt(np.array([e[0] for e in errors]).reshape(-1, 2) / np.maximum(sizes, 1))
    best = int(np.argmin(curve[:, 1])) if len(curve) else 0
    rows = [(i + 1, float(tr), float(va), i == best) for i, (tr, va) in enumerate(curve)]
    return spark.createDataFrame(rows, "round int, train_rmse double, val_rmse double, best boolean")


GRID = [(d, s) for d in (2, 4, 8) for s in (0.05, 0.2)]


def _fit_grid(data: DataFrame, part: str, rounds: int = 100) -> list[tuple[int, float, float | None, float | None]]:
    """Depth, shrinkage and RMSE on parts 0 (fitted) and 1 of every grid point; all points grow together."""
    scored = _boosted(data, part, [_rental_booster(d, s) for d, s in GRID], rounds)
    found = scored.agg(*[F.sqrt(F.avg(F.when(F.col("part") == p, (F.col("label") - F.col("margins")[m]) ** 2)))
                         for m in range(len(GRID)) for p in (0, 1)]).first()
    return [(d, s, found[2 * m], found[2 * m + 1]) for m, (d, s) in enumerate(GRID)]


def grid_search(spark: SparkSession, folder: str, rounds: int = 100) -> DataFrame:
    """Leaderboard of boosted rental models over depth x shrinkage."""
    res = _fit_grid(tree_data(spark, folder), "holdout", rounds)
    order = sorted(range(len(res)), key=lambda i: (res[i][3] is None, res[i][3] or 0.0, i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(d, s, tr, va, rank[i]) for i, (d, s, tr, va) in enumerate(res)]
    return spark.createDataFrame(rows, "depth int, shrinkage double, train_rmse double, val_rmse double, rank int")


def three_way(df: DataFrame, seed: int = 42) -> DataFrame:
    """'train' (floor 50%), 'validation' (floor 25%) and 'test' (the rest) in hashed order."""
    n = df.count()
    a, b = int(0.5 * n), int(0.25 * n)
    pos = with_position(df.withColumn("_h", hash_u32(seed, F.col(ID))), [F.col("_h"), F.col(ID)], position="_pos")
    return pos.withColumn("part", F.when(F.col("_pos") <= a, "train")
                          .when(F.col("_pos") <= a + b, "validation").otherwise("test")).drop("_pos", "_h")


def refit_and_test(spark: SparkSession, folder: str, rounds: int = 100) -> DataFrame:
    """Grid winner on validation, refit on train plus validation, scored once on test."""
    place = F.array_position(F.array(*map(F.lit, ("train", "validation", "test"))), F.col("part")) - 1
    data = three_way(tree_data(spark, folder).drop("holdout", "features")).withColumn("part", place).cache()
    res = _fit_grid(data.filter("part < 2"), "part", rounds)
    best = min((r for r in res if r[3] is not None), key=lambda r: r[3])
    row = _boosted(data, "part", [_rental_booster(*best[:2], held=(2,))], rounds).filter("part = 2") \
        .agg(F.sqrt(F.avg((F.col("label") - F.col("margins")[0]) ** 2)).alias("r"), F.count(F.lit(1)).alias("n")).first()
    return spark.createDataFrame([(best[0], best[1], row["r"], row["n"])],
                                 "depth int, shrinkage double, test_rmse double, n_test bigint")


CODINGS = {"integer": "ordered", "category": "grouped", "dummy": "single"}


def encoding_comparison(spark: SparkSession, folder: str, rounds: int = 100) -> DataFrame:
    """Integer, categorical and dummy coding of calendar fields in one boosted model, same folds.

    A split on an integer code cuts its range, one on a category takes any group of
    levels, and one on a dummy takes a single level, so all codings share one table.
    """
    calendar_fields = ["hour", "month", "weather", "season"]
    fields = calendar_fields + ["temp", "humidity", "windspeed", "workingday"]
    data = labelled_folds(spark, folder).withColumn("hour", hour_of_day()).withColumn("month", F.month("obs_hour")) \
        .select("fold_rr", F.col("rentals").cast("double").alias("label"), F.array(*[F.col(c).cast("double") for c in fields]).alias("x"))
    folds = sorted(r[0] for r in data.select("fold_rr").distinct().collect())
    models = [Booster(depth=4, held=(f,), splits=splits, n_levels=len(calendar_fields)) for splits in CODINGS.values() for f in folds]
    place = F.array_position(F.array(*[F.lit(f) for f in folds]), F.col("fold_rr")).cast("int") - 1
    scored = boost(data, "x", "label", models, rounds, "fold_rr").select("label", F.explode(F.array(*[
        F.struct(F.lit(coding).alias("coding"), F.col("margins")[place + n * len(folds)].alias("prediction"))
        for n, coding in enumerate(CODINGS)])).alias("c"))
    square = (F.col("label") - F.col("c.prediction")) ** 2
    return scored.groupBy("c.coding").agg(F.sum(square).alias("cv_sse"), F.sqrt(F.avg(square)).alias("cv_rmse"))


def residual_boosting(spark: SparkSession, folder: str, rounds: int = 50, rate: float = 0.1) -> DataFrame:
    """Boosted one-split stumps in temperature; the first stump is not shrunk.

    Running counts and rental totals over the ordered temperatures are computed
    once. What earlier stumps have explained up to a temperature follows from
    the counts there and at their thresholds, so each round is one aggregate.
    """
    vals = labelled(spark, folder).filter(F.col("temp").isNotNull()).groupBy(F.col("temp").cast("double").alias("t")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rentals").cast("double")).alias("s"),
             F.sum(F.col("rentals").cast("double") ** 2).alias("ss"))
    n_all, s_all, sse = (float(v or 0) for v in vals.agg(F.sum("n"), F.sum("s"), F.sum("ss")).first())
    placed = with_position(vals, [F.col("t")], running={"cn": F.col("n"), "cs": F.col("s")})
    following = placed.select((F.col("position") - 1).alias("position"), F.col("t").alias("next_t"))
    cuts = placed.join(following, "position").select(((F.col("t") + F.col("next_t")) / 2).alias("threshold"), "cn", "cs").cache()
    # By rows left of a threshold: what its stumps add to each row on the left and on the right.
    stumps: dict[float, tuple[float, float]] = {}
    explained_all, scale, rows = 0.0, max(sse, 1.0), []
    for r in range(1, rounds + 1):
        left = F.expr("cs" + "".join(f" - {low!r}D * least(cn, {at!r}D) - {high!r}D * greatest(cn - {at!r}D, 0D)"
                                     for at, (low, high) in stumps.items()))
        rest = s_all - explained_all
        gain = left ** 2 / F.col("cn") + (rest - left) ** 2 / (n_all - F.col("cn"))
        # Gains that differ only by rounding tie, and the lowest threshold wins.
        best = cuts.agg(F.max(F.struct(F.round(gain / scale, 12), -F.col("threshold"), "threshold", "cn",
                                       left.alias("left"))).alias("b")).first()["b"]
        if best is None:
            break  # a single temperature cannot be split
        on_left, on_right = best["cn"], n_all - best["cn"]
        low, high = best["left"] / on_left, (rest - best["left"]) / on_right
        step = 1.0 if r == 1 else rate
        before = stumps.get(on_left, (0.0, 0.0))
        stumps[on_left] = before[0] + step * low, before[1] + step * high
        explained_all += step * (low * on_left + high * on_right)
        sse -= step * (2 - step) * (on_left * low ** 2 + on_right * high ** 2)
        rows.append((r, best["threshold"], low, high, math.sqrt(max(sse, 0.0) / n_all)))
    cuts.unpersist()
    return spark.createDataFrame(rows, "round int, threshold double, left_value double, right_value double, train_rmse double")


# ---------------------------------------------------------------- forecast

FORECAST_FEATURES = ["station_level", "hour", "dow", "month", "year", "season", "holiday", "workingday",
                     "weather", "temp", "atemp", "humidity", "windspeed"]


def forecast_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled and unlabelled hours bound into one table with calendar features."""
    d = distinct_hours(spark, folder)
    lab = d.filter(F.col("rentals").isNotNull())
    unl = d.filter(F.col("rentals").isNull()).drop("rentals", "casual")
    both = bind_rows_op([lab, unl], ["train", "score"]).drop("part")
    c = calendar()
    for k in ("hour", "dow", "month", "year"):
        both = both.withColumn(k, c[k])
    return both


def forecast(both: DataFrame, fitted: Column, rounds: int = 80) -> DataFrame:
    """``rentals_hat`` of the rows that are not ``fitted``, from a log-scale boosted model of those that are."""
    train = both.filter(fitted)
    station = train.groupBy("station_id").agg(F.avg(F.log1p("rentals")).alias("station_level"))
    glob = train.agg(F.avg(F.log1p("rentals"))).first()[0]
    frame = both.withColumn("part", (~fitted).cast("int")).join(station, "station_id", "left").fillna({"station_level": glob}) \
        .select(ID, "part", F.log1p("rentals").alias("label"), F.array(*[F.col(c).cast("double") for c in FORECAST_FEATURES]).alias("x"))
    return boost(frame, "x", "label", [_rental_booster(depth=6)], rounds, "part", cut_by=F.col("part") == 0).filter("part = 1") \
        .select(ID, F.greatest(F.expm1(F.col("margins")[0]), F.lit(0.0)).alias("rentals_hat"))


def bike_demand_forecast(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Non-negative rental predictions for the unlabelled hours from a log-scale boosted model.

    The predictions are also written as Parquet keyed by obs_id to ``out_path``
    (a new folder of this run under the shared checkpoint folder when not given).
    """
    both = forecast_frame(spark, folder).cache()
    scored = forecast(both, F.col("rentals").isNotNull())
    from augur.sources.sinks import write_predictions
    write_predictions(scored, out_path or scratch_path(spark, "bike-forecast"), ID)
    return scored


# ---------------------------------------------------------------- row shaping and simple scoring

def math_features(spark: SparkSession, folder: str) -> DataFrame:
    """Powers, roots, logs, half-even rounding and the logistic curve of the weather columns.

    ``temp_round10`` rounds temperature to tens with ties to even; the
    logistic input is temperature standardized by its mean and sample sd over
    all hours (two numbers from one aggregate).
    """
    d = distinct_hours(spark, folder)
    stats = d.agg(F.avg("temp").alias("m"), F.stddev_samp("temp").alias("s")).first()
    z = (F.col("temp") - F.lit(stats["m"])) / F.lit(stats["s"])
    return d.select(
        ID,
        F.pow("temp", 2).alias("temp_sq"),
        F.pow("temp", 3).alias("temp_cube"),
        F.sqrt("humidity").alias("humidity_sqrt"),
        F.log1p("windspeed").alias("windspeed_log1p"),
        F.log1p(F.col("rentals").cast("double")).alias("rentals_log1p"),
        round_half_even(F.col("temp"), -1).alias("temp_round10"),
        logistic(z).alias("temp_logistic"))


MATH_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT obs_id, temp, humidity, windspeed, rentals FROM bike_hours),
s AS (SELECT avg(temp) AS m, stddev_samp(temp) AS sd FROM d)
SELECT obs_id, pow(temp, 2) AS temp_sq, pow(temp, 3) AS temp_cube, sqrt(humidity) AS humidity_sqrt,
       ln(1 + windspeed) AS windspeed_log1p, ln(1 + rentals::DOUBLE) AS rentals_log1p,
       round_even(temp, -1) AS temp_round10, 1 / (1 + exp(-(temp - m) / sd)) AS temp_logistic
FROM d, s
"""


def temperature_line(labelled_rows: DataFrame) -> tuple[float | None, float | None]:
    """Intercept and slope of rentals on temperature by least squares."""
    row = labelled_rows.agg(F.regr_intercept(F.col("rentals").cast("double"), F.col("temp")).alias("a"),
                            F.regr_slope(F.col("rentals").cast("double"), F.col("temp")).alias("b")).first()
    return row["a"], row["b"]


def threshold_and_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Score every hour with a temperature line; floor it at zero and label busy hours.

    ``busy`` is 1 when the raw prediction is strictly above the mean rentals of
    labelled hours. Hours without a temperature keep null in all three outputs.
    """
    d = distinct_hours(spark, folder)
    lab = d.filter(F.col("rentals").isNotNull())
    a, b = temperature_line(lab)
    cutoff = lab.agg(F.avg("rentals")).first()[0]
    pred = F.lit(a) + F.lit(b) * F.col("temp") if a is not None and b is not None else F.lit(None).cast("double")
    return d.select(ID, pred.alias("prediction")).select(
        ID, "prediction", floor_at(F.col("prediction"), 0.0).alias("prediction_floored"),
        (label_above(F.col("prediction"), cutoff) if cutoff is not None else F.lit(None).cast("int")).alias("busy"))


THRESHOLD_AND_CLIP_SQL = """
WITH d AS (SELECT DISTINCT obs_id, temp, rentals FROM bike_hours),
f AS (SELECT regr_intercept(rentals, temp) AS a, regr_slope(rentals, temp) AS b, avg(rentals) AS cut
      FROM d WHERE rentals IS NOT NULL),
p AS (SELECT obs_id, a + b * temp AS prediction, cut FROM d, f)
SELECT obs_id, prediction, CASE WHEN prediction < 0 THEN 0.0 ELSE prediction END AS prediction_floored,
       CASE WHEN prediction > cut THEN 1 WHEN prediction IS NOT NULL THEN 0 END::INTEGER AS busy FROM p
"""

GRID_PROBS = [i / 10 for i in range(11)]


def expand_grid(spark: SparkSession, folder: str) -> DataFrame:
    """A least-squares rental model on temperature and humidity, scored on the
    cross of the two features' decile axes (11 x 11 points).

    The axes are exact interpolated deciles of labelled hours; the grid is the
    product of two parameter-sized lists, built by exploding literal arrays.
    """
    lab = labelled(spark, folder)
    fit_rows = lab.filter(F.col("temp").isNotNull() & F.col("humidity").isNotNull())
    m = moments(fit_rows, "rentals", ["temp", "humidity"]).first().asDict()
    beta = solve_moments(m, 3)[0] if m["n"] else [None] * 3
    long = lab.select(ID, F.col("temp").cast("double"), F.col("humidity").cast("double")) \
        .unpivot([ID], ["temp", "humidity"], "feature", "v")
    q = exact_quantiles(long, ["feature"], "v", GRID_PROBS, tiebreak=[ID]).collect()
    axis = {f: sorted((r["p"], r["quantile"]) for r in q if r["feature"] == f) for f in ("temp", "humidity")}

    def points(f):
        return F.array(*[F.struct(F.lit(p).alias("p"), F.lit(v).alias("v")) for p, v in axis[f]])

    grid = spark.range(1).select(F.explode(points("temp")).alias("t")) \
        .select("t", F.explode(points("humidity")).alias("h")) \
        .select(F.col("t.p").alias("temp_p"), F.col("h.p").alias("humidity_p"),
                F.col("t.v").alias("temp"), F.col("h.v").alias("humidity"))
    if beta[0] is None:
        return grid.withColumn("predicted", F.lit(None).cast("double"))
    return grid.withColumn("predicted", linear_predictor(beta, ["temp", "humidity"]))


EXPAND_GRID_SQL = """
WITH d AS (SELECT DISTINCT obs_id, temp::DOUBLE AS t, humidity::DOUBLE AS h, rentals::DOUBLE AS y
           FROM bike_hours WHERE rentals IS NOT NULL),
f AS (SELECT covar_pop(t, t) AS c11, covar_pop(h, h) AS c22, covar_pop(t, h) AS c12,
             covar_pop(t, y) AS c1y, covar_pop(h, y) AS c2y, avg(t) AS mt, avg(h) AS mh, avg(y) AS my
      FROM d WHERE t IS NOT NULL AND h IS NOT NULL),
b AS (SELECT (c22 * c1y - c12 * c2y) / (c11 * c22 - c12 * c12) AS b1,
             (c11 * c2y - c12 * c1y) / (c11 * c22 - c12 * c12) AS b2, mt, mh, my FROM f),
q AS (SELECT quantile_cont(t, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS qt,
             quantile_cont(h, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS qh FROM d),
ta AS (SELECT (i - 1) / 10 AS p, qt[i] AS v FROM q, range(1, 12) r(i)),
ha AS (SELECT (i - 1) / 10 AS p, qh[i] AS v FROM q, range(1, 12) r(i))
SELECT ta.p AS temp_p, ha.p AS humidity_p, ta.v AS temp, ha.v AS humidity,
       my + b1 * (ta.v - mt) + b2 * (ha.v - mh) AS predicted
FROM ta, ha, b
"""


def bind_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled hours and hours to score stacked into one table, tagged by part.

    The hours to score arrive without their (empty) label columns, as a
    separate scoring file would; the stacked table gives them null labels and
    ``part`` splits it back into ``train`` and ``score`` exactly.
    """
    d = distinct_hours(spark, folder)
    train = d.filter(F.col("rentals").isNotNull())
    score = d.filter(F.col("rentals").isNull()).drop("rentals", "casual")
    return bind_rows_op([train, score], ["train", "score"]) \
        .select(ID, "station_id", "obs_hour", "casual", "rentals", "part")


BIND_ROWS_SQL = """
WITH d AS (SELECT DISTINCT obs_id, station_id, obs_hour, casual, rentals FROM bike_hours)
SELECT obs_id, station_id, obs_hour, CASE WHEN rentals IS NOT NULL THEN casual END AS casual, rentals,
       CASE WHEN rentals IS NULL THEN 'score' ELSE 'train' END AS part FROM d
"""


def bind_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Attach temperature-line predictions to labelled hours by id.

    Predictions exist for every hour with a temperature; the labelled hours
    are the rows. ``side`` reports ids on one side only: labelled hours
    without a prediction (``rows_only``) and predicted hours that are not
    labelled (``attached_only``).
    """
    d = distinct_hours(spark, folder)
    rows = d.filter(F.col("rentals").isNotNull()).select(ID, "station_id", "obs_hour", "rentals")
    a, b = temperature_line(d.filter(F.col("rentals").isNotNull()))
    pred = d.filter(F.col("temp").isNotNull()).select(
        ID, (F.lit(a) + F.lit(b) * F.col("temp")).cast("double").alias("prediction"))
    return bind_columns_op(rows, pred, ID)


BIND_COLUMNS_SQL = """
WITH d AS (SELECT DISTINCT obs_id, station_id, obs_hour, temp, rentals FROM bike_hours),
r AS (SELECT obs_id, station_id, obs_hour, rentals FROM d WHERE rentals IS NOT NULL),
f AS (SELECT regr_intercept(rentals, temp) AS a, regr_slope(rentals, temp) AS b FROM d WHERE rentals IS NOT NULL),
p AS (SELECT obs_id, a + b * temp AS prediction FROM d, f WHERE temp IS NOT NULL)
SELECT coalesce(r.obs_id, p.obs_id) AS obs_id, r.station_id, r.obs_hour, r.rentals, p.prediction,
       CASE WHEN r.obs_id IS NOT NULL AND p.obs_id IS NOT NULL THEN 'both'
            WHEN r.obs_id IS NOT NULL THEN 'rows_only' ELSE 'attached_only' END AS side
FROM r FULL OUTER JOIN p ON r.obs_id = p.obs_id
"""
