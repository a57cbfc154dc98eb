"""Player game panel: column selection by pattern, global ordinals and slices,
chronological splits, walk-forward windows, least squares, lasso and the
walk-forward backtest of a points model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from augur.functions.hashing import hash_u32
from augur.models.common import assemble
from augur.models.lasso import walk_forward_lasso
from augur.models.linear import moments, ols
from augur.operators import metrics
from augur.operators.ordering import row_ordinal as _row_ordinal, slice_rows as _slice, with_position
from augur.tables import load

ID = "appearance_id"
Y = "points_y_var"
XS = ["points_stat_avg5", "minutes_stat_avg5", "opp_points_stat_prev"]


def games(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "player_games")


def model_rows(df: DataFrame) -> DataFrame:
    """Played games with the label and all three trailing features present."""
    cond = F.col("game_played")
    for c in [Y, *XS]:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def select_by_pattern(spark: SparkSession, folder: str, target: str = "points") -> DataFrame:
    """Id, date, every ``_stat_`` column in table order and ``y`` = ``<target>_y_var``."""
    df = games(spark, folder)
    stats = [c for c in df.columns if "_stat_" in c]
    return df.select(ID, "game_date", *stats, F.col(f"{target}_y_var").alias("y"))


SELECT_BY_PATTERN_SQL = """
SELECT appearance_id, game_date, points_stat_avg5, minutes_stat_avg5, opp_points_stat_prev, points_y_var AS y
FROM player_games
"""


def row_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Every appearance numbered from 1 in (game_date, appearance_id) order."""
    df = games(spark, folder).select(ID, "game_date")
    return _row_ordinal(df, [F.col("game_date"), F.col(ID)])


ROW_ORDINAL_SQL = """
SELECT appearance_id, game_date, row_number() OVER (ORDER BY game_date, appearance_id) AS ordinal FROM player_games
"""


def slice_rows(spark: SparkSession, folder: str, first: int = 101, last: int = 200) -> DataFrame:
    """Appearances at positions 101 to 200 in date order."""
    df = games(spark, folder).select(ID, "game_date", "player_id", Y)
    return _slice(df, [F.col("game_date"), F.col(ID)], first, last).select(ID, "position", "player_id", Y)


SLICE_ROWS_SQL = """
SELECT appearance_id, position, player_id, points_y_var FROM (
  SELECT *, row_number() OVER (ORDER BY game_date, appearance_id) AS position FROM player_games)
WHERE position BETWEEN 101 AND 200
"""


def split_chronological(spark: SparkSession, folder: str, share: float = 0.8) -> DataFrame:
    """The latest fifth of appearances by date is 'test', the rest 'train'."""
    df = games(spark, folder).select(ID, "game_date")
    n = df.count()
    cut = int(share * n)
    pos = with_position(df, [F.col("game_date"), F.col(ID)])
    return pos.select(ID, F.when(F.col("position") <= cut, "train").otherwise("test").alias("side"))


SPLIT_CHRONOLOGICAL_SQL = """
SELECT appearance_id, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS side FROM (
  SELECT appearance_id, row_number() OVER (ORDER BY game_date, appearance_id) AS pos, count(*) OVER () AS n FROM player_games)
"""


def numbered_periods(df: DataFrame, period_col: str) -> DataFrame:
    """Distinct periods numbered 1..G. One row per period, so the window is bounded by G."""
    return df.select(period_col).distinct() \
        .withColumn("g", F.row_number().over(Window.orderBy(period_col)))


def walk_forward_windows(spark: SparkSession, folder: str, period: int = 30) -> DataFrame:
    """Train and test periods of a walk-forward backtest, sliding and anchored."""
    p = numbered_periods(games(spark, folder), "game_date")
    w = Window.orderBy("g")
    t = p.withColumn("_first_slide", F.lag("game_date", period).over(w)) \
        .withColumn("_last", F.lag("game_date", 1).over(w)) \
        .withColumn("_first_all", F.first("game_date").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .filter(F.col("g") > period)
    sliding = t.select(F.lit("sliding").alias("mode"), F.col("game_date").alias("test_date"),
                       F.col("_first_slide").alias("train_first"), F.col("_last").alias("train_last"),
                       F.lit(period).alias("n_train_periods"))
    anchored = t.select(F.lit("anchored").alias("mode"), F.col("game_date").alias("test_date"),
                        F.col("_first_all").alias("train_first"), F.col("_last").alias("train_last"),
                        (F.col("g") - 1).cast("int").alias("n_train_periods"))
    return sliding.unionByName(anchored)


WALK_FORWARD_WINDOWS_SQL = """
WITH p AS (SELECT game_date, row_number() OVER (ORDER BY game_date) AS g FROM (SELECT DISTINCT game_date FROM player_games)),
t AS (SELECT game_date, g, lag(game_date, 30) OVER (ORDER BY g) AS f30, lag(game_date, 1) OVER (ORDER BY g) AS l1,
             first(game_date) OVER (ORDER BY g) AS f0 FROM p)
SELECT 'sliding' AS mode, game_date AS test_date, f30 AS train_first, l1 AS train_last, 30 AS n_train_periods FROM t WHERE g > 30
UNION ALL
SELECT 'anchored', game_date, f0, l1, (g - 1)::INTEGER FROM t WHERE g > 30
"""


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """OLS of points on the trailing averages: estimates, standard errors, t values, R squared."""
    fit = ols(model_rows(games(spark, folder)), Y, XS)
    rows = [(t, float(b), float(s), float(b / s) if s > 0 else None, float(fit["r2"]), int(fit["n"]))
            for t, b, s in zip(fit["terms"], fit["beta"], fit["se"])]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, "
                                       "r_squared double, n bigint")


def lasso_regression(spark: SparkSession, folder: str) -> DataFrame:
    """L1 linear model of points, penalty by 10-fold CV; coefficients on the original scale."""
    rows = model_rows(games(spark, folder)).withColumn("fold", F.pmod(hash_u32(42, F.col(ID)), F.lit(10)).cast("int"))
    data = assemble(rows, XS).withColumn("label", F.col(Y)).cache()
    lr = LinearRegression(elasticNetParam=1.0, standardization=True, maxIter=100)
    grid = ParamGridBuilder().addGrid(lr.regParam, [1.0, 0.3, 0.1, 0.03, 0.01, 0.001]).build()
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"),
                        foldCol="fold", numFolds=10, parallelism=8).fit(data)
    model = cv.bestModel
    out = [(c, float(b), bool(b != 0)) for c, b in zip(XS, model.coefficients.toArray())]
    return spark.createDataFrame(out, "term string, coefficient double, kept boolean")


def regression_error(spark: SparkSession, folder: str) -> DataFrame:
    """SSE, MSE, RMSE and R squared of two stand-in predictions of points."""
    df = games(spark, folder).filter(F.col("game_played") & F.col(Y).isNotNull() & F.col("points_stat_avg5").isNotNull())
    long = df.select(F.col(Y).alias("actual"), F.explode(F.array(
        F.struct(F.lit("avg5").alias("method"), F.col("points_stat_avg5").alias("prediction")),
        F.struct(F.lit("zero").alias("method"), F.lit(0.0).alias("prediction")))).alias("s")) \
        .select("actual", "s.method", "s.prediction")
    return metrics.regression_error(long, ["method"])


REGRESSION_ERROR_SQL = """
WITH d AS (SELECT points_y_var AS y, points_stat_avg5 AS p FROM player_games
           WHERE game_played AND points_y_var IS NOT NULL AND points_stat_avg5 IS NOT NULL),
l AS (SELECT 'avg5' AS method, y, p FROM d UNION ALL SELECT 'zero', y, 0.0 FROM d)
SELECT method, count(*) AS n, sum((y - p) * (y - p)) AS sse, avg((y - p) * (y - p)) AS mse,
       sqrt(avg((y - p) * (y - p))) AS rmse, 1 - sum((y - p) * (y - p)) / (sum(y * y) - sum(y) * sum(y) / count(*)) AS r2
FROM l GROUP BY method
"""


def _solve_windows(batches, p, names):
    for pdf in batches:
        out = {"g": pdf["g"].to_numpy(), "ok": []}
        betas = []
        for _, r in pdf.iterrows():
            xtx = np.zeros((p, p))
            xty = np.zeros(p)
            for i in range(p):
                xty[i] = r[f"xy_{i}"]
                for j in range(i, p):
                    xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
            betas.append(np.linalg.lstsq(xtx, xty, rcond=None)[0])
        b = np.array(betas) if betas else np.zeros((0, p))
        yield pd.DataFrame({"g": out["g"], **{names[i]: b[:, i] for i in range(p)}})


def walk_forward_ols(rows: DataFrame, period_col: str, y: str, xs: list[str], window: int,
                     anchored: bool = False) -> DataFrame:
    """Per tested period: rows predicted and RMSE of OLS fitted on the previous periods.

    Moments are summed per period (one aggregate), then over the previous
    ``window`` periods by a window over the period table (one row per period),
    and each period's small system is solved in a vectorized batch.
    """
    per = moments(rows, y, xs, [period_col])
    numbered = per.withColumn("g", F.row_number().over(Window.orderBy(period_col)))
    mcols = [c for c in per.columns if c.startswith("xx_") or c.startswith("xy_")]
    frame = Window.orderBy("g").rowsBetween(Window.unboundedPreceding if anchored else -window, -1)
    summed = numbered.select(period_col, "g", *[F.sum(c).over(frame).alias(c) for c in mcols]) \
        .filter(F.col("g") > window)
    p = len(xs) + 1
    names = [f"b{i}" for i in range(p)]
    schema = T.StructType([T.StructField("g", T.IntegerType())] +
                          [T.StructField(n, T.DoubleType()) for n in names])
    coef = summed.select("g", *mcols).mapInPandas(lambda it: _solve_windows(it, p, names), schema)
    coef = coef.join(numbered.select("g", period_col), "g")
    pred = F.col("b0")
    for i, x in enumerate(xs):
        pred = pred + F.col(f"b{i + 1}") * F.col(x)
    scored = rows.join(coef, period_col)
    per_period = scored.groupBy(period_col).agg(F.count(F.lit(1)).alias("n"),
                                                F.sqrt(F.avg((F.col(y) - pred) ** 2)).alias("rmse"))
    total = per_period.agg(F.sum("n").alias("n"), F.avg("rmse").alias("rmse")) \
        .select(F.lit(None).cast(rows.schema[period_col].dataType).alias(period_col), "n", "rmse")
    return per_period.unionByName(total)


def player_points_backtest(spark: SparkSession, folder: str, window: int = 30) -> DataFrame:
    """Walk-forward OLS of points: train on the last 30 game dates, test on the next."""
    return walk_forward_ols(model_rows(games(spark, folder)), "game_date", Y, XS, window)




# ---------------------------------------------------------------- form before each game

FORM = {"points": Y, "rebounds": "rebounds_y_var", "minutes": "minutes"}


def player_form_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's latest and last-five results before every appearance, from played games only."""
    return with_form(games(spark, folder)).select(ID, "n_prior", *[f"{c}_prev" for c in FORM], *[f"{c}_avg5" for c in FORM])


def with_form(df: DataFrame) -> DataFrame:
    """``df`` with the form features. A player's form after each played game is carried to the appearances that follow."""
    order = [F.col("game_date"), F.col(ID)]
    last_five = Window.partitionBy("player_id", "game_played").orderBy(*order).rowsBetween(-4, 0)
    before = Window.partitionBy("player_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = F.struct(*[F.col(c).alias(f"{name}_prev") for name, c in FORM.items()],
                     *[F.avg(c).over(last_five).alias(f"{name}_avg5") for name, c in FORM.items()])
    return df.repartition("player_id").withColumn("after", F.when(F.col("game_played"), after)) \
        .withColumn("n_prior", F.count("after").over(before)) \
        .withColumn("form", F.last("after", ignorenulls=True).over(before)).select(*df.columns, "n_prior", "form.*")


PLAYER_FORM_FEATURES_SQL = """
WITH prior AS (
  SELECT g.appearance_id, p.appearance_id AS prior_id, p.points_y_var AS points, p.rebounds_y_var AS rebounds, p.minutes,
         row_number() OVER (PARTITION BY g.appearance_id ORDER BY p.game_date DESC, p.appearance_id DESC) AS back
  FROM player_games g LEFT JOIN player_games p ON p.player_id = g.player_id AND p.game_played
   AND (p.game_date < g.game_date OR (p.game_date = g.game_date AND p.appearance_id < g.appearance_id)))
SELECT appearance_id, count(prior_id) AS n_prior, max(points) FILTER (back = 1) AS points_prev,
       max(rebounds) FILTER (back = 1) AS rebounds_prev, max(minutes) FILTER (back = 1) AS minutes_prev,
       avg(points) FILTER (back <= 5) AS points_avg5, avg(rebounds) FILTER (back <= 5) AS rebounds_avg5,
       avg(minutes) FILTER (back <= 5) AS minutes_avg5
FROM prior GROUP BY appearance_id
"""

FORM_XS = ["opp_points_stat_prev", *[f"{c}_prev" for c in FORM], *[f"{c}_avg5" for c in FORM]]


def player_points_lasso_backtest(spark: SparkSession, folder: str, window: int = 570,
                                 penalties: tuple[float, ...] = (1.0, 0.1, 0.01, 0.001)) -> DataFrame:
    """Daily errors of a lasso points model trained on the last 570 game dates, per penalty, and the best penalty."""
    rows = with_form(games(spark, folder)).filter("game_played").select("game_date", Y, *FORM_XS)
    for c in (Y, *FORM_XS):
        rows = rows.filter(F.col(c).isNotNull() & ~F.isnan(c))
    found = walk_forward_lasso(rows, "game_date", Y, FORM_XS, window, penalties)
    means = {p: float(np.mean([r[3] for r in found if r[0] == p])) for p in {r[0] for r in found}}
    best = min(means, key=lambda p: (means[p], -p), default=None)
    totals = [(p, None, sum(r[2] for r in found if r[0] == p), mean) for p, mean in means.items()]
    return spark.createDataFrame([(*r, r[0] == best) for r in (*found, *totals)],
                                 "lambda double, game_date date, n bigint, rmse double, best boolean")
