"""Catalog prospects: feature derivation, resampling, kNN spend models,
logistic fits and loss surfaces, purchase classifiers, targeting and profit.

``sample_split`` gives the mailing list's own train ('t'), validation ('v')
and test ('s') parts; ``purchase`` and ``spending`` are the two labels.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, RandomForestRegressor
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.functions.hashing import hash_u32, hash_u60
from augur.models.boosting import Booster, boost
from augur.models.common import assemble, p_one
from augur.operators import metrics
from augur.operators.neighbors import knn_cv_errors, knn_join, running_neighbour_mean
from augur.operators.ordering import with_position
from augur.session import reliable_checkpoint, scratch_path
from augur.sources.sinks import write_side_table
from augur.tables import load

ID = "prospect_id"
SOURCES = ["source_a", "source_c", "source_b", "source_d", "source_e", "source_m", "source_o", "source_h",
           "source_r", "source_s", "source_t", "source_u", "source_p", "source_x", "source_w"]
FEATURES = ["us", *SOURCES, "freq", "last_update_days_ago", "first_update_days_ago", "web_order",
            "male", "gender_missing", "address_is_res"]
BENEFIT, COST = 39.2, 0.8


def prospects(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "prospects")


def with_features(df: DataFrame) -> DataFrame:
    """Numeric purchase features; a null gender is its own level."""
    out = df.withColumn("male", F.coalesce(F.col("gender_is_male").cast("double"), F.lit(0.0))) \
        .withColumn("gender_missing", F.col("gender_is_male").isNull().cast("double"))
    for c in FEATURES:
        out = out.withColumn(c, F.col(c).cast("double"))
    return assemble(out.withColumn("label", F.col("purchase").cast("double")), FEATURES)


# ---------------------------------------------------------------- table operators

def derive_and_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Source count, web and gender flags as numbers, tenure and log spend, in one projection."""
    df = prospects(spark, folder)
    n_sources = sum((F.col(c).cast("int") for c in SOURCES), F.lit(0))
    tenure = F.col("first_update_days_ago") - F.col("last_update_days_ago")
    return df.select(ID, n_sources.cast("int").alias("n_sources"), F.col("web_order").cast("int").alias("web"),
                     F.col("gender_is_male").cast("int").alias("male"),
                     F.when(tenure >= 0, tenure).cast("int").alias("tenure_days"),
                     F.log1p("spending").alias("log_spend"))


DERIVE_AND_CAST_SQL = "SELECT prospect_id, (" + " + ".join(f"{c}::INTEGER" for c in SOURCES) + """)::INTEGER AS n_sources,
  web_order::INTEGER AS web, gender_is_male::INTEGER AS male,
  CASE WHEN first_update_days_ago - last_update_days_ago >= 0 THEN first_update_days_ago - last_update_days_ago END::INTEGER AS tenure_days,
  ln(1 + spending) AS log_spend FROM prospects"""


def melt_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen source flags as long rows (prospect, source letter, flag)."""
    df = prospects(spark, folder).select(ID, *[F.col(c).alias(c[len("source_"):]) for c in SOURCES])
    return df.unpivot([ID], [c[len("source_"):] for c in SOURCES], "source", "flag")


MELT_SOURCES_SQL = " UNION ALL ".join(f"SELECT prospect_id, '{c[7:]}' AS source, {c} AS flag FROM prospects" for c in SOURCES)


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative spending in decreasing purchase frequency, with its share of the total."""
    df = prospects(spark, folder).select(ID, "freq", F.coalesce("spending", F.lit(0.0)).alias("_s"))
    total = df.agg(F.sum("_s")).first()[0] or 0.0
    pos = with_position(df, [F.col("freq").desc(), F.col(ID)], running={"cum_spend": F.col("_s")})
    return pos.select(ID, "position", "cum_spend",
                      (F.col("cum_spend") / F.lit(total) if total != 0 else F.lit(None).cast("double")).alias("cum_share"))


RUNNING_TOTAL_SQL = """
SELECT prospect_id, row_number() OVER w AS position, sum(coalesce(spending, 0)) OVER w AS cum_spend,
       sum(coalesce(spending, 0)) OVER w / nullif(sum(coalesce(spending, 0)) OVER (), 0) AS cum_share
FROM prospects WINDOW w AS (ORDER BY freq DESC, prospect_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def split_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """Floored 50% train and 25% validation in hashed order, the rest test."""
    df = prospects(spark, folder).select(ID)
    n = df.count()
    a, b = int(0.5 * n), int(0.25 * n)
    pos = with_position(df.withColumn("_h", hash_u32(42, F.col(ID))), [F.col("_h"), F.col(ID)])
    return pos.select(ID, F.when(F.col("position") <= a, "train").when(F.col("position") <= a + b, "validation")
                      .otherwise("test").alias("part"))


SPLIT_THREE_WAY_SQL = """
WITH o AS (SELECT prospect_id, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || prospect_id), 1, 8))::UBIGINT, prospect_id) AS pos,
                  count(*) OVER () AS n FROM prospects)
SELECT prospect_id, CASE WHEN pos <= floor(0.5 * n) THEN 'train' WHEN pos <= floor(0.5 * n) + floor(0.25 * n) THEN 'validation'
                         ELSE 'test' END AS part FROM o
"""


def bootstrap_weights(rows: DataFrame, id_col: str, n_resamples: int) -> DataFrame:
    """``(b, id, weight)``: B resamples of n hashed draws as multiplicity weights.

    Rows ordered by id get ordinals 0..n-1; draw j of resample b picks ordinal
    ``hash15('<b>:<j>') mod n``. Draws are generated by ``range`` and counted
    per (b, ordinal) with a partial aggregate, then joined back to ids.
    """
    spark = rows.sparkSession
    n = rows.count()
    ordn = with_position(rows.select(id_col), [F.col(id_col)], position="_ord") \
        .select(id_col, (F.col("_ord") - 1).alias("_ord"))
    draws = spark.range(0, n).select(F.explode(F.sequence(F.lit(1), F.lit(n_resamples))).alias("b"), F.col("id").alias("j")) \
        .select("b", F.pmod(hash_u60(F.col("b"), F.col("j")), F.lit(n)).alias("_ord"))
    counts = draws.groupBy("b", "_ord").agg(F.count(F.lit(1)).cast("int").alias("weight"))
    return counts.join(ordn, "_ord").select(F.col("b").cast("int"), id_col, "weight")


def bootstrap(spark: SparkSession, folder: str, n_resamples: int = 10) -> DataFrame:
    """Ten bootstrap resamples of the prospects as multiplicity weights."""
    return bootstrap_weights(prospects(spark, folder), ID, n_resamples)


BOOTSTRAP_SQL = """
WITH o AS (SELECT prospect_id, row_number() OVER (ORDER BY prospect_id) - 1 AS ord, count(*) OVER () AS n FROM prospects),
nn AS (SELECT max(n) AS n FROM o),
d AS (SELECT b, (('0x' || substr(md5(b || ':' || j), 1, 15))::UBIGINT % nn.n) AS ord
      FROM nn, range(1, 11) t1(b), range(0, (SELECT n FROM nn)) t2(j))
SELECT b::INTEGER AS b, prospect_id, count(*)::INTEGER AS weight FROM d JOIN o USING (ord) GROUP BY b, prospect_id
"""


def campaign_profit(spark: SparkSession, folder: str, names: int = 180_000, rate: float = 0.107,
                    cost: float = 2.0) -> DataFrame:
    """Projected gross profit of mailing random names: (mean spend x rate - cost) x names."""
    df = prospects(spark, folder).filter((F.col("sample_split") == "s") & F.col("spending").isNotNull())
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg("spending").alias("mean_spend")) \
        .withColumn("profit", (F.col("mean_spend") * rate - cost) * names)


CAMPAIGN_PROFIT_SQL = """
SELECT count(*) AS n, avg(spending) AS mean_spend, (avg(spending) * 0.107 - 2) * 180000 AS profit
FROM prospects WHERE sample_split = 's' AND spending IS NOT NULL
"""


def break_even_targeting(spark: SparkSession, folder: str) -> DataFrame:
    """Mail each prospect whose expected profit p x 39.2 - (1 - p) x 0.8 is positive."""
    df = prospects(spark, folder)
    p = F.least(F.lit(1.0), F.col("freq") / 10.0)
    rows = df.select(ID, p.alias("p")).withColumn("expected", F.col("p") * BENEFIT - (1 - F.col("p")) * COST) \
        .withColumn("target", F.col("expected") > 0)
    total = rows.filter("target").agg(F.sum("expected").alias("expected")) \
        .select(F.lit(None).cast("long").alias(ID), F.lit(None).cast("double").alias("p"), "expected",
                F.lit(None).cast("boolean").alias("target"))
    return rows.unionByName(total)


BREAK_EVEN_TARGETING_SQL = """
WITH r AS (SELECT prospect_id, least(1, freq / 10.0) AS p FROM prospects),
e AS (SELECT prospect_id, p, p * 39.2 - (1 - p) * 0.8 AS expected FROM r)
SELECT prospect_id, p, expected, expected > 0 AS target FROM e
UNION ALL SELECT NULL, NULL, sum(expected) FILTER (WHERE expected > 0), NULL FROM e
"""


def value_gains_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative actual spending captured in decreasing order of a value score."""
    df = prospects(spark, folder).filter(F.col("sample_split") == "s") \
        .select(ID, (F.col("freq") * 10 - F.col("last_update_days_ago") / 100).alias("value"),
                F.coalesce("spending", F.lit(0.0)).alias("_s"))
    st = df.agg(F.count(F.lit(1)), F.sum("_s")).first()
    n, total = st[0], st[1] or 0.0
    pos = with_position(df, [F.col("value").desc(), F.col(ID)], running={"cum_spend": F.col("_s")})
    return pos.select(ID, "position", (F.col("position") / F.lit(n)).alias("share_targeted"), "cum_spend",
                      (F.col("cum_spend") / F.lit(total) if total != 0 else F.lit(None).cast("double")).alias("gain"))


VALUE_GAINS_CURVE_SQL = """
WITH s AS (SELECT prospect_id, freq * 10 - last_update_days_ago / 100 AS value, coalesce(spending, 0) AS sp
           FROM prospects WHERE sample_split = 's')
SELECT prospect_id, row_number() OVER w AS position, row_number() OVER w / count(*) OVER () AS share_targeted,
       sum(sp) OVER w AS cum_spend, sum(sp) OVER w / nullif(sum(sp) OVER (), 0) AS gain
FROM s WINDOW w AS (ORDER BY value DESC, prospect_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# ---------------------------------------------------------------- nearest neighbours


def buyers(df: DataFrame) -> DataFrame:
    return df.filter(F.col("purchase") & F.col("spending").isNotNull())


def knn_regression(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Spending of test buyers from their 10 nearest training buyers (scaled freq and recency)."""
    b = buyers(prospects(spark, folder))
    train = b.filter(F.col("sample_split") == "t")
    st = train.agg(F.min("freq"), F.max("freq"), F.min("last_update_days_ago"), F.max("last_update_days_ago")).first()

    def sc(c, lo, hi):
        return (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo) if hi != lo else 1.0)

    def prep(d):
        return d.select(ID, "spending", sc("freq", st[0], st[1]).alias("f1"),
                        sc("last_update_days_ago", st[2], st[3]).alias("f2"))

    q = prep(b.filter(F.col("sample_split") == "s"))
    nb = knn_join(q, prep(train), k, query_id=ID, cand_id=ID, features=["f1", "f2"], carry=["spending"])
    pred = nb.groupBy(ID).agg(F.avg("spending").alias("prediction"))
    return pred.join(q.select(ID, "spending"), ID).select(ID, "prediction", "spending")


KNN_REGRESSION_SQL = """
WITH b AS (SELECT * FROM prospects WHERE purchase AND spending IS NOT NULL),
st AS (SELECT min(freq) AS f0, max(freq) AS f1, min(last_update_days_ago) AS l0, max(last_update_days_ago) AS l1 FROM b WHERE sample_split = 't'),
s AS (SELECT prospect_id, spending, (freq - f0)::DOUBLE / (f1 - f0) AS x, (last_update_days_ago - l0)::DOUBLE / (l1 - l0) AS y, sample_split FROM b, st),
p AS (SELECT q.prospect_id, q.spending AS actual, c.spending,
             row_number() OVER (PARTITION BY q.prospect_id ORDER BY (q.x - c.x) * (q.x - c.x) + (q.y - c.y) * (q.y - c.y), c.prospect_id) AS rk
      FROM s q JOIN s c ON q.sample_split = 's' AND c.sample_split = 't')
SELECT prospect_id, avg(spending) AS prediction, any_value(actual) AS spending FROM p WHERE rk <= 10 GROUP BY prospect_id
"""


def repeated_cv(spark: SparkSession, folder: str, repeats: int = 10, k_max: int = 20,
                method: str = "auto") -> DataFrame:
    """Five-fold kNN CV of spending on freq repeated over ten fold draws; RMSE per k.

    ``method`` picks the neighbour search (see ``knn_join``); every method
    gives the same lists.
    """
    b = buyers(prospects(spark, folder)).select(ID, F.col("freq").cast("double").alias("freq"), "spending")
    rows = b.select("*", F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("rep")) \
        .withColumn("fold", F.pmod(hash_u32(F.col("rep"), F.col(ID)), F.lit(5)))
    err = knn_cv_errors(rows, ID, ["freq"], "spending", k_max, fold_col="fold", match="rep", method=method)
    mse = err.select("rep", "k", (F.col("sse") / F.col("n_labelled")).alias("mse"))
    return mse.groupBy(F.col("k").cast("int").alias("k")).agg(F.sqrt(F.avg("mse")).alias("rmse"))


REPEATED_CV_SQL = """
WITH b AS (SELECT prospect_id AS id, freq, spending FROM prospects WHERE purchase AND spending IS NOT NULL),
r AS (SELECT b.*, rep, ('0x' || substr(md5(rep || ':' || id), 1, 8))::UBIGINT % 5 AS fold FROM b, range(1, 11) t(rep)),
p AS (SELECT q.rep, q.id, q.spending AS y, c.spending AS s,
             row_number() OVER (PARTITION BY q.rep, q.id ORDER BY abs(q.freq - c.freq), c.id) AS rk
      FROM r q JOIN r c ON q.rep = c.rep AND q.fold <> c.fold),
c AS (SELECT rep, id, rk AS k, y, avg(s) OVER (PARTITION BY rep, id ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pred
      FROM p WHERE rk <= 20),
m AS (SELECT rep, k, avg((y - pred) * (y - pred)) AS mse FROM c GROUP BY rep, k)
SELECT k::INTEGER AS k, sqrt(avg(mse)) AS rmse FROM m GROUP BY k
"""


def prediction_stability(spark: SparkSession, folder: str, repeats: int = 50) -> DataFrame:
    """Spread and bias of kNN spend predictions at fixed freq points over repeated half samples."""
    points, ks = [0, 2, 5, 10], [1, 5, 25, 100]
    b = buyers(prospects(spark, folder)).select(ID, F.col("freq").cast("double").alias("freq"), "spending")
    # repeat 0 keeps every row: the full-data reference
    reps = b.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats))).alias("rep")) \
        .filter((F.col("rep") == 0) | (F.pmod(hash_u32(F.col("rep"), F.col(ID)), F.lit(2)) == 0))
    q = spark.range(0, repeats + 1).select(F.col("id").cast("int").alias("rep"),
                                           F.explode(F.array(*[F.lit(p) for p in points])).alias("point")) \
        .withColumn("freq", F.col("point").cast("double"))
    nb = knn_join(q, reps.withColumn("rep", F.col("rep").cast("int")), max(ks), query_id="point", cand_id=ID,
                  features=["freq"], carry=["spending"], match="rep")
    run = running_neighbour_mean(nb, "point", "spending", keys=["rep"])
    # with fewer kept rows than k, every kept row is a neighbour
    avail = run.groupBy("rep", "point").agg(F.max("k").alias("_kmax"))
    want = avail.select("rep", "point", "_kmax", F.explode(F.array(*[F.lit(k) for k in ks])).alias("_k"))
    pred = want.join(run, ["rep", "point"]).filter(F.col("k") == F.least(F.col("_k"), F.col("_kmax"))) \
        .select("rep", "point", F.col("_k").alias("k"), "prediction")
    ref = pred.filter(F.col("rep") == 0).select("point", "k", F.col("prediction").alias("_ref"))
    stats = pred.filter(F.col("rep") > 0).groupBy("point", "k").agg(
        F.avg("prediction").alias("mean_pred"), F.var_samp("prediction").alias("var_pred"))
    return stats.join(ref, ["point", "k"]).select(F.col("point").cast("int"), F.col("k").cast("int"), "mean_pred",
                                                  "var_pred", (F.col("mean_pred") - F.col("_ref")).alias("bias"))


def bagged_knn(spark: SparkSession, folder: str, n_resamples: int = 10, k_max: int = 20) -> DataFrame:
    """Mean of kNN spend fits over bootstrap resamples of the training buyers; RMSE per k."""
    b = buyers(prospects(spark, folder))
    train = b.filter(F.col("sample_split") == "t")
    st = train.agg(F.min("freq"), F.max("freq"), F.min("last_update_days_ago"), F.max("last_update_days_ago")).first()

    def prep(d):
        return d.select(ID, "spending",
                        ((F.col("freq") - st[0]) / F.lit(float(st[1] - st[0]) or 1.0)).alias("f1"),
                        ((F.col("last_update_days_ago") - st[2]) / F.lit(float(st[3] - st[2]) or 1.0)).alias("f2"))

    w = bootstrap_weights(train, ID, n_resamples)
    cand = prep(train).join(w, ID)
    q = prep(b.filter(F.col("sample_split") == "s"))
    qs = q.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_resamples))).alias("b"))
    # k_max distinct drawn rows always hold at least k_max draws
    nb = knn_join(qs, cand, k_max, query_id=ID, cand_id=ID, features=["f1", "f2"], carry=["spending", "weight"],
                  match="b")
    draws = nb.select(ID, "b", "rank", "spending", F.explode(F.sequence(F.lit(1), F.col("weight"))).alias("_d"))
    wd = Window.partitionBy(ID, "b").orderBy("rank", "_d")
    ranked = draws.withColumn("k", F.row_number().over(wd)).filter(F.col("k") <= k_max)
    cum = ranked.withColumn("prediction", F.avg("spending").over(wd.rowsBetween(Window.unboundedPreceding, 0)))
    bag = cum.groupBy(ID, "k").agg(F.avg("prediction").alias("prediction"))
    return bag.join(q.select(ID, F.col("spending").alias("_y")), ID).groupBy(F.col("k").cast("int").alias("k")) \
        .agg(F.sqrt(F.avg((F.col("_y") - F.col("prediction")) ** 2)).alias("rmse"))


# ---------------------------------------------------------------- logistic models

def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalized logit of purchase: coefficients, standard errors and z values."""
    cols = ["freq", "last_update_days_ago", "web_order", "address_is_res"]
    df = prospects(spark, folder)
    for c in cols:
        df = df.withColumn(c, F.col(c).cast("double"))
    data = assemble(df.withColumn("label", F.col("purchase").cast("double")), cols)
    m = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=50, regParam=0.0).fit(data)
    s = m.summary
    est = list(m.coefficients) + [m.intercept]
    names = cols + ["intercept"]
    rows = [(n, float(e), float(se), float(z)) for n, e, se, z in
            zip(names, est, s.coefficientStandardErrors, s.tValues)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double")


def _standardized_pairs(df: DataFrame) -> DataFrame:
    st = df.agg(F.avg("freq"), F.stddev_samp("freq"), F.avg("last_update_days_ago"),
                F.stddev_samp("last_update_days_ago")).first()
    z1 = (F.col("freq") - st[0]) / st[1]
    z2 = (F.col("last_update_days_ago") - st[2]) / st[3]
    # Rows with the same features and label contribute identically: count them once.
    return df.groupBy(z1.alias("z1"), z2.alias("z2"), F.col("purchase").cast("double").alias("y")) \
        .agg(F.count(F.lit(1)).alias("w"))


def _logloss(b1, b2):
    eta = b1 * F.col("z1") + b2 * F.col("z2")
    # -log p of the true class, written stably: log(1 + exp(-eta)) for y = 1, log(1 + exp(eta)) for y = 0
    return F.when(F.col("y") == 1, F.log1p(F.exp(-eta))).otherwise(F.log1p(F.exp(eta)))


def logistic_loss_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Mean log-loss of p = sigmoid(b1 z1 + b2 z2) over a 41 x 41 coefficient grid."""
    pairs = _standardized_pairs(prospects(spark, folder))
    grid = F.explode(F.sequence(F.lit(0), F.lit(40)))
    g = pairs.select("*", grid.alias("i")).select("*", grid.alias("j")) \
        .withColumn("b1", F.round(F.col("i") * 0.1 - 2.0, 1)).withColumn("b2", F.round(F.col("j") * 0.1 - 2.0, 1))
    return g.groupBy("b1", "b2").agg((F.sum(F.col("w") * _logloss(F.col("b1"), F.col("b2"))) / F.sum("w")).alias("loss"))


LOGISTIC_LOSS_SURFACE_SQL = """
WITH s AS (SELECT avg(freq) AS mf, stddev_samp(freq) AS sf, avg(last_update_days_ago) AS ml, stddev_samp(last_update_days_ago) AS sl FROM prospects),
z AS (SELECT (freq - mf) / sf AS z1, (last_update_days_ago - ml) / sl AS z2, purchase FROM prospects, s),
g AS (SELECT round(i * 0.1 - 2.0, 1) AS b1, round(j * 0.1 - 2.0, 1) AS b2 FROM range(0, 41) a(i), range(0, 41) b(j))
SELECT b1, b2, avg(CASE WHEN purchase THEN ln(1 + exp(-(b1 * z1 + b2 * z2))) ELSE ln(1 + exp(b1 * z1 + b2 * z2)) END) AS loss
FROM g, z GROUP BY b1, b2
"""


def logistic_gradient_descent(spark: SparkSession, folder: str, step: float = 0.5, max_iter: int = 200,
                              tol: float = 1e-8) -> DataFrame:
    """Fixed-step gradient descent on the mean log-loss; coefficient trace per iteration.

    Rows with equal (z1, z2, label) contribute identically, so they are counted
    once; each step is one aggregate of the loss and both slopes over them.
    """
    pairs = _standardized_pairs(prospects(spark, folder)).cache()

    def at(b1: float, b2: float) -> tuple[float, float, float]:
        # With s = 1 for buyers and -1 for others, a row's loss is log(1 + exp(-s eta)).
        rows = pairs.selectExpr("w", "z1", "z2", f"(1 - 2 * y) * ({b1!r}D * z1 + {b2!r}D * z2) AS m", "w * (1 - 2 * y) AS sw")
        return tuple(rows.selectExpr("sum(w * log1p(exp(m))) / sum(w)", "sum(sw * z1 / (1 + exp(-m))) / sum(w)",
                                     "sum(sw * z2 / (1 + exp(-m))) / sum(w)").first())

    b1 = b2 = 0.0
    loss, *slope = at(b1, b2)
    rows = [(0, b1, b2, loss)]
    for it in range(1, max_iter + 1):
        b1, b2 = b1 - step * slope[0], b2 - step * slope[1]
        length = step * math.hypot(*slope)
        loss, *slope = at(b1, b2)
        rows.append((it, b1, b2, loss))
        if length < tol:
            break
    pairs.unpersist()
    return spark.createDataFrame(rows, "iter int, b1 double, b2 double, loss double")


# ---------------------------------------------------------------- purchase classifiers

def split_frames(spark: SparkSession, folder: str):
    data = with_features(prospects(spark, folder)).cache()
    return data, data.filter(F.col("sample_split") == "t"), data.filter(F.col("sample_split") == "v"), \
        data.filter(F.col("sample_split") == "s")


def _purchase_models():
    return {
        "logistic": LogisticRegression(maxIter=100),
        "forest": RandomForestClassifier(numTrees=200, maxDepth=8, minInstancesPerNode=5, seed=42),
        "boosting": GBTClassifier(maxIter=50, maxDepth=3, stepSize=0.1, seed=42),
    }


def validation_deviance(models: dict, val: DataFrame) -> DataFrame:
    """Deviance on validation rows of each fitted model."""
    out = None
    for name, m in models.items():
        s = m.transform(val).select(F.lit(name).alias("model"), F.col("label").cast("int").alias("label"),
                                    p_one().alias("score"))
        d = metrics.binary_loss_at_cutoff(s, ["model"]).select("model", "deviance")
        out = d if out is None else out.unionByName(d)
    return out


def mailing_targeting(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Fit on 't', choose by validation deviance, and mail test prospects with positive expected profit.

    Under ``out_path`` (a new folder under the shared checkpoint folder when
    not given) the validation deviance of every fitted model is written to
    ``validation_deviance`` and the prospects to mail, with their scores, to
    ``mailing_list``.
    """
    _, train, val, test = split_frames(spark, folder)
    from concurrent.futures import ThreadPoolExecutor
    models = _purchase_models()
    # independent fits run as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        fitted = dict(zip(models, pool.map(lambda est: est.fit(train), models.values())))
    base = out_path or scratch_path(spark, "mailing")
    dev = reliable_checkpoint(validation_deviance(fitted, val))  # one row per model
    write_side_table(dev, base, "validation_deviance")
    best = dev.orderBy("deviance", "model").first()["model"]
    s = fitted[best].transform(test).select(ID, p_one().alias("score"))
    out = reliable_checkpoint(s.select(
        ID, "score", (F.col("score") * BENEFIT - COST * (1 - F.col("score")) > 0).alias("mailed"),
        F.lit(best).alias("model")))
    write_side_table(out.filter("mailed").select(ID, "score"), base, "mailing_list")
    return out


def catalog_two_stage_value(spark: SparkSession, folder: str, rate: float = 0.107) -> DataFrame:
    """Expected spend = P(buy) x spend fitted on buyers (floored at 0) x response rate, ranked."""
    data, _, _, test = split_frames(spark, folder)
    train = data.filter(F.col("sample_split").isin("t", "v"))
    clf = GBTClassifier(maxIter=50, maxDepth=3, stepSize=0.1, seed=42).fit(train)
    reg = RandomForestRegressor(labelCol="spending", numTrees=100, maxDepth=6, minInstancesPerNode=5, seed=42) \
        .fit(buyers(train))
    s = clf.transform(test).select(ID, "features", p_one().alias("p_buy"))
    s = reg.transform(s).select(ID, "p_buy", F.greatest(F.col("prediction"), F.lit(0.0)).alias("spend_hat"))
    s = s.withColumn("value", F.col("p_buy") * F.col("spend_hat") * rate)
    # ranking the test prospects: a distributed global order
    return with_position(s, [F.col("value").desc(), F.col(ID)], position="rank")


def forest_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest of purchase (200 trees) trained on 't' and 'v'; probabilities for 's'."""
    data, _, _, test = split_frames(spark, folder)
    m = RandomForestClassifier(numTrees=200, maxDepth=8, minInstancesPerNode=5, seed=42) \
        .fit(data.filter(F.col("sample_split").isin("t", "v")))
    return m.transform(test).select(ID, p_one().alias("p_purchase"))


def linear_svm(spark: SparkSession, folder: str, C: float = 1.0) -> DataFrame:
    """Soft-margin linear SVM of purchase: decision scores, labels and support rows."""
    data, train, _, _ = split_frames(spark, folder)
    scaler = StandardScaler(inputCol="features", outputCol="z", withMean=True, withStd=True).fit(train)
    data = scaler.transform(data)
    tr = data.filter(F.col("sample_split") == "t")
    n = tr.count()
    # hinge loss sum with C, as a mean with regParam = 1 / (C n)
    svm = LinearSVC(featuresCol="z", regParam=1.0 / (C * n), standardization=False, maxIter=200).fit(tr)
    s = svm.transform(data.filter(F.col("sample_split").isin("t", "s"))) \
        .withColumn("score", vector_to_array("rawPrediction")[1])
    y = F.when(F.col("label") == 1, 1.0).otherwise(-1.0)
    return s.select(ID, "score", (F.col("score") > 0).alias("predicted"),
                    F.when(F.col("sample_split") == "t", y * F.col("score") <= 1).alias("support"))


def neural_classifier(spark: SparkSession, folder: str, hidden: int = 10, decay: float = 0.05,
                      rounds: int = 30) -> DataFrame:
    """One sigmoid hidden layer with weight decay, inputs scaled to [0, 1] by training min and max."""
    from augur.models.network import init_mlp, predict_proba, train_round
    from pyspark.ml.feature import MinMaxScaler
    data, train, _, test = split_frames(spark, folder)
    mm = MinMaxScaler(inputCol="features", outputCol="mm").fit(train)
    prep = mm.transform(data).withColumn("x", vector_to_array("mm")).withColumn("y", F.col("label").cast("int"))
    tr = prep.filter(F.col("sample_split") == "t").select("x", "y").repartition(4).cache()
    net = init_mlp([len(FEATURES), hidden, 2], activation="sigmoid")
    n = tr.count()
    for r in range(rounds):
        net = train_round(tr, net, "x", "y", epochs=2, lr=0.1, l2=decay / max(n, 1), dropout=0.0, batch=32, seed=r)
    p = predict_proba(prep.filter(F.col("sample_split") == "s"), net, "x", [ID])
    return p.select(ID, F.col("probabilities")[1].alias("p_purchase"))


def oob_error(spark: SparkSession, folder: str, n_trees: int = 100) -> DataFrame:
    """Out-of-bag error of a purchase forest grown on explicit bootstrap weights.

    Tree b is fitted on resample b (rows weighted by multiplicity, so the bag is
    known); a row's out-of-bag score after t trees averages the trees b <= t
    that missed it. As in any random forest, each split tries some of the features.
    Weights and scores lie in files by tree, so no plan spans more than one tree.
    """
    data, _, _, _ = split_frames(spark, folder)
    train = data.filter(F.col("sample_split").isin("t", "v")).cache()
    weights, scored = scratch_path(spark, "oob-weights"), scratch_path(spark, "oob-scores")
    bootstrap_weights(train, ID, n_trees).repartition("b").write.partitionBy("b").parquet(weights)
    w = spark.read.parquet(weights)
    from concurrent.futures import ThreadPoolExecutor
    def one(b):
        bag = train.join(w.filter(F.col("b") == b), ID).withColumn("weight", F.col("weight").cast("double"))
        m = RandomForestClassifier(numTrees=1, bootstrap=False, featureSubsetStrategy="sqrt", maxDepth=8,
                                   minInstancesPerNode=5, weightCol="weight", seed=b).fit(bag)
        oob = train.join(w.filter(F.col("b") == b).select(ID), ID, "left_anti")
        m.transform(oob).select(ID, "label", p_one().alias("p")).write.parquet(f"{scored}/b={b}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(one, range(1, n_trees + 1)))
    scores = spark.read.parquet(scored)
    # running mean per row over trees b <= t: cumulative sums per (row, t) by a window over b
    wt = Window.partitionBy(ID).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    cum = scores.select(ID, "label", "b", F.sum("p").over(wt).alias("_s"), F.count(F.lit(1)).over(wt).alias("_c"))
    # each row's score holds from its tree b until its next out-of-bag tree
    nxt = Window.partitionBy(ID).orderBy("b")
    spans = cum.withColumn("_until", F.coalesce(F.lead("b").over(nxt) - 1, F.lit(n_trees))) \
        .select(ID, "label", (F.col("_s") / F.col("_c")).alias("score"),
                F.explode(F.sequence(F.col("b"), F.col("_until"))).alias("t"))
    return spans.groupBy(F.col("t").cast("int").alias("t")).agg(
        F.avg(((F.col("score") > 0.5).cast("double") != F.col("label")).cast("double")).alias("oob_error"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("oob_brier"),
        F.count(F.lit(1)).alias("n_rows"))


def regularized_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Second-order boosted trees of catalog spending (depth 4, 100 rounds); RMSE per fold.

    Spending is mostly noise, so leaves are shrunk as if 60 more rows had no residual,
    and a split must reduce the squared error by three times its variance.
    """
    data = with_features(buyers(prospects(spark, folder))) \
        .select(F.pmod(hash_u32(42, F.col(ID)), F.lit(5)).cast("int").alias("fold"), "spending", vector_to_array("features").alias("x"))
    sums = data.groupBy("fold").agg(F.count("spending"), F.sum("spending"), F.sum(F.col("spending") ** 2)).collect()

    def variance(held: int) -> float:
        n, total, squares = np.sum([r[1:] for r in sums if r[0] != held] or [(1, 0, 0)], axis=0)
        return squares / n - (total / n) ** 2

    models = [Booster(depth=4, rate=0.05, penalty=60.0, min_gain=1.5 * variance(f), held=(f,)) for f in range(5)]
    error = F.col("spending") - F.col("margins")[F.col("fold")]
    return boost(data, "x", "spending", models, 100, "fold").groupBy("fold").agg(F.sqrt(F.avg(error ** 2)).alias("rmse"))


def feature_elimination(spark: SparkSession, folder: str, sizes=(1, 2, 4, 8),
                        report_path: str | None = None) -> DataFrame:
    """Recursive feature elimination for spending: rank in each fold, refit on the top s."""
    data = with_features(buyers(prospects(spark, folder))) \
        .withColumn("fold", F.pmod(hash_u32(42, F.col(ID)), F.lit(5)).cast("int")).cache()
    all_sizes = sorted(set(list(sizes) + [len(FEATURES)]))
    res, importances = [], []
    for f in range(5):
        tr, te = data.filter(F.col("fold") != f), data.filter(F.col("fold") == f)
        rf = RandomForestRegressor(labelCol="spending", numTrees=50, maxDepth=6, seed=42).fit(tr)
        imp = rf.featureImportances.toArray()
        importances.append(imp)
        order = sorted(range(len(FEATURES)), key=lambda i: (-imp[i], i))
        for s in all_sizes:
            cols = [FEATURES[i] for i in order[:s]]
            d = assemble(data.drop("features"), cols, "fs")
            m = RandomForestRegressor(featuresCol="fs", labelCol="spending", numTrees=50, maxDepth=6, seed=42) \
                .fit(d.filter(F.col("fold") != f))
            res.append((s, f, metrics.rmse(m.transform(d.filter(F.col("fold") == f)), F.col("spending"),
                                           F.col("prediction"))))
    per = {}
    for s, f, r in res:
        per.setdefault(s, []).append(r)
    stats = [(s, float(np.mean(v)), float(np.std(v, ddof=1))) for s, v in sorted(per.items())]
    chosen = min(stats, key=lambda t: (t[1], t[0]))[0]
    ranking = [(i + 1, f, v) for i, (f, v) in enumerate(final_feature_ranking(importances))]
    write_side_table(spark.createDataFrame(ranking, "rank int, feature string, mean_importance double"),
                     report_path or scratch_path(spark, "feature-elimination"), "feature_ranking")
    return spark.createDataFrame([(s, m, sd, s == chosen) for s, m, sd in stats],
                                 "size int, mean_rmse double, sd_rmse double, chosen boolean")


def final_feature_ranking(importances: list) -> list[tuple[str, float]]:
    """Features ranked by mean importance over folds."""
    mean = np.mean(np.array(importances), axis=0)
    return sorted(((FEATURES[i], float(mean[i])) for i in range(len(FEATURES))), key=lambda t: -t[1])


def model_save_reload_score(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit a purchase pipeline on 't', save it, reload it and score 's' with both copies."""
    df = prospects(spark, folder).withColumn("label", F.col("purchase").cast("double"))
    prep = df.withColumn("male", F.coalesce(F.col("gender_is_male").cast("double"), F.lit(0.0))) \
        .withColumn("gender_missing", F.col("gender_is_male").isNull().cast("double"))
    for c in FEATURES:
        prep = prep.withColumn(c, F.col(c).cast("double"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            StandardScaler(inputCol="features", outputCol="z", withMean=True, withStd=True),
                            LogisticRegression(featuresCol="z", maxIter=100)])
    model = pipe.fit(prep.filter(F.col("sample_split") == "t"))
    target = path or scratch_path(spark, "purchase-model")
    model.write().overwrite().save(target)
    reloaded = PipelineModel.load(target)
    test = prep.filter(F.col("sample_split") == "s")
    before = model.transform(test).select(ID, p_one().alias("score_before"))
    after = reloaded.transform(test).select(ID, p_one().alias("score_after"))
    return before.join(after, ID)
