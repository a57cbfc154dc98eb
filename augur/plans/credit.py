"""Credit applications: profiling, scaling, splits, scored-table evaluation and
default classifiers (logistic, forest, boosting, trees).

Label: ``serious_dlqin2yrs``. The holdout is the quarter of applicants whose
hashed id is 0 mod 4; everything learned comes from the other rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.functions.hashing import hash_u32
from augur.models.common import assemble, p_one, setting_text
from augur.operators import metrics
from augur.operators.combine import complement_rows as complement_rows_op
from augur.operators.ordering import with_position
from augur.operators.profile import (column_summary as _column_summary, correlation_matrix as _corr,
                                     equal_width_histogram, exact_quantiles, to_long)
from augur.session import scratch_path
from augur.sources.sinks import write_side_table
from augur.tables import load

ID = "applicant_id"
LABEL = "serious_dlqin2yrs"
NUMERIC = ["serious_dlqin2yrs", "revolving_utilization", "age", "past_due_30_59", "debt_ratio",
           "monthly_income", "open_credit_lines", "times_90_late", "real_estate_loans",
           "past_due_60_89", "dependents"]
FEATURES = [c for c in NUMERIC if c != LABEL]
NULLABLE = ["monthly_income", "dependents"]


def loans(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "loan_applicants")


def is_holdout(seed: int = 42):
    return F.pmod(hash_u32(seed, F.col(ID)), F.lit(4)) == 0


# ---------------------------------------------------------------- profiling

def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, nulls, min, quartiles, mean, sd and max of every numeric column."""
    return _column_summary(loans(spark, folder), NUMERIC, ID)


COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS n, count(*) - count({c}) AS n_null,
    min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median,
    quantile_cont({c}, 0.75)::DOUBLE AS q3, avg({c})::DOUBLE AS mean,
    CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END::DOUBLE AS sd, max({c})::DOUBLE AS max
    FROM loan_applicants""" for c in NUMERIC)


def median_income(df: DataFrame) -> float | None:
    q = exact_quantiles(df.select(ID, "monthly_income"), [], "monthly_income", [0.5], tiebreak=[ID])
    row = q.first()
    return row["quantile"] if row else None


def filter_by_statistic(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants whose monthly income is strictly below the median income."""
    df = loans(spark, folder)
    med = median_income(df)
    return df.filter(F.col("monthly_income") < F.lit(med)).select(
        ID, "monthly_income", F.lit(med).cast("double").alias("median"))


FILTER_BY_STATISTIC_SQL = """
SELECT applicant_id, monthly_income, (SELECT quantile_cont(monthly_income, 0.5) FROM loan_applicants) AS median
FROM loan_applicants
WHERE monthly_income < (SELECT quantile_cont(monthly_income, 0.5) FROM loan_applicants)
"""


def drop_incomplete(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with no null, and a one-row report of how many were dropped."""
    kept = df.dropna(how="any")
    report = df.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(F.greatest(*[F.col(c).isNull() for c in df.columns])).alias("n_dropped"))
    return kept, report


def complete_cases(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """Applicants with every column present, all columns unchanged.

    The count of rows read and dropped is written as a one-row report to
    ``<report_path>/dropped_rows`` (a new folder under the shared checkpoint
    folder when not given).
    """
    kept, report = drop_incomplete(loans(spark, folder))
    write_side_table(report, report_path or scratch_path(spark, "complete-cases"), "dropped_rows")
    return kept


COMPLETE_CASES_SQL = """
SELECT * FROM loan_applicants WHERE monthly_income IS NOT NULL AND dependents IS NOT NULL
AND revolving_utilization IS NOT NULL AND age IS NOT NULL AND past_due_30_59 IS NOT NULL
AND debt_ratio IS NOT NULL AND open_credit_lines IS NOT NULL AND times_90_late IS NOT NULL
AND real_estate_loans IS NOT NULL AND past_due_60_89 IS NOT NULL AND serious_dlqin2yrs IS NOT NULL
AND applicant_id IS NOT NULL
"""


def binned_tabulate(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants and defaults over age decades and income orders of magnitude."""
    df = loans(spark, folder)
    age_bin = (F.floor(F.col("age") / 10) * 10).cast("int")
    inc = F.col("monthly_income")
    income_bin = F.when(inc >= 1, F.floor(F.log10(inc))).cast("int")
    return df.groupBy(age_bin.alias("age_bin"), income_bin.alias("income_bin")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("n_default"))


BINNED_TABULATE_SQL = """
SELECT (floor(age / 10) * 10)::INTEGER AS age_bin,
       CASE WHEN monthly_income >= 1 THEN floor(log10(monthly_income))::INTEGER END AS income_bin,
       count(*) AS n, count(*) FILTER (WHERE serious_dlqin2yrs = 1) AS n_default
FROM loan_applicants GROUP BY ALL
"""


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Debt ratio in 20 right-closed bins of 0.1 over [0, 2], overall and per class."""
    df = loans(spark, folder)
    v = F.least(F.greatest(F.col("debt_ratio"), F.lit(0.0)), F.lit(2.0))
    allg = equal_width_histogram(df, v, 0.0, 0.1, 20)
    per = equal_width_histogram(df, v, 0.0, 0.1, 20, group=F.col(LABEL).cast("string"))
    return allg.unionByName(per)


HISTOGRAM_SQL = """
WITH v AS (SELECT serious_dlqin2yrs::VARCHAR AS cls, least(greatest(debt_ratio, 0.0), 2.0) AS x FROM loan_applicants),
b AS (SELECT cls, least(greatest(ceil(x / 0.1), 1), 20)::INTEGER AS bin FROM v),
g AS (SELECT 'all' AS grp, bin FROM b UNION ALL SELECT cls, bin FROM b),
grid AS (SELECT grp, bin FROM (SELECT DISTINCT grp FROM g), range(1, 21) t(bin))
SELECT grid.grp, grid.bin::INTEGER AS bin, 0.1 * (grid.bin - 1) AS lower, 0.1 * grid.bin AS upper,
       count(g.bin) AS n
FROM grid LEFT JOIN g ON grid.grp = g.grp AND grid.bin = g.bin
GROUP BY grid.grp, grid.bin
"""


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns."""
    return _corr(loans(spark, folder), NUMERIC)


def _corr_pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    r = f"corr({a}::DOUBLE, {b}::DOUBLE)"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) < 2 OR isnan({r}) THEN NULL ELSE {r} END AS r "
            f"FROM loan_applicants")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_corr_pair_sql(a, b) for a in NUMERIC for b in NUMERIC)


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants by monthly income, highest first, missing last, with position."""
    df = loans(spark, folder).select(ID, "monthly_income")
    return with_position(df, [F.col("monthly_income").desc_nulls_last(), F.col(ID)])


SORT_ROWS_SQL = """
SELECT applicant_id, monthly_income,
       row_number() OVER (ORDER BY monthly_income DESC NULLS LAST, applicant_id) AS position
FROM loan_applicants
"""


def util_score():
    return F.round(F.least(F.col("revolving_utilization"), F.lit(1.0)), 2)


def late_score():
    return F.least(F.col("past_due_30_59") + F.col("times_90_late"), F.lit(10)) / 10.0


def top_k_targets(spark: SparkSession, folder: str, k: int = 40) -> DataFrame:
    """The k highest risk scores and the running count of actual defaulters."""
    df = loans(spark, folder).select(ID, util_score().alias("score"), F.col(LABEL).alias("label"))
    order = [F.col("score").desc(), F.col(ID)]
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).alias("rank"), ID, "score", "label",
                       F.sum("label").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("hits"))


TOP_K_TARGETS_SQL = """
WITH s AS (SELECT applicant_id, round(least(revolving_utilization, 1), 2) AS score, serious_dlqin2yrs AS label
           FROM loan_applicants),
r AS (SELECT row_number() OVER (ORDER BY score DESC, applicant_id) AS rank, applicant_id, score, label FROM s)
SELECT rank::INTEGER AS rank, applicant_id, score, label,
       sum(label) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS hits
FROM r WHERE rank <= 40
"""

# ---------------------------------------------------------------- scaling and splits

SCALED = ["revolving_utilization", "age", "debt_ratio", "monthly_income"]


def _train_stats(df: DataFrame, cols, train):
    row = df.filter(train).agg(*[f(F.col(c)).alias(f"{n}_{c}") for c in cols
                                 for n, f in (("min", F.min), ("max", F.max), ("mean", F.avg),
                                              ("sd", F.stddev_samp))]).first()
    return row.asDict()


def scale_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """(x - min) / (max - min) with training min and max; constant gives 0.5."""
    df = loans(spark, folder)
    st = _train_stats(df, SCALED, ~is_holdout())
    out = [F.col(ID)]
    for c in SCALED:
        lo, hi = st[f"min_{c}"], st[f"max_{c}"]
        x = F.col(c).cast("double")
        if lo is None:
            e = F.lit(None).cast("double")
        elif hi == lo:
            e = F.when(x.isNotNull(), F.lit(0.5))
        else:
            e = (x - F.lit(float(lo))) / F.lit(float(hi - lo))
        out.append(e.alias(c))
    return df.select(*out)


def scale_standard(spark: SparkSession, folder: str) -> DataFrame:
    """(x - mean) / sd with training mean and sample sd; sd 0 gives 0."""
    df = loans(spark, folder)
    st = _train_stats(df, SCALED, ~is_holdout())
    out = [F.col(ID)]
    for c in SCALED:
        mu, sd = st[f"mean_{c}"], st[f"sd_{c}"]
        x = F.col(c).cast("double")
        if mu is None:
            e = F.lit(None).cast("double")
        elif not sd:
            e = F.when(x.isNotNull(), F.lit(0.0))
        else:
            e = (x - F.lit(float(mu))) / F.lit(float(sd))
        out.append(e.alias(c))
    return df.select(*out)


_HOLD_SQL = "('0x' || substr(md5('42:' || applicant_id), 1, 8))::UBIGINT % 4 = 0"

SCALE_MINMAX_SQL = "WITH t AS (SELECT " + ", ".join(
    f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SCALED) + \
    f" FROM loan_applicants WHERE NOT ({_HOLD_SQL}))\nSELECT applicant_id, " + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN CASE WHEN {c} IS NOT NULL THEN 0.5 END "
    f"ELSE ({c} - lo_{c})::DOUBLE / (hi_{c} - lo_{c}) END AS {c}" for c in SCALED) + \
    " FROM loan_applicants, t"

SCALE_STANDARD_SQL = "WITH t AS (SELECT " + ", ".join(
    f"avg({c}) AS mu_{c}, stddev_samp({c}) AS sd_{c}" for c in SCALED) + \
    f" FROM loan_applicants WHERE NOT ({_HOLD_SQL}))\nSELECT applicant_id, " + ", ".join(
    f"CASE WHEN sd_{c} = 0 OR sd_{c} IS NULL THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
    f"ELSE ({c} - mu_{c})::DOUBLE / sd_{c} END AS {c}" for c in SCALED) + \
    " FROM loan_applicants, t"


def split_holdout(spark: SparkSession, folder: str, share: float = 0.75, seed: int = 42) -> DataFrame:
    """Exactly floor(share * n) 'train' rows in hashed order, the rest 'test'."""
    df = loans(spark, folder).select(ID)
    n = df.count()
    m = int(share * n)
    pos = with_position(df.withColumn("_h", hash_u32(seed, F.col(ID))), [F.col("_h"), F.col(ID)])
    return pos.select(ID, F.when(F.col("position") <= m, "train").otherwise("test").alias("side"))


SPLIT_HOLDOUT_SQL = """
WITH o AS (SELECT applicant_id, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || applicant_id), 1, 8))::UBIGINT, applicant_id) AS pos,
                  count(*) OVER () AS n FROM loan_applicants)
SELECT applicant_id, CASE WHEN pos <= floor(0.75 * n) THEN 'train' ELSE 'test' END AS side FROM o
"""

def complement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every applicant row, flagged by whether it is in the drawn test index set.

    The index set is the exact-size hashed test draw of ``split_holdout``,
    kept as a table of ids and matched by one left join on the distinct ids,
    so repeated applicant rows keep their multiplicity.
    """
    index = split_holdout(spark, folder).filter(F.col("side") == "test").select(ID)
    return complement_rows_op(loans(spark, folder).select(ID, LABEL, "age"), index, ID)


COMPLEMENT_ROWS_SQL = """
WITH o AS (SELECT applicant_id, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || applicant_id), 1, 8))::UBIGINT, applicant_id) AS pos,
                  count(*) OVER () AS n FROM loan_applicants),
idx AS (SELECT DISTINCT applicant_id FROM o WHERE pos > floor(0.75 * n))
SELECT applicant_id, serious_dlqin2yrs, age, applicant_id IN (SELECT applicant_id FROM idx) AS inside FROM loan_applicants
"""


# ---------------------------------------------------------------- scored tables

def scored_long(df: DataFrame) -> DataFrame:
    """Two stand-in scores per applicant: capped utilization and late-payment count."""
    base = df.select(ID, F.col(LABEL).alias("label"), util_score().alias("_util"), late_score().alias("_late"))
    return base.select(ID, "label", F.explode(F.array(
        F.struct(F.lit("util").alias("method"), F.col("_util").cast("double").alias("score")),
        F.struct(F.lit("late").alias("method"), F.col("_late").cast("double").alias("score")))).alias("s")) \
        .select(ID, "label", "s.method", "s.score")


_SCORED_SQL = """
scored AS (
  SELECT applicant_id, serious_dlqin2yrs AS label, 'util' AS method, round(least(revolving_utilization, 1), 2)::DOUBLE AS score FROM loan_applicants
  UNION ALL
  SELECT applicant_id, serious_dlqin2yrs, 'late', least(past_due_30_59 + times_90_late, 10) / 10.0 FROM loan_applicants)
"""


def pivot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One row per applicant with one score column per method."""
    long = scored_long(loans(spark, folder))
    return long.groupBy(ID, "label").pivot("method", ["util", "late"]).agg(F.first("score")) \
        .select(ID, "label", F.col("util").alias("score_util"), F.col("late").alias("score_late"))


PIVOT_SCORES_SQL = "WITH " + _SCORED_SQL + """
SELECT applicant_id, label, max(score) FILTER (WHERE method = 'util') AS score_util,
       max(score) FILTER (WHERE method = 'late') AS score_late
FROM scored GROUP BY applicant_id, label
"""


def binary_loss_at_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Deviance, confusion counts and error of each stand-in score at cutoff 0.5."""
    return metrics.binary_loss_at_cutoff(scored_long(loans(spark, folder)), ["method"])


BINARY_LOSS_AT_CUTOFF_SQL = "WITH " + _SCORED_SQL + """
SELECT method,
  count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
  count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
  (count(*) FILTER (WHERE (score > 0.5) <> (label = 1)))::DOUBLE / count(*) AS error,
  (count(*) FILTER (WHERE (score > 0.5) = (label = 1)))::DOUBLE / count(*) AS accuracy,
  sum(-2 * ln(CASE WHEN label = 1 THEN (1 - 1e-7) * score + 0.5e-7 ELSE 1 - ((1 - 1e-7) * score + 0.5e-7) END)) AS deviance
FROM scored GROUP BY method
"""


def expected_value(spark: SparkSession, folder: str) -> DataFrame:
    """Profit at cutoff 0.5 with TN 0, FP -0.8, FN 0, TP 39.2."""
    counts = metrics.binary_loss_at_cutoff(scored_long(loans(spark, folder)), ["method"])
    return metrics.expected_value(counts, ["method"], tn=0.0, fp=-0.8, fn=0.0, tp=39.2)


EXPECTED_VALUE_SQL = "WITH " + _SCORED_SQL + """
SELECT method, (count(*) FILTER (WHERE score > 0.5 AND label = 0)) * -0.8
             + (count(*) FILTER (WHERE score > 0.5 AND label = 1)) * 39.2 AS profit
FROM scored GROUP BY method
"""


def score_cutoff_curves(spark: SparkSession, folder: str) -> DataFrame:
    """ROC, precision-recall, accuracy, lift and gains points per method."""
    return metrics.cutoff_curves(scored_long(loans(spark, folder)), ["method"])


SCORE_CUTOFF_CURVES_SQL = "WITH " + _SCORED_SQL + """,
c AS (SELECT method, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM scored GROUP BY method, score),
t AS (SELECT method, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY method),
cum AS (SELECT method, score AS cutoff,
           sum(pos) OVER (PARTITION BY method ORDER BY score DESC) AS tp,
           sum(neg) OVER (PARTITION BY method ORDER BY score DESC) AS fp FROM c
        UNION ALL SELECT method, 'infinity'::DOUBLE, 0, 0 FROM t)
SELECT cum.method, cutoff, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / P AS tpr, fp / N AS fpr,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       (tp + N - fp) / (P + N) AS accuracy, (tp + fp) / (P + N) AS rpp,
       CASE WHEN tp + fp > 0 THEN (tp / P) / ((tp + fp) / (P + N)) END AS lift
FROM cum JOIN t USING (method)
"""


def auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under ROC per method, ties counting half."""
    return metrics.auc(scored_long(loans(spark, folder)), ["method"])


AUC_SQL = "WITH " + _SCORED_SQL + """
SELECT p.method, any_value(np.n_pos) AS n_pos, any_value(np.n_neg) AS n_neg,
       sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) / (any_value(np.n_pos) * any_value(np.n_neg)) AS auc
FROM scored p JOIN scored n ON p.method = n.method AND p.label = 1 AND n.label = 0
JOIN (SELECT method, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM scored GROUP BY method) np
  ON np.method = p.method
GROUP BY p.method
"""


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of always predicting the most common class (ties to 0)."""
    df = loans(spark, folder)
    counts = df.groupBy(F.col(LABEL).alias("actual")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.min_by("actual", F.struct(-F.col("n"), F.col("actual"))).alias("m"),
                      F.max("n").alias("nm"), F.sum("n").alias("tot")).first()
    return counts.select("actual", F.lit(best["m"]).cast("int").alias("predicted"), "n",
                         F.lit(best["nm"] / best["tot"]).alias("prior"))


MAJORITY_BASELINE_SQL = """
WITH c AS (SELECT serious_dlqin2yrs AS actual, count(*) AS n FROM loan_applicants GROUP BY 1),
m AS (SELECT actual AS predicted, n AS nm FROM c ORDER BY n DESC, actual LIMIT 1)
SELECT actual, predicted::INTEGER AS predicted, n, nm::DOUBLE / (SELECT sum(n) FROM c) AS prior FROM c, m
"""

# ---------------------------------------------------------------- classifiers

def prepared(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Features with null incomes and dependents imputed by training means and flagged."""
    train = ~is_holdout()
    means = df.filter(train).agg(*[F.avg(c).alias(c) for c in NULLABLE]).first()
    cols = []
    out = df.withColumn("holdout", is_holdout())
    for c in FEATURES:
        if c in NULLABLE:
            out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")) \
                .withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(float(means[c] or 0.0))))
            cols += [c, f"{c}_missing"]
        else:
            out = out.withColumn(c, F.col(c).cast("double"))
            cols.append(c)
    out = out.withColumn("label", F.col(LABEL).cast("double"))
    return assemble(out, cols), cols


SOURCE_OF = {**{c: c for c in FEATURES}, **{f"{c}_missing": c for c in NULLABLE}}


def _candidates():
    yield "logistic", {"regParam": 0.0}, lambda p: LogisticRegression(maxIter=100, **p)
    for p in ({"numTrees": 50, "maxDepth": 4}, {"numTrees": 50, "maxDepth": 6}, {"numTrees": 100, "maxDepth": 8}):
        yield "forest", p, (lambda q: lambda _: RandomForestClassifier(seed=42, minInstancesPerNode=5, **q))(p)
    for p in ({"maxIter": 30, "maxDepth": 2, "stepSize": 0.1}, {"maxIter": 50, "maxDepth": 3, "stepSize": 0.1},
              {"maxIter": 50, "maxDepth": 4, "stepSize": 0.05}):
        yield "boosting", p, (lambda q: lambda _: GBTClassifier(seed=42, **q))(p)


def credit_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout deviance and error per method and setting, each method's best marked."""
    data, _ = prepared(loans(spark, folder))
    data = data.select(ID, "features", "label", "holdout").cache()
    train, hold = data.filter(~F.col("holdout")), data.filter(F.col("holdout"))

    def one(cand):
        method, params, make = cand
        model = make(params).fit(train)
        scored = model.transform(hold).select(F.lit(method).alias("method"),
                                             F.lit(setting_text(params)).alias("setting"),
                                             F.col("label").cast("int").alias("label"), p_one().alias("score"))
        return metrics.binary_loss_at_cutoff(scored, ["method", "setting"]).select("method", "setting", "deviance", "error")

    # independent fits run as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=7) as pool:
        results = list(pool.map(one, list(_candidates())))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    w = Window.partitionBy("method").orderBy("deviance", "setting")
    return out.withColumn("best", F.row_number().over(w) == 1)


def penalized_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Lasso (alpha 1) and ridge (alpha 0) logit with the penalty chosen by 10-fold CV deviance."""
    from augur.models.linear import standardize_vector
    data, _ = prepared(loans(spark, folder))
    data = standardize_vector(data, "features", "z", ~F.col("holdout")) \
        .withColumn("fold", F.pmod(hash_u32(42, F.col(ID)), F.lit(10))).cache()
    train, hold = data.filter(~F.col("holdout")), data.filter(F.col("holdout"))
    def one(alpha):
        lam = cv_penalty(train, alpha)
        model = LogisticRegression(featuresCol="z", regParam=lam, elasticNetParam=alpha,
                                   standardization=False, maxIter=100).fit(train)
        return model.transform(hold).select(F.lit(alpha).alias("alpha"), ID, p_one().alias("p_default"))

    with ThreadPoolExecutor(max_workers=2) as pool:
        outs = list(pool.map(one, (1.0, 0.0)))
    return outs[0].unionByName(outs[1])


def cv_penalty(train: DataFrame, alpha: float, grid=(0.1, 0.02, 0.004, 0.0008)) -> float:
    """The penalty with the lowest 10-fold cross-validated log-loss on training rows."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    lr = LogisticRegression(featuresCol="z", elasticNetParam=alpha, standardization=False, maxIter=100)
    params = ParamGridBuilder().addGrid(lr.regParam, list(grid)).build()
    cv = CrossValidator(estimator=lr, estimatorParamMaps=params, foldCol="fold", numFolds=10, parallelism=8,
                        evaluator=MulticlassClassificationEvaluator(metricName="logLoss"))
    model = cv.fit(train.withColumn("fold", F.col("fold").cast("int")))
    losses = list(model.avgMetrics)
    best = min(range(len(grid)), key=lambda i: (losses[i], -grid[i]))
    return float(grid[best])


def tree_features(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str], int]:
    """Applicants for a single tree, with dependents as a category: rows, feature columns and bins to use."""
    df = loans(spark, folder)
    data, cols = prepared(df.withColumn("dependents_level", F.coalesce(F.col("dependents").cast("string"), F.lit("NA"))))
    levels = StringIndexer(inputCol="dependents_level", outputCol="dep_idx", stringOrderType="alphabetAsc",
                           handleInvalid="keep").fit(data.filter(~F.col("holdout")))
    tcols = [c for c in cols if c not in ("dependents", "dependents_missing")] + ["dep_idx"]
    return levels.transform(data).drop("features"), tcols, max(64, len(levels.labels) + 1)


def classification_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-6 tree of default with dependents as a category; holdout class and probability."""
    data, cols, bins = tree_features(spark, folder)
    data = assemble(data, cols).cache()
    model = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=20, maxBins=bins, seed=42) \
        .fit(data.filter(~F.col("holdout")))
    return model.transform(data.filter(F.col("holdout"))).select(
        ID, p_one().alias("p_default"), (p_one() > 0.5).alias("predicted"))


def boosted_model(train: DataFrame, features_col: str = "features"):
    return GBTClassifier(featuresCol=features_col, maxIter=60, maxDepth=4, stepSize=0.1, seed=42).fit(train)


def boosted_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees of default (logistic loss); holdout probabilities."""
    data, _ = prepared(loans(spark, folder))
    data = data.cache()
    model = boosted_model(data.filter(~F.col("holdout")))
    return model.transform(data.filter(F.col("holdout"))).select(ID, p_one().alias("p_default"))


def source_importance(model, cols) -> list[tuple[str, float]]:
    """Impurity importances mapped back to source columns, normalized to sum 1."""
    imp = model.featureImportances.toArray()
    agg: dict[str, float] = {}
    for c, v in zip(cols, imp):
        agg[SOURCE_OF.get(c, c)] = agg.get(SOURCE_OF.get(c, c), 0.0) + float(v)
    total = sum(agg.values()) or 1.0
    return sorted(((k, v / total) for k, v in agg.items()), key=lambda kv: (-kv[1], kv[0]))


def impurity_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split-gain importance of each source feature of the boosted default model."""
    data, cols = prepared(loans(spark, folder))
    model = boosted_model(data.filter(~F.col("holdout")).cache())
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(source_importance(model, cols))]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def select_by_importance(spark: SparkSession, folder: str, cut: float = 0.05) -> DataFrame:
    """Keep features above the importance cut, refit, and compare holdout AUC."""
    data, cols = prepared(loans(spark, folder))
    data = data.cache()
    train, hold = data.filter(~F.col("holdout")), data.filter(F.col("holdout"))
    model = boosted_model(train)
    imp = source_importance(model, cols)
    kept = {f for f, v in imp if v > cut}
    auc_all = metrics.auc_value(model.transform(hold).withColumn("s", p_one()), "label", "s")
    kcols = [c for c in cols if SOURCE_OF.get(c, c) in kept]
    d2 = assemble(data.drop("features"), kcols, "features_kept")
    m2 = GBTClassifier(featuresCol="features_kept", maxIter=60, maxDepth=4, stepSize=0.1, seed=42) \
        .fit(d2.filter(~F.col("holdout")))
    auc_kept = metrics.auc_value(m2.transform(d2.filter(F.col("holdout"))).withColumn("s", p_one()), "label", "s")
    rows = [(f, v, f in kept, auc_all, auc_kept) for f, v in imp]
    return spark.createDataFrame(rows, "feature string, importance double, kept boolean, "
                                       "holdout_auc_all double, holdout_auc_kept double")


def out_of_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A default score for every applicant from the logit fitted without its fold."""
    data, _ = prepared(loans(spark, folder))
    data = data.withColumn("fold", F.pmod(hash_u32(42, F.col(ID)), F.lit(10)).cast("int")).cache()
    out = None
    for f in range(10):
        model = LogisticRegression(maxIter=100).fit(data.filter(F.col("fold") != f))
        s = model.transform(data.filter(F.col("fold") == f)).select(ID, "fold", p_one().alias("p_default"))
        out = s if out is None else out.unionByName(s)
    return out


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout deviance increase when one feature's values are cyclically shifted in hash order."""
    data, cols = prepared(loans(spark, folder))
    data = data.cache()
    train, hold = data.filter(~F.col("holdout")), data.filter(F.col("holdout"))
    model = RandomForestClassifier(numTrees=100, maxDepth=8, minInstancesPerNode=5, seed=42).fit(train)
    hold = hold.drop("features").withColumn("_h", hash_u32(42, F.col(ID)))
    ordered = with_position(hold, [F.col("_h"), F.col(ID)], position="_pos").cache()
    n = ordered.count()

    def deviance_of(frame):
        s = model.transform(assemble(frame, cols)).select(F.col("label").cast("int").alias("label"),
                                                           p_one().alias("score"))
        return s.agg(F.sum(metrics.deviance_term(F.col("label"), F.col("score")))).first()[0]

    base = deviance_of(ordered)
    rows = []
    for src in FEATURES:
        moved = [c for c in cols if SOURCE_OF[c] == src]
        donor = ordered.select((F.pmod(F.col("_pos"), F.lit(n)) + 1).alias("_pos"),
                               *[F.col(c).alias(f"_p_{c}") for c in moved])
        shifted = ordered.join(donor, "_pos")
        for c in moved:
            shifted = shifted.withColumn(c, F.col(f"_p_{c}"))
        perm = deviance_of(shifted)
        rows.append((src, base, perm, perm - base))
    return spark.createDataFrame(rows, "feature string, base_deviance double, permuted_deviance double, increase double")


def tree_cv_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated error of each pruning level of a default classification tree."""
    from augur.models.trees import classification_cv_table
    data, cols, bins = tree_features(spark, folder)
    data = data.withColumn("fold", F.pmod(hash_u32(42, F.col(ID)), F.lit(10)).cast("int"))
    return classification_cv_table(data, cols, max_depth=6, min_leaf=20, max_bins=bins)
