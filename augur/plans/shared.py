"""Jobs on the shared order, document and event tables: customer segments,
document quality and an hourly demand backtest."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorIndexer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.functions.hashing import hash_u32
from augur.functions.text import letter_words
from augur.models.common import assemble, p_one
from augur.models.trees import leaf_expr, read_tree
from augur.plans.customers import customer_value
from augur.tables import load


def customer_segment_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of customers from a depth-4 regression tree of spend (20 customers per leaf)."""
    cv = customer_value(load(spark, folder, "orders")).withColumnRenamed("o_custkey", "c_custkey")
    cust = load(spark, folder, "customer").select("c_custkey", "c_acctbal", "c_mktsegment")
    d = cv.join(cust, "c_custkey", "left").fillna({"c_mktsegment": "UNKNOWN"})
    d = StringIndexer(inputCol="c_mktsegment", outputCol="seg", stringOrderType="alphabetAsc").fit(d).transform(d)
    d = d.withColumn("c_acctbal", F.coalesce(F.col("c_acctbal"), F.lit(0.0)))
    feats = ["n_orders", "c_acctbal", "seg"]
    d = assemble(d, feats, "raw")
    n_seg = d.select("seg").distinct().count()
    d = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=max(n_seg, 2)).fit(d).transform(d) \
        .withColumn("label", F.col("spend")).cache()
    model = DecisionTreeRegressor(maxDepth=4, minInstancesPerNode=20, maxBins=max(64, n_seg), seed=42).fit(d)
    leaf = leaf_expr(read_tree(model), [F.col(c) for c in feats]).cast("int")
    out = d.withColumn("leaf", leaf)
    means = out.groupBy("leaf").agg(F.avg("spend").alias("fitted"))
    return out.join(means, "leaf").select("c_custkey", "leaf", "fitted")


def document_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality probability of unlabelled and holdout documents from text statistics."""
    docs = load(spark, folder, "documents")
    labels = load(spark, folder, "labels").select("doc_id", "quality")
    words = letter_words(F.coalesce(F.col("text"), F.lit("")))
    d = docs.select("doc_id", F.col("n_chars").cast("double"), F.coalesce(F.col("lang"), F.lit("unknown")).alias("lang"),
                    F.when(F.size(words) > 0, F.size(F.array_distinct(words)) / F.size(words)).otherwise(0.0)
                    .alias("distinct_share"))
    d = d.join(labels, "doc_id", "left") \
        .withColumn("holdout", F.col("quality").isNotNull() & (F.pmod(hash_u32(42, F.col("doc_id")), F.lit(5)) == 0)) \
        .withColumn("label", F.col("quality").cast("double"))
    train = d.filter(F.col("quality").isNotNull() & ~F.col("holdout"))
    levels = StringIndexer(inputCol="lang", outputCol="lang_idx", handleInvalid="keep", stringOrderType="alphabetAsc").fit(train)
    d = assemble(levels.transform(d), ["n_chars", "distinct_share", "lang_idx"]).cache()
    model = GBTClassifier(maxIter=40, maxDepth=3, stepSize=0.1, maxBins=max(32, len(levels.labels) + 1), seed=42) \
        .fit(d.filter(F.col("quality").isNotNull() & ~F.col("holdout")))
    return model.transform(d.filter(F.col("quality").isNull() | F.col("holdout"))) \
        .select("doc_id", p_one().alias("p_quality"), "holdout")


def hourly_demand_backtest(spark: SparkSession, folder: str, window_days: int = 7) -> DataFrame:
    """Walk-forward backtest of an hour-of-day mean model on hourly event counts."""
    ev = load(spark, folder, "events").select(F.date_trunc("hour", "ts").alias("h"))
    counts = ev.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("h").alias("a"), F.max("h").alias("b"))
    # every hour from the first to the last: a series bounded by the time span, not the rows
    hours = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("h"))
    series = hours.join(counts, "h", "left").fillna({"n": 0}) \
        .select(F.to_date("h").alias("day"), F.hour("h").alias("hour"), F.col("n").cast("double"))
    days = series.select("day").distinct().withColumn("g", F.row_number().over(Window.orderBy("day")))
    s = series.join(days, "day").withColumn("dn", F.unix_date("day"))
    w = Window.partitionBy("hour").orderBy("dn").rangeBetween(-window_days, -1)
    pred = s.withColumn("pred", F.avg("n").over(w)).filter((F.col("g") > window_days) & F.col("pred").isNotNull())
    per = pred.groupBy("day").agg(F.count(F.lit(1)).alias("n_hours"),
                                  F.sqrt(F.avg((F.col("n") - F.col("pred")) ** 2)).alias("rmse"))
    tot = per.agg(F.sum("n_hours").alias("n_hours"), F.avg("rmse").alias("rmse")) \
        .select(F.lit(None).cast("date").alias("day"), "n_hours", "rmse")
    return per.unionByName(tot)


HOURLY_DEMAND_BACKTEST_SQL = """
WITH c AS (SELECT date_trunc('hour', ts) AS h, count(*) AS n FROM events GROUP BY 1),
s AS (SELECT unnest(generate_series((SELECT min(h) FROM c), (SELECT max(h) FROM c), INTERVAL 1 HOUR)) AS h),
x AS (SELECT s.h::DATE AS day, hour(s.h) AS hour, coalesce(c.n, 0)::DOUBLE AS n FROM s LEFT JOIN c USING (h)),
g AS (SELECT day, row_number() OVER (ORDER BY day) AS g FROM (SELECT DISTINCT day FROM x)),
p AS (SELECT x.*, g.g, avg(n) OVER (PARTITION BY hour ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS pred
      FROM x JOIN g USING (day)),
d AS (SELECT day, count(*) AS n_hours, sqrt(avg((n - pred) * (n - pred))) AS rmse FROM p WHERE g > 7 AND pred IS NOT NULL GROUP BY day)
SELECT * FROM d UNION ALL SELECT NULL, sum(n_hours), avg(rmse) FROM d
"""
