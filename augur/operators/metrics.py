"""Evaluation of scored tables ``(group..., label, score)``.

All evaluators take optional group columns (a method, a setting, a fold), so
one job evaluates many models. Curves are built from counts per distinct
score, ordered with a distributed running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from augur.operators.ordering import with_group_position

#: Shrinkage of probabilities before taking logs: p -> (1 - w) p + w / 2.
DEVIANCE_SHRINK = 1e-7


def shrunk(p: Column, w: float = DEVIANCE_SHRINK) -> Column:
    return (1 - w) * p + w / 2


def deviance_term(label: Column, p: Column) -> Column:
    """-2 log of the shrunk probability of the true class."""
    q = shrunk(p)
    return -2 * F.log(F.when(label == 1, q).otherwise(1 - q))


def binary_loss_at_cutoff(scored: DataFrame, groups: Sequence[str], label: str = "label",
                          score: str = "score", cutoff: float = 0.5) -> DataFrame:
    """Confusion counts, error, accuracy and deviance; positive when score > cutoff."""
    y, s = F.col(label), F.col(score)
    pred = s > F.lit(cutoff)
    return scored.groupBy(*groups).agg(
        F.count_if(~pred & (y == 0)).alias("tn"), F.count_if(pred & (y == 0)).alias("fp"),
        F.count_if(~pred & (y == 1)).alias("fn"), F.count_if(pred & (y == 1)).alias("tp"),
        F.count(F.lit(1)).alias("_n"), F.sum(deviance_term(y, s)).alias("deviance")) \
        .select(*groups, "tn", "fp", "fn", "tp",
                ((F.col("fp") + F.col("fn")) / F.col("_n")).alias("error"),
                ((F.col("tp") + F.col("tn")) / F.col("_n")).alias("accuracy"), "deviance")


def expected_value(counts: DataFrame, groups: Sequence[str], tn: float, fp: float, fn: float,
                   tp: float) -> DataFrame:
    """Profit of acting at a cutoff: the four counts weighted by a cost-benefit matrix."""
    return counts.select(*groups, (F.col("tn") * tn + F.col("fp") * fp + F.col("fn") * fn +
                                   F.col("tp") * tp).cast("double").alias("profit"))


def _grouped(scored: DataFrame, groups: Sequence[str]):
    """A constant group when none is given, so every evaluator is grouped."""
    if groups:
        return scored, list(groups), []
    return scored.withColumn("_all", F.lit(0)), ["_all"], ["_all"]


def _score_counts(scored, groups, label, score):
    return scored.groupBy(*groups, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("_pos"),
        F.count_if(F.col(label) != 1).cast("double").alias("_neg"))


def cutoff_curves(scored: DataFrame, groups: Sequence[str], label: str = "label",
                  score: str = "score") -> DataFrame:
    """ROC, precision, accuracy, rate of positive predictions and lift at every distinct score.

    A cutoff includes its own score (positive when score >= cutoff). The first
    point of each group is the cutoff +infinity, where nothing is targeted.
    """
    scored, groups, extra = _grouped(scored, groups)
    counts = _score_counts(scored, groups, label, score)
    cum = with_group_position(counts, groups, [F.col("_s").desc()], position="_i",
                              running={"tp": F.col("_pos"), "fp": F.col("_neg")})
    totals = counts.groupBy(*groups).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    start = totals.select(*groups, F.lit(float("inf")).alias("_s"), F.lit(0.0).alias("tp"),
                          F.lit(0.0).alias("fp"), "_P", "_N")
    pts = cum.join(totals, groups).select(*groups, "_s", "tp", "fp", "_P", "_N").unionByName(start)
    tot = F.col("_P") + F.col("_N")
    targeted = F.col("tp") + F.col("fp")
    tpr = F.col("tp") / F.col("_P")
    rpp = targeted / tot
    return pts.select(
        *groups, F.col("_s").alias("cutoff"), F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"), tpr.alias("tpr"), (F.col("fp") / F.col("_N")).alias("fpr"),
        F.when(targeted > 0, F.col("tp") / targeted).alias("precision"),
        ((F.col("tp") + F.col("_N") - F.col("fp")) / tot).alias("accuracy"),
        rpp.alias("rpp"), F.when(rpp > 0, tpr / rpp).alias("lift")).drop(*extra)


def auc(scored: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Area under ROC: share of (positive, negative) pairs ordered right, ties half."""
    scored, groups, extra = _grouped(scored, groups)
    counts = _score_counts(scored, groups, label, score)
    cum = with_group_position(counts, groups, [F.col("_s").asc()], position="_i",
                              running={"_neg_upto": F.col("_neg")})
    part = cum.select(*groups, (F.col("_pos") * (F.col("_neg_upto") - 0.5 * F.col("_neg"))).alias("_w"),
                      "_pos", "_neg")
    agg = part.groupBy(*groups).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
                                    F.sum("_w").alias("_W"))
    return agg.select(*groups, F.col("_P").cast("long").alias("n_pos"), F.col("_N").cast("long").alias("n_neg"),
                      F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                             F.col("_W") / (F.col("_P") * F.col("_N"))).alias("auc")).drop(*extra)


def regression_error(scored: DataFrame, groups: Sequence[str], actual: str = "actual",
                     prediction: str = "prediction") -> DataFrame:
    """n, SSE, MSE, RMSE and R squared per group."""
    e = F.col(actual) - F.col(prediction)
    agg = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("sse"),
        F.sum(F.col(actual)).alias("_sy"), F.sum(F.col(actual) * F.col(actual)).alias("_syy"))
    sst = F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("n")
    return agg.select(*groups, "n", "sse", (F.col("sse") / F.col("n")).alias("mse"),
                      F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                      F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def rmse(df: DataFrame, actual: Column, prediction: Column) -> float:
    """Root mean squared error as a number (one aggregate)."""
    return df.agg(F.sqrt(F.avg((actual - prediction) ** 2))).first()[0]


def auc_value(df: DataFrame, label: str, score: str) -> float | None:
    """AUC of one scored table as a number."""
    return auc(df.select(F.col(label).cast("int").alias("label"), F.col(score).alias("score")), []) \
        .first()["auc"]


def multiclass_confusion(pred: DataFrame, classes: Sequence[str], actual: str = "actual",
                         predicted: str = "predicted") -> DataFrame:
    """K x K counts (all cells), per-class error and the total error.

    Rows with predicted null carry a class's row count and error; the row with
    both null carries the total.
    """
    cls = F.array(*[F.lit(c) for c in classes])
    counts = pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = pred.limit(0).sparkSession.range(1).select(F.explode(cls).alias("actual")) \
        .select("actual", F.explode(cls).alias("predicted"))
    cells = grid.join(counts, ["actual", "predicted"], "left") \
        .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                F.lit(None).cast("double").alias("class_error"))
    per = pred.groupBy(F.col(actual).alias("actual")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(predicted) != F.col(actual)).cast("double")).alias("class_error"))
    per = per.select("actual", F.lit(None).cast("string").alias("predicted"), "n", "class_error")
    tot = pred.agg(F.count(F.lit(1)).alias("n"),
                   F.avg((F.col(predicted) != F.col(actual)).cast("double")).alias("class_error")) \
        .select(F.lit(None).cast("string").alias("actual"), F.lit(None).cast("string").alias("predicted"),
                "n", "class_error")
    return cells.unionByName(per).unionByName(tot)
