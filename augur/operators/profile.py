"""Profiling: summaries, frequencies, exact quantiles, histograms, correlations.

Every profile is one or two aggregates whatever the width of the table:
columns are unpivoted to long ``(column, value)`` rows so that one grouped
aggregate covers all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from augur.operators.ordering import with_position


def to_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
            name: str = "column", value: str = "value", cast: str = "double") -> DataFrame:
    """Unpivot ``columns`` into ``(keep..., name, value)`` rows."""
    return df.select(*keep, *[F.col(c).cast(cast).alias(c) for c in columns]) \
        .unpivot(list(keep), list(columns), name, value)


def exact_quantiles(long: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    tiebreak: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles ``(groups..., p, quantile)`` of non-null values.

    The quantile at ``p`` lies at 0-based position ``p * (n - 1)`` of the sorted
    values. Values are sorted once by a distributed range sort, so no group is
    ever gathered into memory; only the order statistics that are needed are
    looked up, by a join with a table of ``groups x probs`` target positions.
    ``tiebreak`` columns make the order total (e.g. a row id).
    """
    groups = list(groups)
    rows = long.filter(F.col(value).isNotNull()).select(*groups, *tiebreak, F.col(value).cast("double").alias("_v"))
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col("_v")] + [F.col(t) for t in tiebreak]
    pos = with_position(rows, order, position="_pos")
    bounds = pos.groupBy(*groups).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    probs_col = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    targets = bounds.select(*groups, "_first", "_n", probs_col) \
        .withColumn("_h", F.col("p") * (F.col("_n") - 1)) \
        .withColumn("_lo", F.floor("_h").cast("long")) \
        .withColumn("_hi", F.ceil("_h").cast("long")) \
        .withColumn("_frac", F.col("_h") - F.col("_lo"))
    wanted = targets.select(*groups, "p", "_frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), (F.col("_first") + F.col("_lo")).alias("_pos")),
        F.struct(F.lit("hi").alias("side"), (F.col("_first") + F.col("_hi")).alias("_pos")))).alias("t")) \
        .select(*groups, "p", "_frac", "t.side", "t._pos")
    keyed = [F.col(g).eqNullSafe(F.col(f"_w_{g}")) for g in groups]
    w = wanted.select(*[F.col(g).alias(f"_w_{g}") for g in groups], "p", "_frac", "side", "_pos")
    cond = [pos["_pos"] == w["_pos"]] + keyed
    hit = pos.select(*groups, "_pos", "_v").join(w, cond) \
        .groupBy(*groups, "p").agg(
            F.max("_frac").alias("_frac"),
            F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("_vlo"),
            F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("_vhi"))
    return hit.select(*groups, "p",
                      (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("quantile"))


def column_summary(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Per column: n, n_null, min, q1, median, q3, mean, sd, max (doubles)."""
    long = to_long(df, columns, keep=[id_col])
    stats = long.groupBy("column").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("min"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.max("value").alias("max"))
    q = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75], tiebreak=[id_col])
    qw = q.groupBy("column").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"))
    out = stats.join(qw, "column", "left")
    return out.select("column", "n", "n_null", "min", "q1", "median", "q3", "mean",
                      F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "max")


def value_counts(df: DataFrame, col: Column, name: str = "level") -> DataFrame:
    """Rows per level (null included), share of all rows and the mode.

    The mode is the most frequent non-null level, ties to the smallest level.
    The row total and the mode are scalars of one aggregate each.
    """
    counts = df.groupBy(col.alias(name)).agg(F.count(F.lit(1)).alias("n"))
    total = df.count()
    mode = counts.filter(F.col(name).isNotNull()) \
        .agg(F.min_by(F.col(name), F.struct(-F.col("n"), F.col(name)))).first()[0]
    is_mode = (F.col(name) == F.lit(mode)) if mode is not None else F.lit(False)
    return counts.select(name, "n", (F.col("n") / F.lit(total)).alias("share"),
                         F.coalesce(is_mode, F.lit(False)).alias("is_mode"))


def level_grid(df: DataFrame, a: str, b: str) -> DataFrame:
    """Every pair of a present level of ``a`` and a present level of ``b``.

    Built by exploding the two level lists of one aggregate row, so its size
    is the product of the level counts and no table is joined to itself.
    """
    levels = df.agg(F.collect_set(a).alias("_a"), F.collect_set(b).alias("_b"))
    return levels.select(F.explode("_a").alias(a), "_b").select(a, F.explode("_b").alias(b))


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """Two-way counts with zero cells filled."""
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    return level_grid(df, a, b).join(counts, [a, b], "left") \
        .select(a, b, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def equal_width_histogram(df: DataFrame, value: Column, lower: float, width: float, n_bins: int,
                          group: Column | None = None, group_name: str = "grp") -> DataFrame:
    """Right-closed bins ``(lower + width*(b-1), lower + width*b]``; the lower edge joins bin 1.

    Values above the last edge fall in the last bin; every bin appears.
    """
    b = F.least(F.greatest(F.ceil((value - F.lit(lower)) / F.lit(width)), F.lit(1)), F.lit(n_bins)).cast("int")
    g = group if group is not None else F.lit("all")
    counts = df.filter(value.isNotNull()).groupBy(g.alias(group_name), b.alias("bin")) \
        .agg(F.count(F.lit(1)).alias("n"))
    groups = df.select(g.alias(group_name)).distinct()
    grid = groups.select(group_name, F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    return grid.join(counts, [group_name, "bin"], "left").select(
        group_name, "bin",
        (F.lit(lower) + F.lit(width) * (F.col("bin") - 1)).alias("lower"),
        (F.lit(lower) + F.lit(width) * F.col("bin")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def box_stats(df: DataFrame, group: str, value: str, id_col: str) -> DataFrame:
    """Quartiles, Tukey whiskers (1.5 IQR) and outlier count per group."""
    rows = df.filter(F.col(value).isNotNull()).select(group, id_col, F.col(value).cast("double").alias("v"))
    q = exact_quantiles(rows, [group], "v", [0.25, 0.5, 0.75], tiebreak=[id_col]) \
        .groupBy(group).agg(
            F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
            F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
            F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
        .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = rows.join(q.select(group, "_lo", "_hi"), group)
    w = j.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"))
    out = q.join(w, group)
    outl = j.join(w.select(group, "lower_whisker", "upper_whisker"), group) \
        .groupBy(group).agg(F.count_if((F.col("v") < F.col("lower_whisker")) |
                                       (F.col("v") > F.col("upper_whisker"))).alias("n_outliers"))
    return out.join(outl, group).select(group, "n", "q1", "median", "q3", "lower_whisker",
                                        "upper_whisker", "n_outliers")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r and pairwise row count for every ordered pair of columns, in one pass."""
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs.append(F.count_if(both).alias(f"n__{i}__{columns.index(b)}"))
            aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r__{i}__{columns.index(b)}"))
            pairs.append((i, columns.index(b)))
    one = df.agg(*aggs)
    structs = []
    for i, j in pairs:
        for x, y in {(i, j), (j, i)}:
            r = F.col(f"r__{i}__{j}")
            structs.append(F.struct(F.lit(columns[x]).alias("col_a"), F.lit(columns[y]).alias("col_b"),
                                    F.col(f"n__{i}__{j}").alias("n"),
                                    F.when(~F.isnan(r), r).alias("r")))
    return one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def mean_with_error(df: DataFrame, group: Column, value: Column, group_name: str) -> DataFrame:
    """Per group: n, mean and standard error (sample sd / sqrt(n), null when n < 2)."""
    return df.filter(value.isNotNull()).groupBy(group.alias(group_name)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
        (F.stddev_samp(value) / F.sqrt(F.count(F.lit(1)))).alias("_se")) \
        .select(group_name, "n", "mean", F.when(F.col("n") >= 2, F.col("_se")).alias("se"))
