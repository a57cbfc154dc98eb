"""Mixing sources to target weights along a curriculum.

Each source has a weight that changes linearly over training. Its integral says
how many words of the source are due by any time; inverting it gives every
document its training position. Documents of a source are taken in hashed order,
again from the start when the target exceeds the source. A large source is split
into slices by hash, whose totals give each slice its starting point, so no task
sees a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.session import reliable_checkpoint
from augur.tables import load


@dataclass(frozen=True)
class Weight:
    """A source's mean weight, and its rise from ``1 - rise`` to ``1 + rise`` times that (-1 to 1)."""

    mean: float
    rise: float = 0.0


#: Weights of the sources in code-point order, repeating; heavy sources fade and light ones grow.
WEIGHTS = (Weight(5, -0.5), Weight(2), Weight(1, 0.5))


def words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[Weight] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` and ``rise`` to a table with one row per ``source`` and its ``source_size``.

    The targets share ``share`` times all sizes by weight. None exceeds ``most``
    times its source; the excess goes to the others by weight. Sorted by cap per
    weight, the capped sources come first, so running totals find the level.
    """
    everything = Window.partitionBy()
    ordinal = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    means = F.array(*[F.lit(float(w.mean)) for w in weights])
    rises = F.array(*[F.lit(float(w.rise)) for w in weights])
    due = sizes.withColumn("_n", ordinal).withColumn("_weight", F.element_at(means, F.col("_n"))) \
        .withColumn("rise", F.element_at(rises, F.col("_n"))) \
        .withColumn("_cap", most * F.col("source_size")) \
        .withColumn("_total", share * F.sum("source_size").over(everything)) \
        .withColumn("_weights", F.sum("_weight").over(everything))
    before = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = left / (F.col("_weights") - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    due = due.withColumn("_level", level).withColumn("_capped", F.col("_cap") <= F.col("_level") * F.col("_weight"))
    # The level of the first source that is not capped holds for all of those.
    final = F.max(F.when(~F.col("_capped"), F.col("_level"))).over(everything)
    return due.withColumn("_final", final) \
        .withColumn("target", F.when(F.col("_capped"), F.col("_cap")).otherwise(F.col("_final") * F.col("_weight"))) \
        .select("source", "source_size", "target", "rise")


def _time(share: Column, rise: Column) -> Column:
    """When a linear weight has delivered ``share`` of its words; shares beyond 1 are never due."""
    slope = F.sqrt((1 - rise) * (1 - rise) + 4 * rise * share)
    return F.when((share >= 1) | (rise == 0), share).otherwise(2 * share / ((1 - rise) + slope))


#: Columns that the mix adds to the documents.
ADDED = ("source_size", "target", "taken", "passes")


def _placed(docs: DataFrame, weights: Sequence[Weight] = WEIGHTS, share: float = 1.5, most: float = 2.0,
            slices: int = 1024) -> DataFrame:
    """``docs`` (``row``, ``doc_id``, ``source``, ``size``) with the columns of the mix, ``_order`` within their source and ``_first`` position."""
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    order = F.xxhash64(F.col("doc_id"), F.lit("training order"))
    keyed = docs.withColumns({"_source": F.struct("source"), "_size": size,
                                           "_order": order}) \
        .withColumn("_slice", F.pmod(F.shiftrightunsigned("_order", 40), F.lit(slices)))
    # A table of sources times slices, however many documents there are.
    totals = reliable_checkpoint(keyed.groupBy("_source", "_slice").agg(F.sum("_size").alias("_sum")))
    sources = source_targets(totals.groupBy(F.col("_source.source").alias("source"))
                             .agg(F.sum("_sum").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_source", "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")) \
        .join(sources.select(F.struct("source").alias("_source"), "source_size", "target", "rise"), "_source")
    within = Window.partitionBy("_source", "_slice").orderBy("_order", "doc_id", "_size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.join(starts, ["_source", "_slice"]) \
        .withColumn("_at", F.col("_start") + F.coalesce(F.sum("_size").over(within), F.lit(0)))

    def taken(n: int) -> Column:
        begin = F.col("_at") + n * F.col("source_size")
        return F.struct(F.greatest(F.lit(0), F.least("_size", F.round("target").cast("long") - begin)).alias("words"),
                        _time(F.try_divide(begin, F.col("target")), F.col("rise")).alias("position"))

    every = F.array(*[taken(n) for n in range(math.ceil(most))])
    # Sources without words have no times; their documents come last, spread by hash.
    first = F.when(F.col("target") > 0, _time(F.try_divide(F.col("_at"), F.col("target")), F.col("rise"))) \
        .otherwise(2 + F.pmod("_order", F.lit(1 << 20)) / (1 << 20))
    placed = placed.withColumns({"passes": F.when(F.col("target") > 0, F.filter(every, lambda x: x["words"] > 0))
                                 .otherwise(F.filter(every, lambda x: F.lit(False))), "_first": first})
    total = F.aggregate("passes", F.lit(0).cast("long"), lambda sum_, x: sum_ + x["words"])
    return placed.withColumn("taken", total)


def _in_order(rows: DataFrame, position: str) -> DataFrame:
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(partitions, position, "_order").sortWithinPartitions(position, "_order")


def training_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` in training order, once for each time they are taken.

    The last document of a source is taken whole if at least half of it is due.
    Documents without words, null texts among them, are not taken. ``options`` are
    those of :func:`mix`, as is the treatment of null sources, repeated rows, empty
    tables and further columns.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", words(F.col(text_col)).alias("size"))
    taken = _placed(rows, **options).withColumn("_pass", F.explode("passes")) \
        .filter(F.col("_pass.words") * 2 >= F.col("size")).withColumn("_position", F.col("_pass.position"))
    return _in_order(taken.select("row", "_position", "_order"), "_position").select("row.*")


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size", **options) -> DataFrame:
    """Give every document its training positions, in training order.

    Adds ``source_size``, ``target`` (its source's), ``taken`` (words of the
    document in the mix, repeats counted) and ``passes``: for each time that it
    is taken its ``words`` and ``position`` from 0 to 1. Only the last document
    of a source can be taken in part, so each source meets its target to a word.

    ``options``: ``weights``, the ``share`` of all words to take, how often a
    source may be repeated at ``most``, and ``slices`` of a source.

    A null source is one of its own, the last; a null size counts as 0. Repeated
    rows are documents of their own. Columns with the names of the added ones are
    replaced; others may have any name. No rows give no rows.
    """
    kept = [c for c in docs.columns if c not in ADDED]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.col(size_col).alias("size"))
    return _in_order(_placed(rows, **options), "_first").select(*[F.col("row")[c].alias(c) for c in kept], *ADDED)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the default mix takes, in training order."""
    docs = load(spark, folder, "documents")
    sized = reliable_checkpoint(docs.select("doc_id", "source", words(F.col("text")).alias("size")))
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken", "source", "passes")
