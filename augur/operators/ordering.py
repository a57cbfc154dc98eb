"""Global order without a single-partition window.

A window without ``partitionBy`` sends every row to one task. Here the rows are
range-partitioned on the full sort key by Spark's own sampler, the bucket of
each row is pinned by a reliable checkpoint (so that recomputation after an
executor loss cannot move a row to another bucket), each bucket is numbered
with an ordinary window, and per-bucket totals -- one row per bucket, a bounded
table -- give the offsets, which are broadcast back. Exact ordinals, positional
slices, running totals and every curve rest on this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from augur.session import reliable_checkpoint

_BUCKET = "_bucket"


def _n_buckets(df: DataFrame, n_buckets: int | None) -> int:
    if n_buckets:
        return n_buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def with_position(df: DataFrame, order: Sequence[Column], position: str = "position",
                  running: dict[str, Column] | None = None,
                  n_buckets: int | None = None) -> DataFrame:
    """Add ``position`` (1..n in ``order``) and running sums over that order.

    ``order`` must be a total order (end it with a unique id). ``running`` maps
    output names to value expressions whose cumulative sum, over this row and
    all before it, is added.
    """
    running = running or {}
    staged = df
    for name, expr in running.items():
        staged = staged.withColumn(f"_val_{name}", expr.cast("double"))
    staged = staged.repartitionByRange(_n_buckets(df, n_buckets), *order) \
        .withColumn(_BUCKET, F.spark_partition_id())
    staged = reliable_checkpoint(staged)

    w = Window.partitionBy(_BUCKET).orderBy(*order)
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_local_pos", F.row_number().over(w))
    for name in running:
        local = local.withColumn(f"_local_{name}", F.sum(f"_val_{name}").over(cum))

    # One row per bucket: a table whose size is the bucket count, not the data.
    aggs = [F.count(F.lit(1)).alias("_cnt")] + [
        F.sum(f"_val_{name}").alias(f"_tot_{name}") for name in running]
    totals = staged.groupBy(_BUCKET).agg(*aggs)
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _BUCKET,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_pos"),
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0.0)).alias(f"_off_{name}")
          for name in running])

    out = local.join(F.broadcast(offsets), _BUCKET)
    out = out.withColumn(position, (F.col("_off_pos") + F.col("_local_pos")).cast("long"))
    for name in running:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_local_{name}"))
    drop = [_BUCKET, "_local_pos", "_off_pos"] + [
        c for name in running for c in (f"_val_{name}", f"_local_{name}", f"_off_{name}")]
    return out.drop(*drop)


def row_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """Number rows from 1 in a total order."""
    return with_position(df, order, position=name)


def running_total(df: DataFrame, order: Sequence[Column], value: Column,
                  name: str = "cum", position: str = "position") -> DataFrame:
    """Cumulative sum of ``value`` in ``order`` with the row position."""
    return with_position(df, order, position=position, running={name: value})


#: Slices ending at or before this position are cut with a distributed top-k.
TOP_K_SLICE_LIMIT = 100_000


def slice_rows(df: DataFrame, order: Sequence[Column], first: int, last: int,
               position: str = "position") -> DataFrame:
    """Rows whose 1-based position in ``order`` lies in ``[first, last]``.

    A slice near the head is a top-k: each partition keeps its best ``last``
    rows and only those are merged, so the bounded set may be numbered in one
    task. Deeper slices number the whole table with :func:`with_position`.
    """
    if last <= TOP_K_SLICE_LIMIT:
        head = df.orderBy(*order).limit(last)
        numbered = head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))
        return numbered.filter(F.col(position) >= first)
    return with_position(df, order, position=position) \
        .filter(F.col(position).between(first, last))


def with_group_position(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                        position: str = "position", running: dict[str, Column] | None = None,
                        n_buckets: int | None = None) -> DataFrame:
    """Like :func:`with_position`, restarted in each group.

    One distributed order over ``(groups, order)``; a group's offset is the
    total of all earlier groups, read from a table with one row per group.
    """
    running = running or {}
    groups = list(groups)
    full = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    pos = with_position(df, full, position="_gpos", running={f"_g_{k}": v for k, v in running.items()},
                        n_buckets=n_buckets)
    firsts = pos.groupBy(*groups).agg(
        F.min("_gpos").alias("_gfirst"),
        *[F.min_by(F.col(f"_g_{k}") - v.cast("double"), F.col("_gpos")).alias(f"_gbase_{k}")
          for k, v in running.items()])
    out = pos.join(firsts, groups)
    out = out.withColumn(position, F.col("_gpos") - F.col("_gfirst") + 1)
    for k in running:
        out = out.withColumn(k, F.col(f"_g_{k}") - F.col(f"_gbase_{k}"))
    return out.drop("_gpos", "_gfirst", *[f"_g_{k}" for k in running],
                    *[f"_gbase_{k}" for k in running])
