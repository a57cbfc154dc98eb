"""Combining tables: attaching columns by key, stacking rows, and the rows
inside or outside an index set.

All three are joins or unions that Spark plans as hash-partitioned shuffles
(or broadcasts, when AQE measures one side as small); nothing is matched by
position, so the result does not depend on how either input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bind_columns(rows: DataFrame, attached: DataFrame, key: str, side: str = "side") -> DataFrame:
    """Attach the columns of ``attached`` to ``rows`` by ``key``, keeping unmatched ids.

    A full outer join on the key; ``side`` says where each id was found:
    ``both``, ``rows_only`` or ``attached_only``. Keys that are null on either
    side never match and are reported on their own side.
    """
    r = rows.withColumn("_in_rows", F.lit(True))
    a = attached.withColumnRenamed(key, "_attached_key").withColumn("_in_attached", F.lit(True))
    j = r.join(a, r[key] == a["_attached_key"], "full_outer")
    where = (F.when(F.col("_in_rows") & F.col("_in_attached"), F.lit("both"))
             .when(F.col("_in_rows"), F.lit("rows_only"))
             .otherwise(F.lit("attached_only")))
    return j.withColumn(key, F.coalesce(F.col(key), F.col("_attached_key"))) \
        .withColumn(side, where).drop("_attached_key", "_in_rows", "_in_attached")


def bind_rows(parts: Sequence[DataFrame], part_names: Sequence[str], part: str = "part") -> DataFrame:
    """Stack tables by column name; columns missing from a part are null there.

    Each row keeps the name of the part it came from, so the stacked table can
    be split back exactly by filtering on ``part``.
    """
    if len(parts) != len(part_names) or not parts:
        raise ValueError("one name is needed per part")
    tagged = [p.withColumn(part, F.lit(n)) for p, n in zip(parts, part_names)]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def complement_rows(rows: DataFrame, index: DataFrame, key: str, inside: str = "inside") -> DataFrame:
    """All rows of ``rows``, flagged by whether their key is in the ``index`` set.

    The rows in the set and the rest (a semi and an anti join) come from one
    left join against the distinct index keys, so the index is computed once,
    repeated keys in the index never multiply rows, and repeated rows in
    ``rows`` are kept as they are. A null key is never in the set.
    """
    keys = index.select(F.col(key).alias("_index_key")).dropDuplicates().withColumn("_in_index", F.lit(True))
    j = rows.join(keys, rows[key] == keys["_index_key"], "left")
    return j.select(*[rows[c] for c in rows.columns], F.coalesce(F.col("_in_index"), F.lit(False)).alias(inside))
