"""Largest inner products by multiprobe p-stable hashing.

Vectors are lengthened by one component to the same norm, so that the largest
inner product is the smallest distance. Each table cuts a few random projections
into cells. A query visits the cells in the order in which they are likely to
hold its neighbours, which are known to lie around a scaled copy of it. How many
cells are visited is set by exact searches in a bounded sample. Vectors and
queries meet as blocks, so a task multiplies matrices and never lists pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.llm.words import mixed
from augur.session import reliable_checkpoint
from augur.tables import load

#: Cells of a projection, one standard deviation wide but for the open ones at both ends.
CELLS = 7
#: Vectors in a block.
BLOCK = 2048
_MOST_PROBES = 4096


@dataclass(frozen=True)
class Index:
    """``planes``: tables x projections x components; ``offsets`` shift their cells."""

    planes: np.ndarray
    offsets: np.ndarray
    norm: float
    cosine: float = 0.5
    probes: int = 1

    @staticmethod
    def draw(size: int, norm: float, projections: int, tables: int) -> Index:
        rng = np.random.Generator(np.random.PCG64(9))
        return Index(rng.standard_normal((tables, projections, size + 1)), rng.random((tables, projections)), norm)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of every vector in each table."""
        rest = np.sqrt(np.maximum(self.norm ** 2 - (vectors ** 2).sum(axis=1), 0))
        places = np.einsum("tpc,nc->ntp", self.planes, np.column_stack([vectors, rest])) / self.norm + self.offsets
        return self._keys(np.clip(np.floor(places) + CELLS // 2, 0, CELLS - 1).astype(np.uint64))

    @staticmethod
    def _keys(cells: np.ndarray) -> np.ndarray:
        keys = np.broadcast_to(np.arange(cells.shape[1], dtype=np.uint64), cells.shape[:2]).copy()
        for n in range(cells.shape[2]):
            keys = mixed(keys * np.uint64(CELLS + 1) + cells[:, :, n] + np.uint64(1))
        return keys.astype(np.int64)

    def visits(self, queries: np.ndarray, most: int | None = None) -> np.ndarray:
        """Buckets to visit, likeliest first: queries x tables x probes.

        Adding one projection at a time and keeping the likeliest cells gives the
        exact order, since the probabilities multiply.
        """
        n, (tables, projections, _) = len(queries), self.planes.shape
        towards = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        centre = self.cosine * np.einsum("tpc,nc->ntp", self.planes[:, :, :-1], towards) + self.offsets
        spread = math.sqrt(max(1 - self.cosine ** 2, 1e-3))
        edges = np.array([-np.inf, *np.arange(1 - CELLS // 2, CELLS // 2 + 1), np.inf])
        below = 1 / (1 + np.exp(np.clip(-1.702 * (edges - centre[..., None]) / spread, -50, 50)))
        unlikely = -np.log(np.maximum(np.diff(below, axis=-1), 1e-15))
        cost, cells = np.zeros((n, tables, 1)), np.zeros((n, tables, 1, 0), np.uint64)
        for p in range(projections):
            cost = (cost[..., None] + unlikely[:, :, p, None, :]).reshape(n, tables, -1)
            order = np.argsort(cost, axis=-1, kind="stable")[..., :most or self.probes]
            cost = np.take_along_axis(cost, order, -1)
            before = np.take_along_axis(cells, (order // CELLS)[..., None], 2)
            cells = np.concatenate([before, (order % CELLS)[..., None].astype(np.uint64)], axis=-1)
        flat = cells.transpose(0, 2, 1, 3).reshape(n * cells.shape[2], tables, projections)
        return self._keys(flat).reshape(n, cells.shape[2], tables).transpose(0, 2, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _blocks(rows: DataFrame, index: Index, probing: bool) -> DataFrame:
    """Rows ``id``, ``vector`` as blocks of ``ids`` and ``vectors`` (packed) in each of their buckets.

    Rebalancing splits the partitions of crowded buckets.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                vectors = _matrix(part.column("vector"))
                buckets = (index.visits(vectors) if probing else index.buckets(vectors)).reshape(len(part), -1)
                row = np.repeat(np.arange(len(part)), buckets.shape[1])
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(buckets.ravel()), *taken.columns], ["bucket", "id", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            cuts = np.flatnonzero(np.diff(buckets)) + 1
            out = [(int(buckets[part[0]]), ids[part].tobytes(), vectors[part].tobytes())
                   for run in np.split(np.arange(len(ids)), cuts) for part in np.split(run, range(BLOCK, len(run), BLOCK))
                   if len(part)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                pa.int64(), pa.binary(), pa.binary()), strict=True)], ["bucket", "ids", "vectors"])

    dealt = rows.select("id", "vector").mapInArrow(deal, "bucket long, id long, vector array<double>")
    return dealt.hint("rebalance", "bucket").sortWithinPartitions("bucket") \
        .mapInArrow(pack, "bucket long, ids binary, vectors binary")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores, ties to the smaller id, each id once."""
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    fresh = np.sort(np.unique(ids, return_index=True)[1])[:k]
    return scores[fresh], ids[fresh]


def _search(vectors: DataFrame, queries: DataFrame, index: Index, k: int) -> DataFrame:
    """The best ``k`` of the visited vectors for each query: ``query_id``, ``ids``, ``scores``."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for own, packed, query_ids, asked in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, query_ids = np.frombuffer(own, np.int64), np.frombuffer(query_ids, np.int64)
                block = np.frombuffer(packed).reshape(len(ids), -1)
                asked = np.frombuffer(asked).reshape(len(query_ids), -1)
                for query, vector, scores in zip(query_ids.tolist(), asked, asked @ block.T, strict=True):
                    found = best.get(query)
                    least = found[0][-1] if found and len(found[0]) == k else -np.inf
                    if len(ids) > k:
                        least = max(least, np.partition(scores, -k - 1)[-k - 1])
                    # A product of matrices may round equal rows differently, so the near ones are computed alone.
                    near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (ids != query)) \
                        if least > -np.inf else np.flatnonzero(ids != query)
                    if len(near):
                        exact, near_ids = (block[near] * vector).sum(axis=1), ids[near]
                        if found:
                            exact, near_ids = np.concatenate([found[0], exact]), np.concatenate([found[1], near_ids])
                        best[query] = _best(exact, near_ids, k)
            if len(best) > 50_000:
                yield rows(best)
                best = {}
        if best:
            yield rows(best)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found = None, None
        for batch in batches:
            done = {}
            for query, ids, scores in zip(*(c for c in batch.columns), strict=True):
                query, ids, scores = query.as_py(), np.array(ids.as_py(), np.int64), np.array(scores.as_py(), float)
                if query == last:
                    found = _best(np.concatenate([found[0], scores]), np.concatenate([found[1], ids]), k)
                else:
                    if last is not None:
                        done[last] = found
                    last, found = query, (scores, ids)
            if done:
                yield rows(done)
        if last is not None:
            yield rows({last: found})

    def rows(best: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(best), pa.int64()), pa.array([ids for _, ids in best.values()], pa.list_(pa.int64())),
             pa.array([scores for scores, _ in best.values()], pa.list_(pa.float64()))], ["query_id", "ids", "scores"])

    schema = "query_id long, ids array<long>, scores array<double>"
    asked = _blocks(queries, index, probing=True).toDF("bucket", "query_ids", "asked")
    met = _blocks(vectors, index, probing=False).join(asked, "bucket").select("ids", "vectors", "query_ids", "asked")
    return met.mapInArrow(multiply, schema).repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merge, schema)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: neither null nor zero, all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _sampled(rows: DataFrame, most: int) -> tuple[pa.Table, int]:
    """About ``most`` rows, those with the smallest hashed ids, and the number of all rows."""
    count = rows.count()
    share = int(min(1.0, most / max(count, 1)) * (1 << 30))
    return rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).select("id", "vector").toArrow(), count


def fit(vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97, sample_queries: int = 256,
        sample_vectors: int = 20_000, tables: int = 2) -> Index:
    """An index whose visits find ``recall`` of the true neighbours in a bounded sample.

    A sample of vectors is thinner than the whole, so a query's neighbours in it
    are further away and harder to find: the recall on all vectors is no lower.
    If no number of visits is enough, fewer projections make larger cells; with
    none left there is a single cell, and the search is exact.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest, components = vectors.agg(F.sqrt(F.max(squares)), F.max(F.size("vector"))).first()
    (sample, count), (asked, _) = _sampled(vectors, sample_vectors), _sampled(queries, sample_queries)
    if not len(sample) or not len(asked):
        return Index.draw(components or 1, longest or 1.0, 0, 1)
    exact = Index.draw(components, longest * (1 + 1e-9), 0, 1)
    rows, asked_rows = (_matrix(t["vector"].combine_chunks()) for t in (sample, asked))
    scores = asked_rows @ rows.T
    scores[asked["id"].to_numpy()[:, None] == sample["id"].to_numpy()] = -np.inf
    kept = min(max(math.ceil(k * len(rows) / count), 1), len(rows))
    near, query = np.argsort(-scores, axis=1)[:, :kept].ravel(), np.repeat(np.arange(len(asked_rows)), kept)
    near, query = near[np.isfinite(scores[query, near])], query[np.isfinite(scores[query, near])]
    if not len(near):
        return exact
    cosine = float((scores[query, near] / np.linalg.norm(asked_rows, axis=1)[query]).mean() / exact.norm)
    for projections in range(min(8, round(math.log(max(count / BLOCK, 1), CELLS)) + 1), 0, -1):
        index = replace(Index.draw(components, exact.norm, projections, tables), cosine=min(max(cosine, 0.0), 0.999))
        own, visits = index.buckets(rows)[near], index.visits(asked_rows, _MOST_PROBES)
        rank = np.full(len(near), _MOST_PROBES)
        for at in range(0, len(near), 256):
            part = slice(at, at + 256)
            hit = visits[query[part]] == own[part, :, None]
            rank[part] = np.where(hit.any(-1), hit.argmax(-1), _MOST_PROBES).min(axis=1)
        probes = int(np.sort(rank)[min(math.ceil(recall * len(rank)), len(rank)) - 1]) + 1
        if probes <= _MOST_PROBES:
            return replace(index, probes=probes)
    return exact


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, index: Index | None = None, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Returns ``query_id``, ``rank`` from 1, the vector's id and ``score``, the inner
    product in double precision; ties go to the smaller id, and a query never
    finds its own id. All are returned if there are fewer than ``k``. Vectors
    that are null, zero or not finite take no part, nor do rows without id or
    vectors of another length than the longest. Repeated rows count once. Of equal
    vectors only the first ``k + 1`` ids can be among the results, so the others
    are not compared.
    """
    def taking_part(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")) \
            .filter(F.col("id").isNotNull() & usable(F.col("vector")))

    rows, asked = taking_part(vectors), taking_part(queries).dropDuplicates(["id"])
    length = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    copies = Window.partitionBy("vector").orderBy("id")
    rows = reliable_checkpoint(rows.filter(F.size("vector") == length).withColumn("copy", F.dense_rank().over(copies))
                               .filter(F.col("copy") <= k + 1).select("id", "vector").distinct())
    asked = asked.filter(F.size("vector") == length)
    found = _search(rows, asked, index or fit(rows, asked, k), k)
    return found.select("query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "hit")) \
        .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.ids").alias(id_col),
                F.col("hit.scores").alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = load(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
