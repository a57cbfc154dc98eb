"""Document quality as an ordinal grade, from hashed text features.

A cumulative-link model has one weight per hashed feature, shared by all grades,
and ordered thresholds between them. Its score gives the expected grade and the
probability of the top grade, by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.tables import load

#: Hashed features; every document has each of them at most once.
BUCKETS = 1 << 18
_TOKEN = re.compile(r"\w+|[^\w\s]+")


class _Hashes(dict):
    """Feature number of a token; short tokens are remembered while few are held, in some 15 MB."""

    def __missing__(self, token: str) -> int:
        found = zlib.crc32(token.encode("utf-8", "surrogatepass")) % BUCKETS
        if len(token) <= 64:
            if len(self) >= 100_000:
                self.clear()
            self[token] = found
        return found


_hashes = _Hashes()


def features(text: str | None) -> np.ndarray:
    """Distinct features of a whole text: its lower-cased words and marks, and its shape in steps."""
    text = text or ""
    tokens = _TOKEN.findall(text.lower())
    distinct = set(tokens)
    letters = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    capitals = np.count_nonzero((letters >= 65) & (letters <= 90))
    marks = np.count_nonzero((letters > 32) & (letters < 48))
    shape = (f"\0distinct {10 * len(distinct) // max(len(tokens), 1)}", f"\0marks {20 * marks // max(len(text), 1)}",
             f"\0capitals {10 * capitals // max(len(text), 1)}", f"\0length {len(tokens).bit_length()}")
    return np.unique(np.fromiter(map(_hashes.__getitem__, (*distinct, *shape)), np.int32))


@dataclass(frozen=True)
class GradeModel:
    """``thresholds[k]`` separates grade k from k + 1; ``weights`` has one value per feature."""

    weights: np.ndarray
    thresholds: np.ndarray


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, rounds: int = 200, penalty: float = 1.0,
               least_rows: int = 5, rate: float = 0.1) -> GradeModel:
    """Maximize the penalized likelihood by gradient ascent with a step per weight.

    Features in fewer than ``least_rows`` rows keep the weight 0. Without rows, or
    with one grade only, the model puts everything at the grades it has seen.
    """
    top = max(int(grades.max(initial=0)), 2)
    weights = np.zeros(BUCKETS, np.float64)
    shares = (np.bincount(grades, minlength=top + 1) + 0.5).cumsum()[:-1] / (len(grades) + 0.5 * (top + 1))
    thresholds = np.log(shares / (1 - shares))
    if not rows:
        return GradeModel(weights.astype(np.float32), thresholds)
    flat = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    common = np.bincount(flat, minlength=BUCKETS) >= least_rows
    flat, row = flat[common[flat]], row[common[flat]]
    used, column = np.unique(flat, return_inverse=True)
    w = np.zeros(len(used))
    squares, mean, square_t, n = np.zeros(len(used)), np.zeros(len(used)), np.zeros(top), len(rows)
    for t in range(1, rounds + 1):
        score = np.bincount(row, w[column], n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _logistic(edges[grades + 1] - score), _logistic(edges[grades] - score)
        inside = np.maximum(upper - lower, 1e-12)
        slope = np.bincount(column, (upper + lower - 1)[row], len(used)) - penalty * w
        mean = 0.9 * mean + 0.1 * slope
        squares = 0.99 * squares + 0.01 * slope * slope
        w += rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(squares / (1 - 0.99 ** t)) + 1)
        pull = (np.bincount(grades, upper * (1 - upper) / inside, top + 1)[:-1]
                - np.bincount(grades, lower * (1 - lower) / inside, top + 1)[1:])
        square_t += pull * pull
        thresholds = np.sort(thresholds + 0.3 * pull / np.sqrt(square_t + 1e-9))
    weights[used] = w
    return GradeModel(weights.astype(np.float32), thresholds)


def train_grades(docs: DataFrame, ratings: DataFrame, most_rows: int = 16_000, id_col: str = "doc_id",
                 text_col: str = "text") -> GradeModel:
    """Fit on the rated documents, on ``most_rows`` of them at most.

    ``ratings`` has the id and an integer ``grade`` from 0. The sample is the
    ratings with the smallest hashed ids, so it does not depend on partitions.
    Null ids and grades are left out.
    """
    sample = ratings.select(F.col(id_col).alias("doc"), F.col("grade").cast("int").alias("grade")).dropna() \
        .orderBy(F.xxhash64("doc"), "doc", "grade").limit(most_rows)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(text.as_py()) for text in batch.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), found], ["grade", "features"])

    # The sample has a bounded number of ids and grades, so it is sent to the texts.
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(F.broadcast(sample), "doc") \
        .select("grade", "text").mapInArrow(hashed, "grade int, features array<int>").toArrow()
    return fit_grades([r.values.to_numpy() for r in rows["features"]], rows["grade"].to_numpy().astype(int))


def with_grades(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``top_grade_probability`` to every document.

    A null text counts as empty. Columns with these names are replaced; others may
    have any name. Equal texts get equal grades. No rows give no rows.
    """
    weights = model.weights

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(weights[features(text)].sum()) for text in texts], dtype="float64")

    def above(threshold: float) -> Column:
        return 1 / (1 + F.exp(F.lit(float(threshold)) - F.col("score")))

    tails = [above(t) for t in model.thresholds]
    kept = [c for c in docs.columns if c not in ("expected_grade", "top_grade_probability")]
    scored = docs.select(F.struct(*kept).alias("row"), F.greatest(
        F.lit(-500.0), F.least(F.lit(500.0), score(F.col(text_col)))).alias("score"))
    return scored.select(*[F.col("row")[c].alias(c) for c in kept], sum(tails[1:], tails[0]).alias("expected_grade"),
                         tails[-1].alias("top_grade_probability"))


def document_grades(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 toxic, 1 of low quality, 2 good; null where a label decides nothing."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def grade_documents(docs: DataFrame, training: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Grade ``docs`` by a model of ``training`` and flag those to ``keep``: good with probability ``least``.

    Documents without a label only do not train the model. Null texts, repeated rows,
    empty tables and further columns are treated as in :func:`with_grades`; a column ``keep`` is replaced.
    """
    graded = with_grades(docs, train_grades(training, document_grades(labels)))
    return graded.withColumn("keep", F.col("top_grade_probability") >= least)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, probability of being good and the decision for every document."""
    docs = load(spark, folder, "documents")
    return grade_documents(docs, docs, load(spark, folder, "labels")) \
        .select("doc_id", "expected_grade", "top_grade_probability", "keep")
