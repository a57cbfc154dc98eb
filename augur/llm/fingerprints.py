"""Document fingerprints by consistent weighted sampling.

A document is a bag of word pairs weighted by how often they occur. Each sample
draws gamma variables for every pair from its hash and keeps the pair with the
smallest value, so two documents agree in a sample with a probability equal to
their generalized Jaccard similarity: the sum of the smaller weights over the sum
of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from augur.llm.words import hash_words, mixed
from augur.tables import load

#: Samples in a fingerprint, 16 bits each.
SAMPLES = 64
#: Rows in each table of random values. A pair adds up one row of two tables.
_ROWS = 4096
#: Pairs whose values are held at once, which bounds the memory for long texts.
_BLOCK = 4096


@cache
def _randoms() -> tuple[np.ndarray, ...]:
    """Two tables each of exponentials (twice) and of uniforms.

    A sum of two exponentials is a gamma variable of shape 2, and a sum of two
    uniforms modulo 1 is uniform: the variables that the sampling needs.
    """
    rng = np.random.Generator(np.random.PCG64(20))
    shape = (_ROWS, SAMPLES)
    exponentials = [rng.exponential(size=shape).astype(np.float32) for _ in range(4)]
    return (*exponentials, *[rng.random(shape, np.float32) for _ in range(2)])


def _pairs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed pairs of neighbouring words, the ends of the text counting as words, and their counts."""
    words = hash_words(("", *text.split(), ""))
    return np.unique(mixed(words[:-1] * np.uint64(3) + words[1:]), return_counts=True)


def samples(text: str | None) -> np.ndarray:
    """The fingerprint of a text as 16-bit integers; a null text counts as empty."""
    pairs, counts = _pairs(text or "")
    r1, r2, c1, c2, b1, b2 = _randoms()
    best, chosen = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for at in range(0, len(pairs), _BLOCK):
        block = pairs[at:at + _BLOCK]
        first, second = (block >> np.uint64(20)) % np.uint64(_ROWS), (block >> np.uint64(40)) % np.uint64(_ROWS)
        r, beta = r1[first] + r2[second], b1[first] + b2[second]
        beta -= beta >= 1
        step = np.floor(np.log(counts[at:at + _BLOCK].astype(np.float32))[:, None] / r + beta)
        value = np.log(c1[first] + c2[second]) - r * (step - beta + 1)
        row = value.argmin(axis=0)
        least = value[row, range(SAMPLES)]
        drawn = block[row] + step[row, range(SAMPLES)].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
        chosen = np.where(least < best, drawn, chosen)
        best = np.minimum(least, best)
    return (chosen ^ (chosen >> np.uint64(33))).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal samples, an estimate of the generalized Jaccard similarity."""
    return float((one == other).mean())


def written(fingerprint: np.ndarray) -> str:
    """A fingerprint as hexadecimal text."""
    return fingerprint.astype(">u2").tobytes().hex()


def fingerprint(text: Column | str) -> Column:
    """Column of fingerprints of a text column."""
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([written(samples(t)) for t in texts], dtype=object)

    return F.pandas_udf(of, StringType())(text)


def _slices(docs: DataFrame, id_col: str) -> np.ndarray:
    """First ids of slices of about equal size: a few per shuffle partition, each an id of ``docs``."""
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min(id_col), F.percentile_approx(id_col, [i / n for i in range(1, n)])).first()
    return np.unique(np.array([x for x in (found[0], *(found[1] or [])) if x is not None], np.int64))


def compare_with_next(docs: DataFrame, replaced: float = 0.25, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Compare every document with the next one by id, and with an edited text of its own.

    The edited text has its last ``replaced`` share of characters replaced by the
    first as many of the next document; after the last document comes the first.
    Documents are dealt to slices of ids, and the first of each slice is also
    sent to the slice before, so texts are shuffled once and none is collected.

    Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. A null text counts
    as empty, and two empty texts are alike. Rows that repeat an id follow each
    other in an order fixed by their texts. Rows without id are left out. A
    single document is its own next one. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .filter(F.col("doc").isNotNull())
    starts = _slices(rows, "doc")

    @F.pandas_udf("array<int>")
    def slices(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ids.to_numpy(), "right") - 1
        first = starts[own] == ids.to_numpy()
        return pd.Series([[n, (n - 1) % len(starts)] if also else [n] for n, also in zip(own, first, strict=True)])

    dealt = rows.select("doc", "text", F.posexplode(slices("doc")).alias("follows", "slice")) \
        .repartition("slice").sortWithinPartitions("slice", "follows", "doc", F.xxhash64("text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for doc, text, follows, part in zip(*(batch.column(n) for n in range(4)), strict=True):
                part, follows = part.as_py(), follows.as_py()
                if follows and (last is None or last[0] != part):
                    continue  # rows that repeat the id of the following document
                text = text.as_py()
                own = samples(text)
                if last is not None and last[0] == part:
                    out.append(_compared(*last[1:], text, own, replaced))
                last = None if follows else (part, doc.as_py(), text, own)
            if out:
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _COLUMNS)

    found = dealt.select("doc", "text", "follows", "slice").mapInArrow(
        compare, "doc long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
    return found.withColumnRenamed("doc", id_col)


_COLUMNS = ["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compared(doc: int, text: str, own: np.ndarray, next_text: str, next_own: np.ndarray, replaced: float) -> tuple:
    cut = int(len(text) * replaced)
    edited = text[:len(text) - cut] + next_text[:cut]
    changed = samples(edited)
    return (doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), written(own), written(changed),
            likeness(own, changed), likeness(own, next_own))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return compare_with_next(load(spark, folder, "documents"))
