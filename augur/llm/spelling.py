"""Grouping words that are spelled one letter apart.

Comparing all words of a vocabulary is out of the question, and so is listing
every word one edit away over a full alphabet. Letters are therefore hashed to a
few symbols. The neighbourhood of a reduced word is small enough to be listed in
full, as hashes; it is joined with the reduced vocabulary, and the pairs that meet
are verified on their real spelling. Two words one edit apart always meet, since the
edit changes at most one symbol.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augur.llm.words import mixed
from augur.session import reliable_checkpoint, scratch_path

#: Letters of Western European words, from A to z and from A with grave to y with diaeresis.
LETTERS = "A-Za-zÀ-ÿ"
_WORD = re.compile(f"[{LETTERS}]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def lower_ascii(text: str) -> str:
    """``text`` with only A-Z lower-cased."""
    return text.encode().translate(_LOWER).decode()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n``: runs of letters with A-Z lower-cased. A null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column("text").to_pylist():
                if text:
                    found.update(_WORD.findall(lower_ascii(text)))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             ["word", "n"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _keys(words: list[str], symbols: int, around: bool) -> np.ndarray:
    """Hashes of reduced words of one length, one row a word.

    With ``around``, a row also has all reduced words that differ from it by one
    inserted, deleted or replaced symbol. A hash is the sum of symbol values times
    powers of ``_STEP``, so an edit changes it without hashing the word again.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1) % symbols
    length = letters.shape[1]
    values = mixed(np.arange(1, symbols + 1, dtype=np.uint64))
    powers = np.full(length + 1, _STEP, np.uint64)
    powers[0] = 1
    powers = powers.cumprod(dtype=np.uint64)
    parts = values[letters] * powers[:-1]
    heads = np.concatenate([np.zeros((len(words), 1), np.uint64), parts.cumsum(axis=1, dtype=np.uint64)], axis=1)
    whole = heads[:, -1:]
    if not around:
        return whole
    deleted = heads[:, :-1] + (whole - heads[:, 1:]) * np.uint64(_BACK)
    placed = values * powers[:, None]
    replaced = (whole - parts)[:, :, None] + placed[:-1]
    inserted = (heads + (whole - heads) * np.uint64(_STEP))[:, :, None] + placed
    return np.concatenate([whole, deleted, replaced.reshape(len(words), -1), inserted.reshape(len(words), -1)], axis=1)


def _keyed(words: pa.Array, symbols: int, around: bool, most_letters: int = 1 << 24) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``words`` and their distinct keys, in blocks of so many letters at most."""
    spelled = words.to_pylist()
    lengths = np.array([len(word) for word in spelled], np.int64)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        rows = max(most_letters // (int(length) + 1), 1)
        block = max(rows // (2 * symbols * (int(length) + 1)), 1)
        for start in range(0, len(places), block):
            part = places[start:start + block]
            keys = np.sort(_keys([spelled[at] for at in part], symbols, around), axis=1)
            fresh = np.ones(keys.shape, bool)
            fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
            places_of, found = part[np.nonzero(fresh)[0]], keys[fresh].view(np.int64)
            for at in range(0, len(found), rows):
                yield places_of[at:at + rows], found[at:at + rows]


def near_words(vocabulary: DataFrame, symbols: int = 8) -> DataFrame:
    """Pairs ``word`` and ``near`` of ``vocabulary`` (``word``, ``n``) that are one edit apart, with ``near_n``.

    Each pair is returned in both directions. Words must be distinct. The work for
    a word grows with the square of its length.
    """
    if symbols < 2:
        raise ValueError("at least two symbols are needed")

    def with_keys(column: str, around: bool):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for places, keys in _keyed(batch.column(column), symbols, around):
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(places)).columns, pa.array(keys)],
                                                     [*batch.schema.names, "key"])
        return add

    spark = vocabulary.sparkSession
    path = scratch_path(spark, "reduced-words")
    vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")) \
        .mapInArrow(with_keys("near", False), "near string, near_n long, key long").write.parquet(path)
    # A vocabulary of a few megabytes in a file takes many times that in a broadcast, which the driver builds.
    around = vocabulary.select("word").mapInArrow(with_keys("word", True), "word string, key long")
    return around.join(spark.read.parquet(path).hint("merge"), "key") \
        .filter(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form it leads to. Each round doubles the steps taken."""
    roots = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reliable_checkpoint(roots.join(onward.hint("merge"), "root", "left")
                                    .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, min_letters: int = 6, least: int = 5, ratio: int = 5, symbols: int = 8) -> DataFrame:
    """The usual form of every word that looks like a variant of a far more frequent one.

    ``counts`` has distinct ``word`` and ``n``; words of fewer than ``min_letters``
    letters or ``least`` occurrences are left out, null words too. ``form`` is the
    most frequent word one edit away if it occurs ``ratio`` times as often, else
    null (ties: the smaller word by code points); ``root`` follows the forms to
    the last one. ``n_near`` counts the words one edit away. No words, no rows.
    """
    spark = counts.sparkSession
    path = scratch_path(spark, "vocabulary")
    counts.select("word", "n").filter((F.char_length("word") >= min_letters) & (F.col("n") >= least)).write.parquet(path)
    words = spark.read.parquet(path)
    best = near_words(words, symbols).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    found = reliable_checkpoint(words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")))
    return found.join(_roots(found.filter("form is not null")).hint("merge"), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
