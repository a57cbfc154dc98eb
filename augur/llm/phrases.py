"""Phrases whose words stand together more often than apart.

Phrase counts come from suffix trees that are cut off at ``most_words`` words and
built in independent groups. A first pass over the texts counts how many suffixes
start with each word pair. Prefixes of two words, or of three where a pair alone
starts more suffixes than a group may hold, are then spread over groups of
bounded size. Every word position sends one suffix to the group of its prefix; a
group sorts its suffixes, walks them depth first, prefix by prefix, and the total
of the leaves below a node is the count of its phrase.

A suffix ends early where the next pair is too rare for any phrase to go on. Rare
pairs are told apart by a bitmap of fixed size, which takes a few of them for
frequent; that costs some work and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.llm.words import hash_words, mixed
from augur.session import scratch_path
from augur.tables import load

_BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z and leaves two kinds of white space: a blank between words, a line feed between pieces.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_BREAKS))
#: Stands between pieces; no UTF-8 text holds this byte.
_BREAK = b"\xff"
_CHUNK_BYTES = 4 << 20
_HALF = np.uint64(32)
_UPPER = np.uint64(0xFFFFFFFF << 32)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of many texts of one language at a time, with a break after each piece."""
    texts: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            raw = text.as_buffer()
            if raw is None or not raw.size:
                continue
            texts.setdefault(lang, []).append(raw.to_pybytes().translate(_FOLD))
            size += raw.size
            if size >= _CHUNK_BYTES:
                yield from _split(texts)
                texts, size = {}, 0
    yield from _split(texts)


def _split(texts: dict[str, list[bytes]]) -> Iterator[tuple[str, list[bytes]]]:
    for lang, parts in texts.items():
        yield lang, (b"\n".join(parts) + b"\n").replace(b"\n", b" \xff ").split()


def _pairs(lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, 0 for breaks; of each word with the next one; and which pairs lie within a piece.

    A pair is made of the upper halves of its words' hashes.
    """
    hashes = hash_words(words)
    real = hashes != hash_words([_BREAK])[0]
    hashes = np.where(real, mixed(hashes + hash_words([lang.encode()])[0]), 0)
    return hashes, hashes[:-1] & _UPPER | hashes[1:] >> _HALF, real[:-1] & real[1:]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in _chunks(batches):
        _, pairs, inside = _pairs(lang, words)
        found, counts = np.unique(pairs[inside], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["pair", "n"])


@dataclass(frozen=True)
class _Bitmaps:
    """Sets of hashes, of which a few others may seem to be members."""

    frequent: np.ndarray
    large: np.ndarray
    words: np.ndarray

    @staticmethod
    def _has(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
        slots = slots & np.uint64(64 * len(bitmap) - 1)
        return bitmap[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1) == 1

    def is_frequent(self, pairs: np.ndarray) -> np.ndarray:
        return self._has(self.frequent, pairs ^ pairs >> np.uint64(29))

    def is_large(self, pairs: np.ndarray) -> np.ndarray:
        return self._has(self.large, pairs ^ pairs >> np.uint64(29))

    def in_phrases(self, hashes: np.ndarray) -> np.ndarray:
        return self._has(self.words, hashes >> _HALF)


def _bitmaps(texts: DataFrame, least: int, group_size: int, bits: int) -> tuple[_Bitmaps, int]:
    """Pairs that occur ``least`` times, those of more than ``group_size`` occurrences, their words, and how often they occur."""
    pair = F.col("pair")
    sizes = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    slots = F.array(pair.bitwiseXOR(F.shiftrightunsigned(pair, 29)), F.shiftrightunsigned(pair, 32), pair)
    marked = sizes.filter(F.col("n") >= least).select("n", F.posexplode(slots).alias("at", "slot")) \
        .select("n", (F.col("at") > 0).alias("word"), F.col("slot").bitwiseAND(F.lit((1 << bits) - 1)).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    cells = marked.groupBy("word", F.shiftright("slot", 6).alias("cell")).agg(
        F.bit_or(bit).alias("all"), F.bit_or(F.when(F.col("n") > group_size, bit).otherwise(0)).alias("large"),
        F.sum("n").alias("n")).toArrow()  # at most 2 ** bits / 32 rows
    word, at, held, large, n = (cells[c].to_numpy() for c in ("word", "cell", "all", "large", "n"))
    maps = np.zeros((3, 1 << (bits - 6)), np.int64)
    maps[0, at[~word]], maps[1, at[~word]], maps[2, at[word]] = held[~word], large[~word], held[word]
    return _Bitmaps(*maps.view(np.uint64)), int(n[~word].sum())


def _subtrees(most_words: int, least: int):
    """Walk sorted suffixes depth first and return the nodes with the totals of their leaves.

    Nodes of one or two words can have leaves in several groups, so they are all
    returned, as parts of their counts.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, path = None, []
        totals = [0] * most_words
        done: list[tuple[str, bytes, int, int]] = []

        def close(depth: int) -> None:
            for d in range(len(path), depth, -1):
                if d <= 2 or totals[d - 1] >= least:
                    done.append((lang, b" ".join(path[:d]), d, totals[d - 1]))
                if d > 1:
                    totals[d - 2] += totals[d - 1]
                totals[d - 1] = 0

        def closed() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [[]] * 4
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()).cast(pa.string()),
                 pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int64())], ["lang", "phrase", "words", "n"])

        for batch in batches:
            for now, suffix, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "suffix", "n")), strict=True):
                words = suffix.split(b" ")
                words.pop()  # every word is followed by a blank
                same = 0
                if now == lang:
                    for a, b in zip(words, path):
                        if a != b:
                            break
                        same += 1
                close(same)
                lang, path = now, words
                totals[len(words) - 1] += n
            yield closed()
        close(0)
        yield closed()

    return walk


def phrase_counts(docs: DataFrame, most_words: int = 4, least: int = 30, group_size: int = 2_000_000, bits: int = 26,
                  lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Occurrences ``n`` of each word, and of each phrase that occurs ``least`` times, per ``lang``.

    Returns ``lang``, ``phrase`` (words joined by blanks), ``words`` and ``n``. Words
    that are in no such phrase are counted together, as an empty word. A-Z
    are lower-cased; phrases do not reach over ``.,;:!?`` or line ends; overlapping
    occurrences all count. A null language is ``und``; null and empty texts have no
    words. Repeated rows count again. ``group_size`` bounds the suffixes that one
    prefix brings into a group.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    bitmaps, total = _bitmaps(texts, least, group_size, bits)
    shared = spark.sparkContext.broadcast(bitmaps)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for lang, words in _chunks(batches):
            hashes, pairs, inside = _pairs(lang, words)
            onward = np.concatenate([inside & known.is_frequent(pairs), np.zeros(most_words, bool)])
            large = np.append(known.is_large(pairs), False)
            rest = (hashes != 0) & ~known.in_phrases(hashes)
            keys = np.where(rest, np.uint64(1), hashes)
            prefixes, size = keys.copy(), np.ones(len(words), np.int64)
            going = np.ones(len(words), bool)
            for depth in range(2, most_words + 1):
                going &= onward[depth - 2:depth - 2 + len(words)]
                at = np.flatnonzero(going)
                keys[at] = mixed(mixed(keys[at]) + hashes[at + depth - 1])
                if depth <= 3:
                    split = at if depth == 2 else at[large[at]]
                    prefixes[split] = keys[split]
                size[at] = depth
            found, first, counts = np.unique(keys, return_index=True, return_counts=True)
            first, counts = first[found != 0], counts[found != 0]
            leaves = [b" " if other else b" ".join(words[at:at + n]) + b" "
                      for at, n, other in zip(first.tolist(), size[first].tolist(), rest[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefixes[first].view(np.int64)), pa.array([lang] * len(leaves), pa.string()),
                 pa.array(leaves, pa.binary()), pa.array(counts.astype(np.int64))], ["prefix", "lang", "suffix", "n"])

    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // group_size))
    parts = texts.mapInArrow(suffixes, "prefix long, lang string, suffix binary, n long") \
        .repartition(groups, "prefix").sortWithinPartitions("prefix", "lang", "suffix") \
        .mapInArrow(_subtrees(most_words, least), "lang string, phrase string, words int, n long")
    return parts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")) \
        .filter((F.col("words") == 1) | (F.col("n") >= least))


def _part(start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(counts: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how rarely their parts occur apart.

    ``counts`` is what ``phrase_counts`` returns. A phrase cut in two has the score
    2,000,000 a / (l + r), rounded down, for its count a and those of its parts;
    its lowest-scoring cut decides, of equal ones the earliest. Phrases that occur
    to 80 % or more inside one longer phrase are left out. Ties in score go to the
    more frequent phrase, then to the smaller one by UTF-8 bytes.
    """
    exact = "decimal(25,0)"
    phrases = counts.filter("words > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .select("lang", "phrase", F.col("n").alias("a"), "k", _part(1, F.col("k")).alias("left"),
                _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side in ("left", "right"):
        known = counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0]))
        cuts = cuts.join(known, ["lang", side])
    scored = cuts.withColumn("score", F.expr(f"cast(a as {exact}) * 2000000 div (cast(l as {exact}) + r)")) \
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "cut.*")
    # Parts of a phrase, each with the longest count that covers it.
    sizes = F.sequence(F.lit(2), F.col("words") - 1)
    starts = F.transform(sizes, lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _part(at, size)))
    covers = phrases.filter("words > 2").select("lang", F.explode(F.flatten(starts)).alias("phrase"), "n") \
        .groupBy("lang", "phrase").agg(F.max("n").alias("cover"))
    left = scored.join(covers, ["lang", "phrase"], "left") \
        .filter(f"cover is null or 100 * cast(cover as {exact}) < 80 * cast(a as {exact})")
    totals = counts.filter("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    best = left.withColumn("rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")) \
        .filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest word combinations of each language in the documents."""
    path = scratch_path(spark, "phrase-counts")
    phrase_counts(load(spark, folder, "documents")).write.parquet(path)
    return collocations(spark.read.parquet(path))
