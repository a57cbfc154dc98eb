"""Packing tokenized documents into fixed-length training sequences.

Bounded-space online packing: each partition keeps a fixed number of open
windows. A document goes into the window that it fills best; when it fits in
none, the fullest window is emitted to make room. What is open at the end of
the partition is merged into full windows. Nothing is shuffled, and a task
holds no more than its open windows.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.llm.tokens import WordTokens, pack_ids
from augur.tables import load

#: Pieces in one Arrow batch of results.
_BATCH = 2_000

_tokenizers: dict[str, WordTokens] = {}


def _tokenizer(definition: str) -> WordTokens:
    """The tokenizer of this worker process, whose cache outlives the task."""
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = WordTokens(definition)
    return _tokenizers[definition]


class Windows:
    """The open windows of one partition; ``closed`` gathers finished pieces.

    A piece is ``(document, start, ids, total)`` with packed ids of four bytes.
    """

    def __init__(self, length: int, keep: int, slack: int, first_sequence: int):
        self.length, self.keep, self.slack = length, keep, slack
        self.sequence = first_sequence
        self.free: list[tuple[int, int]] = []  # (free tokens, window), ascending
        self.pieces: dict[int, list[tuple]] = {}
        self.closed: list[tuple] = []
        self.opened = 0

    def add(self, document, ids: bytes) -> None:
        """Place a document; only what exceeds a window is cut off in front."""
        total, start = len(ids) // 4, 0
        while total - start >= self.length:
            self.close([(document, start, ids[4 * start:4 * (start + self.length)], total)])
            start += self.length
        if start < total:
            self.place((document, start, ids[4 * start:], total))

    def place(self, piece: tuple) -> None:
        size = len(piece[2]) // 4
        at = bisect_left(self.free, (size, -1))
        if at == len(self.free) and len(self.free) >= self.keep:
            free, window = self.free.pop(0)
            pieces = self.pieces.pop(window)
            if free > self.slack:  # too much padding: the piece is cut to fill the window
                head, piece = self.cut(piece, free)
                pieces.append(head)
            self.close(pieces)
            return self.place(piece)
        if at == len(self.free):
            free, window = self.length, self.opened
            self.opened += 1
            self.pieces[window] = []
        else:
            free, window = self.free.pop(at)
        self.pieces[window].append(piece)
        size = len(piece[2]) // 4
        if free == size:
            self.close(self.pieces.pop(window))
        else:
            insort(self.free, (free - size, window))

    @staticmethod
    def cut(piece: tuple, size: int) -> tuple[tuple, tuple]:
        document, start, ids, total = piece
        return (document, start, ids[:4 * size], total), (document, start + size, ids[4 * size:], total)

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for document, start, ids, total in pieces:
            self.closed.append((document, start, len(ids) // 4, total, ids, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def merge_leftovers(self) -> None:
        """Pour the open windows, fullest first, into full ones.

        What is left at last is cut into sequences whose lengths are powers of
        two, so it needs no padding.
        """
        rest = [piece for _, window in self.free for piece in self.pieces[window]]
        left = sum(len(piece[2]) // 4 for piece in rest)
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                piece = rest.pop(0)
                if len(piece[2]) // 4 > room:
                    piece, later = self.cut(piece, room)
                    rest.insert(0, later)
                sequence.append(piece)
                room -= len(piece[2]) // 4
            self.close(sequence)
        self.free, self.pieces = [], {}


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, open_windows: int = 64, slack: int = 16,
         end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    ``tokenizer`` is the definition itself (JSON), so executors need no file.
    Each document is its token ids and then ``end_id``. Returns one row per
    piece: the document's id, ``start`` (its ids before the piece), ``length``,
    ``doc_tokens`` (all its ids), ``ids`` (packed little-endian 32-bit
    integers), ``sequence_id`` and ``offset`` in the sequence. Sequences are
    shorter than ``length`` by at most ``slack`` tokens, to be padded, or have a
    power of two as length.

    A null or empty text is just ``end_id``. A null id stays null, repeated rows
    are packed once each, and other columns are ignored. No rows give no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("document"), F.col(text_col).alias("text"))
    end = pack_ids([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokenizer(tokenizer)
        windows = Windows(length, open_windows, slack, TaskContext.get().partitionId() << 32)
        kind = None

        def finished() -> pa.RecordBatch:
            rows, windows.closed = windows.closed, []
            columns = list(zip(*rows, strict=True))
            types = (kind, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              names=["document", "start", "length", "doc_tokens", "ids",
                                                     "sequence_id", "offset"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                windows.add(document, tokens.of(text.as_py()) + end)
                if len(windows.closed) >= _BATCH:
                    yield finished()
        windows.merge_leftovers()
        if windows.closed:
            yield finished()

    packed = source.mapInArrow(run, f"document {id_type}, start long, length long, doc_tokens long, ids binary, "
                                    "sequence_id long, offset long")
    return packed.withColumnRenamed("document", id_col)


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Read a tokenizer file from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(load(spark, folder, "documents"), tokenizer_definition())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
