"""Removing lines that many documents repeat.

The lines seen so far are kept as sorted runs of hashes in levels. A batch of
documents adds one run to level 0; when a level holds ``fanout`` runs they are
merged into one run of the next level, so each hash is rewritten only a few
times however many batches arrive. Documents are cleaned by a merge anti-join of
their lines with the runs. All of it is DataFrame work on narrow rows; the texts
themselves are shuffled once, when their lines are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.session import scratch_path
from augur.tables import load

#: White space that is stripped at both ends of a line.
_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """The key of each line: stripped of white space, A-Z lower-cased.

    ``lower`` does the same as ``translate`` on ASCII texts, in a third of the time.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.transform(_split(plain), lambda line: F.btrim(line, F.lit(_SPACE)))


def _hashed(keys: Column, min_chars: int) -> Column:
    """MD5 of each key that is long enough to count, else null."""
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= min_chars, F.md5(key.cast("binary"))))


def _documents_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per document and distinct long line: ``doc`` and ``line`` (16 bytes)."""
    hashes = F.array_compact(F.array_distinct(_hashed(line_keys(F.col(text_col)), min_chars)))
    return docs.select(F.col(id_col).alias("doc"), F.explode(hashes).alias("hash")) \
        .select("doc", F.unhex("hash").alias("line"))


class LineRuns:
    """Levelled sorted runs of (line hash, documents holding it, largest id among them)."""

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = 40, fanout: int = 4):
        self.spark, self.folder, self.min_chars, self.fanout = spark, folder.rstrip("/"), min_chars, fanout
        self.levels: list[list[str]] = []
        self._written = 0

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Add the run of a new batch and compact the levels that are full."""
        run = _documents_lines(docs, id_col, text_col, self.min_chars).groupBy("line") \
            .agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last_doc"))
        self._store(run, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            level += 1
            self._store(merged, level)

    def lines(self) -> DataFrame:
        """Totals per line over all runs."""
        return self._merged([path for level in self.levels for path in level])

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.parquet(*paths)
        if len(paths) == 1:
            return runs
        return runs.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def _store(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-run-{self._written}"
        self._written += 1
        run.sortWithinPartitions("line").write.parquet(path)
        self.levels.extend([] for _ in range(level + 1 - len(self.levels)))
        self.levels[level].append(path)


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, min_docs: int = 5, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Remove each line that ``min_docs`` documents share, except from the one with the largest id.

    ``runs`` must hold these documents. Returns ``docs`` with the text rewritten
    and the columns ``lines_before`` and ``lines_dropped`` (replaced if they
    exist). Lines of fewer than ``runs.min_chars`` characters always stay.

    A null or empty text is one empty line and comes back as the empty text.
    Rows that repeat an id count as documents of their own, and all rows with
    the largest id keep the line; a null id is smaller than any other. No rows
    give no rows. Further columns may have any name.
    """
    kept = [c for c in docs.columns if c not in ("lines_before", "lines_dropped")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows that repeat an id may have other texts, whose lines stand elsewhere.
    rows = docs.select(F.struct(*[c for c in kept if c != text_col]).alias("row"), text.alias("text"),
                       F.col(id_col).alias("doc"), F.xxhash64(text).alias("digest"))
    hot = runs.lines().filter(F.col("docs") >= min_docs).select("line", "last_doc")
    lines = rows.select("doc", "digest", F.posexplode(_hashed(line_keys(F.col("text")), runs.min_chars)).alias("place", "hash")) \
        .filter(F.col("hash").isNotNull()).select("doc", "digest", "place", F.unhex("hash").alias("line"))
    # The lines to remove are those that an anti-join with the runs would not keep.
    removed = lines.join(hot, "line").filter(~F.col("doc").eqNullSafe(F.col("last_doc"))) \
        .groupBy(F.col("doc").alias("holder"), F.col("digest").alias("holder_digest")) \
        .agg(F.sort_array(F.collect_set("place")).alias("removed"))
    same = F.col("doc").eqNullSafe(F.col("holder")) & (F.col("digest") == F.col("holder_digest"))
    found = rows.join(removed, same, "left").withColumn("lines_before", F.size(_split(F.col("text"))).cast("long"))
    # A flag for each line, put together from the stretches between removed lines, so that long texts take linear time.
    stretches = F.arrays_zip(F.concat(F.array(F.lit(-1)), "removed").alias("after"),
                             F.concat("removed", F.array(F.col("lines_before").cast("int"))).alias("until"))
    stays = F.flatten(F.transform(stretches, lambda x: F.concat(
        F.array_repeat(F.lit(True), x["until"] - x["after"] - 1), F.array(F.lit(False)))))  # one flag too many
    left = F.filter(F.arrays_zip(_split(F.col("text")).alias("line"), stays.alias("stays")), lambda x: x["stays"])
    rest = F.when(F.col("removed").isNull(), F.col("text")) \
        .otherwise(F.array_join(F.transform(left, lambda x: x["line"]), "\n"))
    return found.select(*[rest.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept], "lines_before",
                        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("lines_dropped"))


def clean_lines(docs: DataFrame, batches: int = 2, min_docs: int = 5) -> DataFrame:
    """Add a table of documents to new runs, batch by batch, and clean all of it.

    Nulls, repeated rows, ties, empty tables and further columns are treated as in :func:`drop_repeated_lines`.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, scratch_path(spark, "line-runs"), fanout=2)
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for n in range(batches):
        runs.add(docs.filter(batch == n))
    return drop_repeated_lines(docs, runs, min_docs)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to repetition, and a digest of the text that stays."""
    cleaned = clean_lines(load(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"),
                          F.sha2("text", 256).alias("kept_sha256"))
