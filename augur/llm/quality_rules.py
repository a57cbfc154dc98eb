"""Quality rules whose cutoffs come with a guarantee.

Simple counts of a text, such as its share of symbols or of repeated lines, tell
bad documents from good ones once their cutoffs are known. Here labelled documents
choose the cutoffs, language by language, in three parts: the first tells which
words mark bad documents, the second ranks the values of each rule among good
documents, and the third is the holdout. A ladder of ever stricter cutoffs is
tested on the holdout's good documents: a step counts as safe if an exact binomial
test shows that it rejects at most the share ``risk`` of them. The steps are tested
in order until one fails, so they share one error level, and the languages divide
``error`` among them (Bonferroni). With probability 1 - ``error`` the promise holds
in all languages at once. A language with too few labels gets no cutoffs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.session import scratch_path
from augur.tables import load

#: Code points that separate words.
_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
#: Values of a text, each from 0 to 1,000; large ones are suspicious.
RULES = ("symbols", "repeated lines", "repeated words", "long words", "short words", "capitals", "marks", "bad words")
#: From the loosest step to the strictest: the share of good documents whose values may lie above a rule's limit, and
#: how far the limit then moves up. The first steps lie beyond all values seen, so that small languages have safe ones.
LADDER = ((0, 2), (0, 1.5), (0, 1.25), (0, 1.1), (0, 1), (0.0005, 1), (0.001, 1), (0.002, 1), (0.003, 1), (0.005, 1), (0.01, 1), (0.02, 1))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a window of three which the text holds twice or more."""
    if len(words) < 4:
        return 0
    ids = {word: n for n, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    pairs = np.unique(codes[:-1] * len(ids) + codes[1:], return_inverse=True)[1]
    _, place, counts = np.unique(pairs[:-1] * len(ids) + codes[2:], return_inverse=True, return_counts=True)
    twice = np.concatenate([[False, False], counts[place] > 1, [False, False]])
    return int(np.count_nonzero(twice[2:] | twice[1:-1] | twice[:-2]))


def text_counts(text: str | None) -> tuple[int, int, int, int, int, list[bytes]]:
    """Words, their code points, symbols, repeated lines, repeated words, and the words in UTF-8. A null text has none."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return (len(words), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), _repeated(words), words)


def _terms(word: bytes) -> tuple[bytes, bytes]:
    """A word in lower case without marks around it, and its first four letters, since bad words come in many forms."""
    bare = word.decode().strip(".,;:!?\"'()#*$%&|<>").lower()
    return bare.encode(), b"^" + bare[:4].encode()


def _values(text: str | None, bad_terms: frozenset[bytes]) -> tuple[list[int], list[int]]:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, words = text_counts(text)
    text = text or ""
    letters = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    capitals = int(np.count_nonzero((letters >= 65) & (letters <= 90)))
    marks = int(np.count_nonzero((letters > 32) & (letters < 48)))
    bad = sum(n for word, n in Counter(words).items() if not bad_terms.isdisjoint(_terms(word))) if bad_terms else 0
    n = max(n_words, 1)
    shares = (1000 * n_symbols // n, 1000 * n_dup_lines // (text.count("\n") + 1), 1000 * n_repeat_words // n,
              50 * word_chars // n, 1000 - 50 * word_chars // n, 1000 * capitals // max(word_chars, 1),
              1000 * marks // max(word_chars, 1), -(-10_000 * bad // n))
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words], [min(max(s, 0), 1000) for s in shares]


def bad_terms(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, most_terms: int = 5_000) -> frozenset[bytes]:
    """Terms that at least 5 bad documents hold, and in 20 times the share of the good ones.

    Fitted on ``most_rows`` labelled documents at most, those with the smallest
    hashed ids; ``most_terms`` terms at most are kept, the most frequent ones.
    """
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sizes = {r["good"]: r["count"] for r in sample.groupBy("good").count().collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = {True: Counter(), False: Counter()}
            for text, good in zip(batch.column("text").to_pylist(), batch.column("good").to_pylist(), strict=True):
                held[good].update({term for word in set((text or "").encode().split()) for term in _terms(word)})
            terms = list(held[True].keys() | held[False].keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), pa.array([held[False][t] for t in terms], pa.int64()),
                                              pa.array([held[True][t] for t in terms], pa.int64())], ["term", "bad", "good"])

    found = docs.join(F.broadcast(sample), "doc_id").select("text", "good") \
        .mapInArrow(count, "term binary, bad long, good long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = sizes.get(True, 0) / max(sizes.get(False, 0), 1)
    rows = found.filter((F.col("bad") >= 5) & (F.col("bad") * share >= 20 * (F.col("good") + 0.5))) \
        .orderBy(F.desc("bad"), "term").limit(most_terms).collect()
    return frozenset(bytes(r.term) for r in rows)


def binomial_tail(hits: int, n: int, share: float) -> float:
    """Probability of ``hits`` or fewer among ``n`` draws, each a hit with probability ``share``; 1 if it is not small."""
    if hits >= n * share:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(hits + 1) - math.lgamma(n - hits + 1)
                    + hits * math.log(share) + (n - hits) * math.log1p(-share))
    total = 0.0
    while hits >= 0 and term > total * 1e-17:
        total += term
        term *= hits / (n - hits + 1) * (1 - share) / share
        hits -= 1
    return total


def _ladder(good: DataFrame) -> DataFrame:
    """Per ``lang``, an array of the ladder's steps, each with the largest allowed value of every rule."""
    tails = good.select("lang", F.posexplode("values").alias("rule", "value")).groupBy("lang", "rule", "value").count() \
        .withColumn("above", F.expr("sum(count) over (partition by lang, rule order by value desc)")) \
        .withColumn("of", F.expr("sum(count) over (partition by lang, rule)"))  # at most 1,001 values a rule
    limits = [F.ceil(F.max(F.when(F.col("above") > F.col("of") * share, F.col("value"))) * F.lit(float(stretch))).alias(f"s{n}")
              for n, (share, stretch) in enumerate(LADDER)]
    return tails.groupBy("lang", "rule").agg(*limits).groupBy("lang") \
        .agg(F.array_sort(F.collect_list(F.struct("rule", F.array(*[f"s{n}" for n in range(len(LADDER))]).alias("steps")))).alias("rules")) \
        .select("lang", F.array(*[F.transform("rules", lambda r, n=n: r["steps"][n]) for n in range(len(LADDER))]).alias("ladder"))


def _exceeds(limits) -> F.Column:
    return F.exists(F.zip_with("values", limits, lambda value, limit: value > limit), lambda over: over)


def safe_limits(rated: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest safe step of each language: ``lang`` and ``limits``, one value per rule.

    ``rated``: good documents with ``lang``, ``values`` and ``part``, 1 to rank
    values and 2 to test. Languages without a safe step are left out.
    """
    held = rated.filter("part = 2").join(_ladder(rated.filter("part = 1")), "lang")
    # Steps are nested, so the first one that rejects a document tells all that do.
    first = F.array_position(F.transform("ladder", _exceeds), True)
    hits = held.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.first("ladder").alias("ladder"), *[
        F.count_if((first > 0) & (first <= step)).alias(f"h{step}") for step in range(1, len(LADDER) + 1)])
    langs = hits.count()

    @F.udf("int")
    def safe(n, rejected):
        """How many steps from the start are safe."""
        for step, count in enumerate(rejected):
            if binomial_tail(count, n, risk) > error / langs:
                return step
        return len(rejected)

    return hits.withColumn("step", safe("n", F.array(*[f"h{step}" for step in range(1, len(LADDER) + 1)]))) \
        .filter("step > 0").select("lang", F.element_at("ladder", F.col("step")).alias("limits"))


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Counts and verdict for every document: ``doc_id``, the counts, ``base_failed``, ``values`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows. The others are kept unless a value exceeds its language's limit.
    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1); a document is
    good if it has quality and is not toxic, and counts for the guarantee if it
    passes the base rule. Null ids and labels are left out, a null language is one
    of its own, a null text is empty, and repeated rows are judged each.
    """
    spark = docs.sparkSession
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    rated = labels.select("doc_id", good.alias("good"), F.when(draw < 2, 0).when(draw < 6, 1).otherwise(2).alias("part")).dropna()
    texts = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("lang"), "text")
    bad = spark.sparkContext.broadcast(bad_terms(texts, rated.filter("part = 0")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = [_values(text.as_py(), bad.value) for text in batch.column("text")]
            counts = zip(*(m[0] for m in measured), strict=True) if measured else [[]] * len(_COUNTS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array([m[1] for m in measured], pa.list_(pa.int32()))], ["doc_id", "lang", *_COUNTS, "values"])

    path = scratch_path(spark, "text-measures")
    columns = ", ".join(f"{c} long" for c in _COUNTS)
    texts.mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, {columns}, values array<int>") \
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")).write.parquet(path)
    measured = spark.read.parquet(path)
    limits = scratch_path(spark, "rule-limits")
    safe_limits(measured.filter("not base_failed").join(rated.filter("good and part > 0"), "doc_id"), risk, error) \
        .write.parquet(limits)
    # A few rows of known size, which Spark sends to the documents without shuffling them.
    return measured.join(spark.read.parquet(limits), "lang", "left") \
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(_exceeds("limits"), F.lit(False))) \
        .select("doc_id", *_COUNTS, "base_failed", "values", "kept")


def checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether the rules keep it."""
    return judge(load(spark, folder, "documents"), load(spark, folder, "labels")) \
        .select("doc_id", *_COUNTS, "base_failed", "kept")
