"""Incremental secret scans over every version of every document.

Versions are addressed by their content, so a text is scanned once however many
paths or revisions hold it. The ledger is a Parquet table with one row per
scanned blob and rule version; a run scans only the pairs it lacks, appends
them, and joins the findings back to all the paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.session import scratch_path
from augur.tables import load


@dataclass(frozen=True)
class Rule:
    """Spans of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``needles``: lower-case strings of which any match holds one; texts without
    them are skipped.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    needles: tuple[str, ...] = ()


#: Kinds in the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         6, 2, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]+", 20, 0, ("akia",)),
    # Runs are maximal, so asking for the length in the pattern finds the same ones, faster.
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", needles=("private key-----",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", needles=("eyj",)),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{1,100}@", needles=("://",)),
)
RULES_VERSION = 1

_SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_spans(text: str, rules: Sequence[Rule], patterns: Sequence[re.Pattern]) -> list[dict]:
    """Spans in code points, end exclusive, by start and then by the rules' order."""
    lower = text.lower()
    found = []
    for order, (rule, pattern) in enumerate(zip(rules, patterns, strict=True)):
        if not rule.needles or any(needle in lower for needle in rule.needles):
            found += [(m.start(), order, m.end()) for m in pattern.finditer(text)
                      if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(found)]


def _seen(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger so far; a folder that does not exist yet is an empty one."""
    try:
        return spark.read.parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], f"blob binary, rules_version int, spans {_SPANS}")


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, rules_version: int = RULES_VERSION,
                  text_col: str = "text") -> DataFrame:
    """Add ``blob`` (SHA-256 of the text) and ``spans`` to every row of ``versions``.

    ``ledger`` is a folder that persists between runs. Raise ``rules_version``
    whenever ``rules`` change. A null text counts as empty; repeated rows share
    one scan and each get its spans; columns named ``blob`` or ``spans`` are
    replaced. No rows give no rows.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    seen = _seen(spark, ledger).filter(F.col("rules_version") == rules_version)
    # Equal texts meet in the map-side part of the aggregation, so a hot one is shuffled once per task.
    blobs = versions.select(blob.alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    unseen = blobs.join(seen, "blob", "left_anti")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        for batch in batches:
            spans = [find_spans(text.as_py(), rules, patterns) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(spans, _SPANS_ARROW)], ["blob", "spans"])

    unseen.select("blob", "text").mapInArrow(scan, f"blob binary, spans {_SPANS}") \
        .select("blob", F.lit(rules_version).alias("rules_version"), "spans").write.mode("append").parquet(ledger)
    found = spark.read.parquet(ledger).filter(F.col("rules_version") == rules_version).select("blob", "spans")
    return versions.drop("blob", "spans").withColumn("blob", blob).join(found, "blob", "left")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    found = scan_versions(docs, scratch_path(spark, "secret-ledger"))
    base = ("assign", "access", "hex")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
