"""Scans of raw files: delimited exports with a header, rating-log lines,
line-aligned feature and label files, and big-endian image and label record
shards.

Line numbers are assigned at ingest: each file is streamed in one task (its
lines counted in order), and per-file counts -- one row per file -- give the
offsets of a global line number. ``monotonically_increasing_id`` is not a
line number, and a text scan split by byte ranges has no line numbers.
Files are opened through Arrow's file systems, so local, HDFS and object
store paths work alike.
"""

from __future__ import annotations

import re
import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _open(path: str):
    from pyarrow import fs
    if path.startswith("file:"):
        path = re.sub(r"^file:(//)?", "", path)
        if not path.startswith("/"):
            path = "/" + path
        return fs.LocalFileSystem().open_input_stream(path)
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Paths and sizes of the files matching ``pattern`` (contents are not read)."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """``(path, line, text)``: every line of every file with its 1-based number in the file."""
    files = list_files(spark, pattern)
    n = max(files.count(), 1)
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("line", T.LongType()),
                           T.StructField("text", T.StringType())])

    def read(batches):
        for pdf in batches:
            for path in pdf["path"]:
                out_l, out_t = [], []
                with _open(path) as stream:
                    rest = b""
                    i = 0
                    while True:
                        chunk = stream.read(1 << 20)
                        if not chunk:
                            break
                        parts = (rest + chunk).split(b"\n")
                        rest = parts.pop()
                        for p in parts:
                            i += 1
                            out_l.append(i)
                            out_t.append(p.decode("utf-8").rstrip("\r"))
                        if len(out_l) >= 100_000:
                            yield pd.DataFrame({"path": path, "line": out_l, "text": out_t})
                            out_l, out_t = [], []
                    if rest:
                        i += 1
                        out_l.append(i)
                        out_t.append(rest.decode("utf-8").rstrip("\r"))
                if out_l:
                    yield pd.DataFrame({"path": path, "line": out_l, "text": out_t})

    return files.repartition(n, "path").select("path").mapInPandas(read, schema)


def with_global_line(lines: DataFrame, order_key) -> DataFrame:
    """Add ``line_no``: the line's position over all files taken in ``order_key`` order."""
    counts = lines.groupBy("path").agg(F.max("line").alias("_n"), F.first(order_key).alias("_k"))
    w = Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("path", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return lines.join(F.broadcast(offsets), "path").withColumn("line_no", F.col("_off") + F.col("line")).drop("_off")


# ---------------------------------------------------------------- rating log lines

def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user::movie::rating::epoch`` lines to typed rows, and a count of rejected lines.

    An empty rating field is a null rating; a line with fewer than four fields
    or a non-numeric id is rejected.
    """
    parts = F.split(F.col("value"), "::")
    uid, mid = F.trim(parts[0]).try_cast("bigint"), F.trim(parts[1]).try_cast("bigint")
    ok = (F.size(parts) >= 4) & uid.isNotNull() & mid.isNotNull()
    typed = lines.select(ok.alias("_ok"), uid.alias("user_id"), mid.alias("movie_id"),
                         F.when(F.trim(parts[2]) != "", F.trim(parts[2]).try_cast("int")).alias("rating"),
                         F.timestamp_micros(F.round(F.trim(parts[3]).try_cast("double") * 1_000_000).cast("long"))
                         .alias("rated_at"))
    good = typed.filter("_ok").drop("_ok")
    bad = typed.agg(F.count_if(~F.col("_ok")).alias("n_rejected"))
    return good, bad


def scan_rating_log_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Typed rating rows from headerless double-colon separated text files."""
    return parse_rating_lines(spark.read.text(pattern))[0]


# ---------------------------------------------------------------- line-aligned feature files

def scan_feature_files(spark: SparkSession, data_pattern: str, label_pattern: str, names_path: str) -> DataFrame:
    """Whitespace-separated feature rows joined to label lines by line number.

    Data file ``k`` pairs with label file ``k`` (both taken in name order).
    Features are one per distinct column name, in sorted name order, a
    repeated name taking its first column. Lines with a NaN or a missing
    value are dropped.
    """
    names = [r["text"].strip() for r in numbered_lines(spark, names_path).orderBy("line").collect()
             if r["text"].strip()]  # one short line per column
    first = {}
    for i, nm in enumerate(names):
        first.setdefault(nm, i)
    picks = [first[nm] for nm in sorted(first)]
    shard = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    data = with_global_line(numbered_lines(spark, data_pattern).withColumn("_shard", shard), F.col("_shard"))
    labels = with_global_line(numbered_lines(spark, label_pattern).withColumn("_shard", shard), F.col("_shard"))
    vals = F.split(F.trim(F.col("text")), r"\s+")
    d = data.select("line_no", vals.alias("_v"))
    d = d.select("line_no", F.transform("_v", lambda t: t.try_cast("double")).alias("_x"), F.size("_v").alias("_n"))
    complete = (F.col("_n") == len(names)) & ~F.exists("_x", lambda x: x.isNull() | F.isnan(x))
    d = d.filter(complete).select("line_no", F.array(*[F.element_at("_x", i + 1) for i in picks]).alias("features"))
    lab = labels.select("line_no", F.trim("text").alias("activity")).filter(F.col("activity") != "")
    return d.join(lab, "line_no")


# ---------------------------------------------------------------- image record shards

IMAGE_MAGIC, LABEL_MAGIC = 2051, 2049
_RECORD = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("count", T.LongType()),
                        T.StructField("ordinal", T.ArrayType(T.LongType())),
                        T.StructField("values", T.ArrayType(T.ArrayType(T.ShortType())))])


def _decode(kind: str):
    def run(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                m = re.search(r"(\d+)\.(images|labels)\.idx$", path)
                shard = int(m.group(1))
                buf = bytes(content)
                if kind == "images":
                    magic, count, nr, nc = struct.unpack(">iiii", buf[:16])
                    if magic != IMAGE_MAGIC:
                        raise ValueError(f"{path}: not an image file")
                    px = np.frombuffer(buf, dtype=np.uint8, offset=16, count=count * nr * nc).reshape(count, nr * nc)
                    vals = [row.astype(np.int16).tolist() for row in px]
                else:
                    magic, count = struct.unpack(">ii", buf[:8])
                    if magic != LABEL_MAGIC:
                        raise ValueError(f"{path}: not a label file")
                    vals = [[int(v)] for v in np.frombuffer(buf, dtype=np.uint8, offset=8, count=count)]
                rows.append((shard, count, list(range(count)), vals))
            yield pd.DataFrame(rows, columns=["shard", "count", "ordinal", "values"])
    return run


def scan_image_records(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel rows from shards ``<n>.images.idx`` and ``<n>.labels.idx`` (big-endian headers).

    Each file is decoded in one task; a shard whose image and label counts
    differ is rejected whole.
    """
    base = folder.rstrip("/")
    img = spark.read.format("binaryFile").load(f"{base}/*.images.idx").mapInPandas(_decode("images"), _RECORD)
    lab = spark.read.format("binaryFile").load(f"{base}/*.labels.idx").mapInPandas(_decode("labels"), _RECORD)
    counts = img.select("shard", F.col("count").alias("_ni")).join(lab.select("shard", F.col("count").alias("_nl")), "shard")
    good = counts.filter(F.col("_ni") == F.col("_nl")).select("shard")
    ix = img.join(good, "shard").select("shard", F.explode(F.arrays_zip("ordinal", "values")).alias("r")) \
        .select("shard", F.col("r.ordinal").alias("ordinal"), F.col("r.values").alias("pixels"))
    lx = lab.join(good, "shard").select("shard", F.explode(F.arrays_zip("ordinal", "values")).alias("r")) \
        .select("shard", F.col("r.ordinal").alias("ordinal"), F.col("r.values")[0].cast("int").alias("label"))
    return ix.join(lx, ["shard", "ordinal"])


def rejected_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards whose image and label record counts differ."""
    base = folder.rstrip("/")
    img = spark.read.format("binaryFile").load(f"{base}/*.images.idx").mapInPandas(_decode("images"), _RECORD)
    lab = spark.read.format("binaryFile").load(f"{base}/*.labels.idx").mapInPandas(_decode("labels"), _RECORD)
    return img.select("shard", F.col("count").alias("images")).join(
        lab.select("shard", F.col("count").alias("labels")), "shard", "full").filter(
        F.col("images").isNull() | F.col("labels").isNull() | (F.col("images") != F.col("labels")))


def scan_csv(spark: SparkSession, pattern: str, schema: str | T.StructType | None = None, sep: str = ",",
             null_values=("", "NA")) -> DataFrame:
    """A delimited export with a header line, typed by ``schema`` or by inference.

    Spark's CSV reader takes one null spelling; here every spelling in
    ``null_values`` becomes null. With a schema, columns are read as text,
    the null spellings removed, then cast with ``try_cast`` so a malformed
    value is null rather than a failed job; header names are matched to the
    schema by name. Without a schema, Spark infers the types (one extra pass).
    Files are split by byte ranges, so a large file is read by many tasks.
    """
    reader = spark.read.option("header", "true").option("sep", sep)
    if schema is None:
        df = reader.option("inferSchema", "true").option("nullValue", null_values[0] if null_values else "").csv(pattern)
        rest = [v for v in null_values[1:]]
        if not rest:
            return df
        return df.select(*[F.when(~F.col(c).cast("string").isin(*rest), F.col(c)).alias(c) if t == "string"
                           else F.col(c) for c, t in df.dtypes])
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    raw = reader.option("inferSchema", "false").csv(pattern)
    missing = [f.name for f in struct.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"columns not in the file header: {missing}")
    cols = []
    for f in struct.fields:
        text = F.col(f.name)
        kept = F.when(~text.isin(*null_values), text) if null_values else text
        cols.append((kept if isinstance(f.dataType, T.StringType) else kept.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)
