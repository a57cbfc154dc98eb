"""Web archives (WARC 1.1): one gzip member per record, written and read in parallel.

Writing goes through Spark's own file writer, so archives land wherever Spark
can write and a lost executor leaves no partial file. Reading is sequential
within an archive and parallel over archives.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.session import scratch_path
from augur.tables import load

_GZIP = 31  # zlib's window setting for gzip members
_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 16
_EMPTY = zlib.compress(b"", wbits=_GZIP)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(record: int | None) -> str:
    return f"<urn:page:{'' if record is None else record}>"


def _number(name: str) -> int | None:
    digits = name.removeprefix("<urn:page:").rstrip(">")
    return int(digits) if digits else None


def encode_record(page: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None,
                  date: str) -> bytes:
    """One record as a gzip member; a revisit has the headers of the response but no payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if not revisit:
        block += payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page)}",
               f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe='/:?#[]@!$&()*+,;=%~')}",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        headers += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    return zlib.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, _GZIP)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, records_per_file: int = 20_000,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row under ``folder``.

    Of the rows with equal payloads of ``least_bytes`` or more, the one with the
    largest id is a response and the others are revisits of it. A null payload
    is an empty one, a row without id is always a response, and rows that repeat
    the largest id are all responses.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.octet_length(payload).cast("long").alias("size"),
                        F.sha1(payload).alias("digest"))
    first = rows.filter(F.col("size") >= least_bytes).groupBy("digest") \
        .agg(F.max("page").alias("original"), F.count(F.lit(1)).alias("copies")) \
        .filter("copies > 1").select("digest", "original")
    marked = rows.join(first, "digest", "left") \
        .withColumn("refers_to", F.when(F.col("page") < F.col("original"), F.col("original"))) \
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for row in batch.to_pylist():
                member = encode_record(row["page"], row["url"], row["payload"] or b"", row["size"], row["digest"],
                                       row["refers_to"], date)
                # A member ends with the high byte of its length, 0 below 16 MB. The
                # writer adds that byte as its line separator; an empty member ends longer ones.
                members.append((member if member[-1] == 0 else member + _EMPTY)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    marked.select("page", "url", "payload", "size", "digest", "refers_to").mapInArrow(encode, "member binary") \
        .select(F.col("member").cast("string")).write.option("lineSep", "\0") \
        .option("maxRecordsPerFile", records_per_file).text(folder)


def _inflate(archive: memoryview, at: int) -> Iterator[tuple[bytes, int]]:
    """Decompress the member at ``at`` chunk by chunk, with the position after each chunk."""
    member = zlib.decompressobj(_GZIP)
    while not member.eof:
        if at >= len(archive):
            raise ValueError("the archive ends within a record")
        chunk = archive[at:at + _CHUNK]
        data = member.decompress(chunk)
        at += len(chunk) - len(member.unused_data)
        yield data, at


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def read_records(archive: bytes) -> Iterator[dict]:
    """Records of an archive in order.

    A damaged record gives its ``problem``, and reading goes on at the next
    member that can be found.
    """
    view, at = memoryview(archive), 0
    while at < len(view):
        start, data, length, headers = at, bytearray(), None, {}
        try:
            for piece, at in _inflate(view, start):
                data += piece
                if length is None and (end := data.find(b"\r\n\r\n")) >= 0:
                    headers = _headers(bytes(data[:end]))
                    length = end + 4 + int(headers["content-length"])
            if not data:
                continue
            if length is None or data[length:] != b"\r\n\r\n":
                raise ValueError("the record's length differs from its header")
            yield _record(headers, bytes(data[end + 4:length]))
        except (ValueError, KeyError, zlib.error) as error:
            yield {"problem": f"at byte {start}: {error}"}
            at = archive.find(_MAGIC, start + 1)
            if at < 0:
                return


def _record(headers: dict[str, str], block: bytes) -> dict:
    top, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = headers["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError("the payload's digest differs from its header")
    return {"page": _number(headers["warc-record-id"]), "url": unquote(headers.get("warc-target-uri", "")),
            "record_type": headers["warc-type"], "refers_to": _number(headers.get("warc-refers-to", "")),
            "payload_bytes": int(_headers(top)["content-length"]) if revisit else len(payload),
            "payload_digest": digest, "payload": None if revisit else payload}


_FIELDS = [("page", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
           ("problem", pa.string())]


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``, digests verified.

    ``payloads=False`` leaves the payloads out after checking them. A damaged
    record is a row whose only value is ``problem``; an empty folder has no rows.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(_FIELDS)
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for row in read_records(archive.as_py()):
                    size += len(row.get("payload") or b"")
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) >= 1000 or size >= 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        decode, "page long, url string, record_type string, refers_to long, payload_bytes long, "
                "payload_digest string, payload binary, problem string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    archives = scratch_path(spark, "archives")
    write_archives(load(spark, folder, "pages"), archives)
    return read_archives(spark, archives, payloads=False) \
        .select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
