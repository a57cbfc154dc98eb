"""Repeatable randomness: every draw is a hash of ``(seed, id)``.

``rand`` and ``randomSplit`` depend on partitioning; a hash of the row id does
not, so splits, folds and resamples are the same on any cluster layout. The
draw is the first 8 hex digits of ``md5('<seed>:<id>')`` read as an unsigned
integer, which DuckDB and ``hashlib`` compute identically.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def hash_text(*parts) -> Column:
    """The text ``'<p1>:<p2>:...'`` of columns or literals."""
    return F.concat_ws(":", *[_as_col(p).cast("string") for p in parts])


def hash_u32(*parts) -> Column:
    """First 8 hex digits of md5 of ``'<p1>:<p2>...'`` as an unsigned integer."""
    return F.conv(F.substring(F.md5(hash_text(*parts)), 1, 8), 16, 10).cast("long")


def hash_u60(*parts) -> Column:
    """First 15 hex digits of md5 of ``'<p1>:<p2>...'`` as an unsigned integer."""
    return F.conv(F.substring(F.md5(hash_text(*parts)), 1, 15), 16, 10).cast("long")


def py_hash_u32(*parts) -> int:
    """The same draw computed in Python."""
    text = ":".join(str(p) for p in parts)
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def duckdb_hash_u32(text_sql: str) -> str:
    """The DuckDB expression of :func:`hash_u32` over a text expression."""
    return f"('0x' || substr(md5({text_sql}), 1, 8))::UBIGINT"
