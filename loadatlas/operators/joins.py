"""Join helpers: broadcast a side only after checking how big it is.

A crosswalk or a per-key lookup is usually small next to the load, and
broadcasting it means the load is never shuffled. Spark's own estimate for
a Parquet scan is the compressed file size, which both under- and
over-states the in-memory table, so the side is counted first and its size
estimated from its schema. Past the limit the join is left to Spark: a
sort-merge join, with adaptive execution splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, ByteType, DataType, DateType, IntegerType,
                               ShortType, StringType)

# Broadcast sides up to this estimated in-memory size (bytes).
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


def _field_bytes(t: DataType) -> int:
    if isinstance(t, (StringType, BinaryType)):
        return 40
    if isinstance(t, (BooleanType, ByteType)):
        return 1
    if isinstance(t, (ShortType, IntegerType, DateType)):
        return 4
    return 8


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rough in-memory size of ``rows`` rows of ``df`` (hash-table overhead included)."""
    per_row = 32 + sum(_field_bytes(f.dataType) for f in df.schema.fields)
    return rows * per_row


def sized_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its counted size is under ``limit``, else ``df``."""
    rows = df.count()
    return F.broadcast(df) if estimated_bytes(df, rows) <= limit else df


def by_key(df: DataFrame) -> DataFrame:
    """``df`` marked to be joined by shuffling both sides, never by a broadcast.

    For rows exploded from a few large ones, such as the segments of a
    boundary: Spark estimates them by the size of the stored file and would
    broadcast millions of them.
    """
    return df.hint("merge")
