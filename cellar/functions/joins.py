"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that a broadcast side may hold; as rows in memory they take a few times more.
BROADCAST_BYTES = 32 << 20


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether all rows of ``df``, written as JSON, take at most ``max_bytes``; one aggregate over it."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("size")).first()["size"]
    return (size or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast only when its measured size is at most ``max_bytes``.

    A larger side is returned unmarked and Spark joins it with a shuffle, so a
    side that grows with the data, in rows or in their length, is never
    broadcast by accident.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
