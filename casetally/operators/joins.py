"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup may have to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast after checking that it has at most `max_rows` rows.

    Lookups and per-file tables are small by design, but nothing stops a caller
    from passing a large one; past the limit the DataFrame is returned as is and
    Spark plans a shuffle join (with adaptive skew handling) instead.  Nothing is
    cached: Spark finds cached plans by folder, so a later call would miss files
    that have landed there since.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def null_safe_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on `key` where a missing key matches a missing key.

    Each matching right row gives an output row; the right key is dropped.
    """
    r = right.withColumnRenamed(key, "_rkey")
    return left.join(r, left[key].eqNullSafe(r["_rkey"]), "left").drop("_rkey")
