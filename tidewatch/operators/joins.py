"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (in rows) that is broadcast by hand; beyond it the join shuffles.
# Half a million rows of a UUID key is about 30 MB once hashed, which the
# driver collects and every executor holds.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; a larger side is left to a shuffle join.

    Counting costs one pass over a small reference table, and it proves the
    bound instead of trusting a file-size estimate.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
