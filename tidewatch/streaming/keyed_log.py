"""A keyed table kept as a base table plus an append-only log of per-batch updates.

Each micro-batch writes only its own winners, to ``<path>/batch_id=<n>``, and
overwrites that folder when the batch is replayed, so a replay after a
failure changes nothing.  Readers merge the log: per key the winner under the
given order across all logged batches, replacing the base rows of that key.
Rewriting a large base table on every micro-batch is avoided; a compaction
job can fold the log into a new base.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import store


class KeyedLog:
    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str], latest_wins: bool = True):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = list(order)
        self.latest_wins = latest_wins

    def write_batch(self, batch_id: int, rows: DataFrame) -> None:
        """Record one micro-batch's rows (already one per key), replacing an earlier attempt."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def updates(self) -> DataFrame | None:
        """Winner per key over all logged batches, or None before the first batch."""
        logged = store.read_if_exists(self.spark, self.path)
        if logged is None:
            return None
        logged = logged.drop("batch_id")
        pick = store.latest_per_key if self.latest_wins else store.earliest_per_key
        return pick(logged, self.key, self.order)

    def merged(self, base: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Base rows whose key has no update, plus the winning updates (in ``columns`` order)."""
        cols = list(columns or base.columns)
        upd = self.updates()
        if upd is None:
            return base.select(*cols)
        return store.replace_by_key(base.select(*cols), upd.select(*cols), self.key)

    def compact(self, base: DataFrame, path: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Write the merged table to ``path`` as a new base and return it.

        The caller then builds a new log over a fresh folder with the returned
        base; the old base and log stay untouched, so a failed compaction
        leaves the previous state readable.
        """
        return store.write(self.merged(base, columns), path)


def order_key(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])
