"""Writers for keyed Parquet tables.

Plain Parquet has no MERGE or DELETE, so every write is a pure function
``(current state, batch) -> new state`` followed by a write of the new state
to a folder of its own.  The functions here build the new state; ``write``
persists it and hands back the written table, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.joins import broadcast_if_small


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as an aggregation (``max_by`` over a struct) rather than a window
    so that partial aggregation runs before the shuffle and a hot key never
    lands whole in one task.  A struct-valued buffer has no hash-aggregate
    path, so Spark sorts each input partition locally (spilling if needed);
    the shuffle still carries at most one row per key per partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    winner = F.max_by(F.struct(*cols), ordering).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*").select(*df.columns)


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (see ``latest_per_key``)."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    winner = F.min_by(F.struct(*cols), ordering).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*").select(*df.columns)


def replace_by_key(state: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert: stored rows whose key is not in the batch, plus every batch row.

    The batch must already hold one row per key.  Stored rows keep their
    multiplicity.  When the batch's keys are few (counted), they are
    broadcast and the stored table is streamed once without a shuffle;
    otherwise both sides are shuffled on the key.
    """
    keys = broadcast_if_small(batch.select(key).distinct())
    kept = state.join(keys, on=key, how="left_anti")
    return kept.unionByName(batch.select(*state.columns))


def insert_new(state: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose value in each of ``keys`` is absent from ``state``.

    The stored keys that collide are found with a semi join against the
    (counted, broadcast when small) batch keys, so the large stored table is
    scanned once and never shuffled for a small batch.
    """
    out = batch
    for k in keys:
        wanted = broadcast_if_small(batch.select(k).distinct())
        present = state.select(k).join(wanted, on=k, how="left_semi").distinct()
        out = out.join(present, on=k, how="left_anti")
    return out


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write; any other problem is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written table.

    A partitioned write is rebalanced on its partition columns first: without
    it every task writes a file into every partition folder, and with it
    adaptive execution gathers each folder's rows while still splitting an
    oversized folder across tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # the schema of an empty table cannot be inferred


def write_counted(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> tuple[DataFrame, int]:
    """Overwrite ``path`` with ``df`` and return the written table and its row count.

    The count is an observed metric of the write itself, so no second pass
    over the data is needed.
    """
    obs = Observation("written_rows")
    written = write(df.observe(obs, F.count(F.lit(1)).alias("n")), path, partition_by=partition_by)
    return written, int(obs.get["n"])
