"""Tables that persist between runs: where jobs put new versions, and how later runs find them.

Every written version of a table is a folder of its own. A small history table
lists them in order, each either replacing what was there or adding to it, so the
current state is the last replacement and everything added since. Keyed tables that
grow by updates also have a log per version: a run writes only its own winners, and
readers merge them. A new version starts with an empty log.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tidewatch import store
from tidewatch.catalog import Tables
from tidewatch.functions.dates import utc_date
from tidewatch.session import new_run_dir, store_dir
from tidewatch.streaming.keyed_log import KeyedLog

HISTORY = "path string, schema string, replaces boolean, at long"
# Within and across batches the latest landed copy of an item wins.
FEED_ORDER = ["fetched_at", "response_id", "item_pos"]
UPDATED_BY_KEY = {"cable_incidents": "incident_id", "latency_samples": "metric_id"}


def record_version(table: str, path: str, written: DataFrame, replaces: bool) -> None:
    """Make ``written``, which is in the folder ``path``, the current state of ``table``, or a part added to it."""
    spark = written.sparkSession
    entry = spark.createDataFrame([(path, written.schema.json(), replaces, time.time_ns())], HISTORY)
    entry.coalesce(1).write.mode("append").parquet(f"{store_dir(spark)}/_history/{table}")


def publish_counted(spark: SparkSession, table: str, df: DataFrame, stored: bool) -> tuple[DataFrame, int]:
    """Write ``df`` as a new version of ``table`` and return it with its row count; with ``stored`` it becomes the current one."""
    path = new_run_dir(spark, table)
    written, rows = store.write_counted(df, path)
    if stored:
        record_version(table, path, written, replaces=True)
    return written, rows


def current_parts(spark: SparkSession, table: str) -> list[Row]:
    """The history entries that make up the current state of ``table``; none before its first version."""
    history = store.read_if_exists(spark, f"{store_dir(spark)}/_history/{table}")
    parts: list[Row] = []
    for entry in history.orderBy("at").collect() if history is not None else []:  # one row per run
        parts = [entry] if entry.replaces else [*parts, entry]
    return parts


def read_parts(spark: SparkSession, parts: Sequence[Row]) -> DataFrame:
    """The rows of several version folders; columns that a folder lacks are null."""
    tables = [spark.read.schema(StructType.fromJson(json.loads(p.schema))).parquet(p.path) for p in parts]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table, allowMissingColumns=True)
    return out


class JobTables(Tables):
    """The tables a job reads and writes.

    By default every table is the one in ``root``, so repeated runs agree. With
    ``stored``, tables that earlier runs have written come from the store instead, and
    what this run writes becomes their next version.
    """

    def __init__(self, spark: SparkSession, root: str, stored: bool = False):
        super().__init__(spark, root)
        self.stored = stored

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        base, version = self._base(name)
        if self.stored and name in UPDATED_BY_KEY:
            return self._log(name, version).merged(base)
        return base

    def _base(self, name: str) -> tuple[DataFrame, str]:
        parts = current_parts(self.spark, name) if self.stored else []
        if not parts:
            return super().__getattr__(name), "given"
        rows = read_parts(self.spark, parts)
        if not parts[0].replaces:  # only added to so far
            rows = super().__getattr__(name).unionByName(rows, allowMissingColumns=True)
        return rows, parts[-1].path.rsplit("/", 1)[-1]

    def _log(self, name: str, version: str) -> KeyedLog:
        path = f"{store_dir(self.spark)}/{name}_updates/{version}" if self.stored else new_run_dir(self.spark, f"{name}_updates")
        return KeyedLog(self.spark, path, UPDATED_BY_KEY[name], FEED_ORDER)

    def update(self, name: str, winners: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Log one batch of rows (one per key, with the feed order) and return the table with them."""
        base, version = self._base(name)
        log = self._log(name, version)
        log.write_batch(time.time_ns(), winners)
        return log.merged(base, columns)

    def compact(self, name: str) -> DataFrame:
        """Fold the updates logged for ``name`` into a new version of the table, which starts with an empty log."""
        if not self.stored:
            raise ValueError("only tables that carry over between runs have a log to fold in")
        return self.save(name, getattr(self, name))

    def save(self, name: str, df: DataFrame, replaces: bool = True, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name``, or as rows added to it, and return what was written."""
        path = new_run_dir(self.spark, name)
        written = store.write(df, path, partition_by=partition_by)
        self.keep(name, path, written, replaces)
        return written

    def keep(self, name: str, path: str, written: DataFrame, replaces: bool = True) -> None:
        """Record an already written folder as the next version of ``name``, when runs build on each other."""
        if self.stored:
            record_version(name, path, written, replaces)


def append_quarantine(spark: SparkSession, rejects: DataFrame) -> DataFrame:
    """Add rejects to the quarantine store, partitioned by their UTC date, and return them as written."""
    path = new_run_dir(spark, "quarantine")
    written = store.write(rejects.withColumn("quarantine_date", utc_date(rejects["quarantined_at"])), path, partition_by=["quarantine_date"])
    record_version("quarantine", path, written, replaces=False)
    return written


def read_quarantine(spark: SparkSession) -> DataFrame | None:
    """All quarantined rejects, or None before the first. A batch that was run again counts once."""
    parts = current_parts(spark, "quarantine")
    return read_parts(spark, parts).distinct() if parts else None
