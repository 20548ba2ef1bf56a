"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings for the jobs: UTC everywhere, adaptive execution so that small
# aggregated sides become broadcast joins only after their real size is
# measured at runtime, and skewed join partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

STORE_DIR_CONF = "spark.tidewatch.store.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Queries defined and run inside see ``key`` set to ``value``."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries defined and run inside remove their shuffle files when they end.

    Otherwise these stay on disk until the driver happens to collect its garbage, so
    a job of many steps holds the shuffles of all of them at once.
    """
    return setting(spark, SHUFFLE_CLEANUP_CONF, "true")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def store_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``spark.tidewatch.store.dir`` wins; otherwise a ``tidewatch-store`` folder
    inside the shared checkpoint folder (``spark.checkpoint.dir``), else
    inside the session's SQL warehouse folder, which is where a cluster keeps
    its managed tables.
    """
    explicit = spark.conf.get(STORE_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        shared = spark.conf.get("spark.sql.warehouse.dir")
        if shared.startswith(("file:", "/")) and not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"executors may not share {shared}: set {STORE_DIR_CONF} or spark.checkpoint.dir")
    return f"{shared.rstrip('/')}/tidewatch-store"


def new_run_dir(spark: SparkSession, table: str) -> str:
    """A fresh folder for one written version of ``table``.

    New state is never written over a path that the same plan reads, so each
    write gets its own version folder.
    """
    return f"{store_dir(spark)}/{table}/run-{uuid.uuid4().hex}"
