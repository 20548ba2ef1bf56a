"""Table maintenance: retention pruning, quarantine purge and reference loading."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewatch import store
from tidewatch.catalog import DEFAULT_AS_OF, Tables
from tidewatch.session import new_run_dir
from tidewatch.stored import JobTables, read_quarantine, record_version, current_parts

PARTITION_COLUMN = "sample_month"


def _rewrite_keeping(df: DataFrame, keep, path: str) -> tuple[DataFrame, int]:
    """Write the rows satisfying ``keep`` to ``path``; count the others in the same pass
    through an observed metric."""
    obs = Observation("removed_rows")
    observed = df.observe(obs, F.count_if(~F.coalesce(keep, F.lit(False))).alias("removed"))
    written = store.write(observed.where(keep), path)
    return written, int(obs.get["removed"])


def prune_latency(spark: SparkSession, latency: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                  retention_days: int = 90, path: str | None = None) -> tuple[DataFrame, int]:
    """Keep samples at or after ``as_of - retention_days``; return the new table and the pruned count.

    The cutoff is a plain comparison, so it reaches the Parquet scan as a
    pushed filter.  A table partitioned by ``sample_month`` (the first day of
    the UTC month, as the latency ingest writes it) also gets a partition
    filter, so older month folders are skipped entirely.
    """
    path = path or new_run_dir(spark, "latency_samples")
    cutoff = as_of - timedelta(days=retention_days)
    keep = F.col("sampled_at") >= F.lit(cutoff).cast("timestamp")
    if PARTITION_COLUMN in latency.columns:
        # Whole month folders before the cutoff's UTC month are never read; their rows
        # are counted from the table's row count instead of being scanned.
        cutoff_month = cutoff.astimezone(timezone.utc).date().replace(day=1)
        keep = keep & (F.col(PARTITION_COLUMN) >= F.lit(cutoff_month))
        total = latency.count()
        written, kept = store.write_counted(latency.where(keep), path, partition_by=[PARTITION_COLUMN])
        return written, total - kept
    return _rewrite_keeping(latency, keep, path)


def purge_quarantine(spark: SparkSession, rejects: DataFrame, cutoff: datetime = DEFAULT_AS_OF,
                     path: str | None = None) -> tuple[DataFrame, int]:
    """Clear rejects quarantined at or before ``cutoff``; return what remains and the cleared count.

    On the quarantine store as the jobs append it (partitioned by the UTC
    ``quarantine_date``), folders before the cutoff's date are skipped.
    """
    path = path or new_run_dir(spark, "rejected_records")
    keep = F.col("quarantined_at") > F.lit(cutoff).cast("timestamp")
    if "quarantine_date" in rejects.columns:
        keep = keep & (F.col("quarantine_date") >= F.lit(cutoff.astimezone(timezone.utc).date()))
        total = rejects.count()
        written, kept = store.write_counted(rejects.where(keep), path, partition_by=["quarantine_date"])
        return written, total - kept
    return _rewrite_keeping(rejects, keep, path)


def latency_retention_prune(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                            retention_days: int = 90, stored: bool = False) -> DataFrame:
    """Rewrite the latency table without samples older than the retention window; return what remains."""
    t, path = JobTables(spark, tables_dir, stored), new_run_dir(spark, "latency_samples")
    written, _ = prune_latency(spark, t.latency_samples, as_of, retention_days, path)
    t.keep("latency_samples", path, written)
    return written.drop(PARTITION_COLUMN) if PARTITION_COLUMN in written.columns else written


def quarantine_purge(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rewrite the quarantine table without rejects up to the cutoff; return what remains."""
    written, _ = purge_quarantine(spark, Tables(spark, tables_dir).rejected_records, cutoff)
    return written.drop("quarantine_date") if "quarantine_date" in written.columns else written


def purge_stored_quarantine(spark: SparkSession, cutoff: datetime) -> int:
    """Clear the rejects that jobs have quarantined up to ``cutoff``; return how many."""
    rejects = read_quarantine(spark)
    if rejects is None:
        return 0
    path = new_run_dir(spark, "quarantine")
    written, cleared = purge_quarantine(spark, rejects, cutoff, path)
    record_version("quarantine", path, written, replaces=True)
    return cleared


REFERENCE_KEYS = {"cloud_regions": "region_id", "cable_systems": "cable_id", "landing_stations": "landing_id"}


def load_reference(spark: SparkSession, offered: dict[str, DataFrame],
                   current: dict[str, DataFrame] | None = None,
                   save: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """Add offered reference rows whose key is not stored yet; return the written tables.

    Existing keys win, so loading the same input twice changes nothing.  A key
    repeated inside the offer keeps its smallest row.
    """
    written = {}
    save = save or (lambda name, df: store.write(df, new_run_dir(spark, name)))
    for name, key in REFERENCE_KEYS.items():
        offer = store.earliest_per_key(offered[name], key, [F.struct(*offered[name].columns)])
        have = (current or {}).get(name)
        new_state = offer if have is None else have.unionByName(store.insert_new(have, offer, [key]))
        written[name] = save(name, new_state)
    return written


def orphan_landing_stations(stations: DataFrame, cables: DataFrame) -> DataFrame:
    """Landing stations whose cable id matches no listed cable exactly."""
    return stations.join(cables.select("cable_id"), on="cable_id", how="left_anti").select("landing_id", "cable_id")


def reference_load(spark: SparkSession, tables_dir: str, stored: bool = False) -> DataFrame:
    """Load regions, cables and landing stations keyed, and report orphan landing stations.

    With ``stored`` they are added to the reference tables that earlier such runs left.
    """
    offered, t = Tables(spark, tables_dir), JobTables(spark, tables_dir, stored)
    current = {n: getattr(t, n) for n in REFERENCE_KEYS if stored and current_parts(spark, n)}
    loaded = load_reference(spark, {n: getattr(offered, n) for n in REFERENCE_KEYS}, current, t.save)
    return orphan_landing_stations(loaded["landing_stations"], loaded["cable_systems"])


# Reference SQL (DuckDB, tables registered under their names) stating what the
# jobs above return; the tests compare the jobs with it.

LATENCY_RETENTION_PRUNE_SQL = """
SELECT * FROM latency_samples WHERE sampled_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 90 DAY
"""

QUARANTINE_PURGE_SQL = """
SELECT * FROM rejected_records WHERE quarantined_at > TIMESTAMPTZ '2027-01-01 00:00:00+00'
"""

ORPHAN_LANDING_STATIONS_SQL = """
SELECT l.landing_id, l.cable_id FROM landing_stations l
WHERE NOT EXISTS (SELECT 1 FROM cable_systems c WHERE c.cable_id = l.cable_id)
"""
