"""One-row and per-group summaries of the fault picture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.catalog import ZONES
from tidewatch.operators.latest import cable_latest_status, is_active, latest_weather
from tidewatch.operators.scoring import zone_news_score, zone_weather_score


def risk_summary(incidents: DataFrame) -> DataFrame:
    """Active faults, cuts, zones with an active fault, and mean repair days of cut and
    under-repair incidents (0 when there are none), in one pass."""
    active = is_active(F.col("status"))
    repairing = F.col("status").isin("cut", "under_repair")
    return incidents.agg(
        F.count_if(active).cast("bigint").alias("active_faults"),
        F.count_if(F.col("status") == "cut").cast("bigint").alias("cuts"),
        F.countDistinct(F.when(active, F.col("zone"))).cast("bigint").alias("active_zones"),
        F.coalesce(F.avg(F.when(repairing, F.col("estimated_repair_days"))), F.lit(0.0))
        .cast("double").alias("mean_repair_days"),
    )


def fault_alert_level(incidents: DataFrame) -> DataFrame:
    """``crit`` if any cable is cut, else ``warn`` if any incident is active, else ``ok``."""
    agg = incidents.agg(
        F.count_if(F.col("status") == "cut").alias("_cuts"),
        F.count_if(is_active(F.col("status"))).alias("_active"),
    )
    return agg.select(
        F.when(F.col("_cuts") > 0, "crit").when(F.col("_active") > 0, "warn").otherwise("ok").alias("alert_level")
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_summary(rejects: DataFrame) -> DataFrame:
    """Rejects per (feed, reason) with the newest quarantine time."""
    return rejects.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("reject_count"), F.max("quarantined_at").alias("newest_at")
    )


def list_quarantine(rejects: DataFrame, n: int | None = None) -> DataFrame:
    """Rejects newest first (ties by feed, reason and payload), optionally only the first ``n``."""
    ordered = rejects.orderBy(F.desc("quarantined_at"), "feed", "reason", "payload")
    return ordered.limit(n) if n is not None else ordered


def zone_risk_overview(spark: SparkSession, cables: DataFrame, incidents: DataFrame,
                       weather: DataFrame, news: DataFrame) -> DataFrame:
    """One row per risk zone: listed cables, active faults and cuts, all-time weather and
    news scores, and the latest weather reading."""
    zones = spark.range(1).select(F.explode(F.array(*[F.lit(z) for z in ZONES])).alias("zone"))
    listed = cables.groupBy("zone").agg(F.count(F.lit(1)).alias("listed_cables"))
    faults = incidents.groupBy("zone").agg(
        F.count_if(is_active(F.col("status"))).alias("active_incidents"),
        F.count_if(F.col("status") == "cut").alias("cuts"),
    )
    latest = latest_weather(weather).select("zone", F.col("weather_fault_probability").alias("latest_fault_probability"))
    out = (
        zones.join(listed, "zone", "left").join(faults, "zone", "left")
        .join(zone_weather_score(weather), "zone", "left").join(latest, "zone", "left")
        .join(zone_news_score(news), "zone", "left")
    )
    return out.select(
        "zone",
        F.coalesce("listed_cables", F.lit(0)).cast("bigint").alias("listed_cables"),
        F.coalesce("active_incidents", F.lit(0)).cast("bigint").alias("active_incidents"),
        F.coalesce("cuts", F.lit(0)).cast("bigint").alias("cuts"),
        F.coalesce("weather_score", F.lit(0.0)).alias("weather_score"),
        F.coalesce("repair_delayed", F.lit(False)).alias("repair_delayed"),
        "latest_fault_probability",
        F.coalesce("news_score", F.lit(0.0)).alias("news_score"),
        "max_news_severity",
    )


def cable_status_board(cables: DataFrame, incidents: DataFrame, scores: DataFrame,
                       stations: DataFrame) -> DataFrame:
    """Per listed cable: latest status, active incident count, composite score, known ends.

    A listed cable has both ends exactly when some landing station names it,
    so the ends flag needs only the distinct station cable ids.
    """
    active = incidents.groupBy("cable_id").agg(F.count_if(is_active(F.col("status"))).alias("_n"))
    ends = stations.select("cable_id").distinct().select("cable_id", F.lit(True).alias("_ends"))
    return (
        cable_latest_status(cables, incidents)
        .join(active, "cable_id", "left")
        .join(scores.select("cable_id", "composite_score"), "cable_id", "left")
        .join(ends, "cable_id", "left")
        .select(
            "cable_id", "status",
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("active_incident_count"),
            "composite_score",
            F.coalesce("_ends", F.lit(False)).alias("has_endpoints"),
        )
    )
