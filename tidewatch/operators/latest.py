"""Latest-per-key and newest-N reports.

Latest-per-key is an aggregation (``max_by`` over a struct) rather than a
``row_number`` window: partial aggregation runs before the shuffle, so a key
that holds a third of the rows (one busy probe region) never sits whole in
one task.  Newest-N uses ``orderBy().limit()``, which Spark runs as a
per-partition top-N followed by a merge of N rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.catalog import ACTIVE_STATUSES


def _latest(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    winner = F.max_by(F.struct(*values), F.struct(*order)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def latest_weather(weather: DataFrame) -> DataFrame:
    """Newest sample per zone text (ties: greatest sample_id), highest probability first."""
    values = ["sample_id", "sampled_at", "wave_height_m", "wind_gust_kmh",
              "weather_fault_probability", "repair_vessel_delayed"]
    out = _latest(weather, ["zone"], ["sampled_at", "sample_id", "weather_fault_probability",
                                      "wave_height_m", "wind_gust_kmh"], values)
    return out.select("zone", *values).orderBy(F.desc("weather_fault_probability"), F.asc("zone"))


def latest_anomaly(latency: DataFrame) -> DataFrame:
    """Newest probe per (origin region, provider), whatever its destination."""
    order = ["sampled_at", "metric_id", "anomaly_score", "latency_ms", "destination_region"]
    values = ["metric_id", "sampled_at", "destination_region", "latency_ms", "anomaly_score"]
    return _latest(latency, ["origin_region", "provider"], order, values)


def region_latest_anomaly(regions: DataFrame, latency: DataFrame) -> DataFrame:
    """Every region with the anomaly score of its newest probe (0 and a null time when none)."""
    la = latest_anomaly(latency).select(
        F.col("origin_region").alias("region_code"), "provider",
        F.col("anomaly_score").alias("_score"), F.col("sampled_at").alias("_at"),
    )
    return regions.join(la, on=["provider", "region_code"], how="left").select(
        "region_id", "provider", "region_code", "display_name", "lat", "lon",
        F.coalesce(F.col("_score"), F.lit(0.0)).alias("anomaly_score"),
        F.col("_at").alias("sampled_at"),
    )


def cable_latest_status(cables: DataFrame, incidents: DataFrame) -> DataFrame:
    """Status of each listed cable's most recent incident (ties: greatest id), else ``active``."""
    last = incidents.groupBy("cable_id").agg(
        F.max_by(F.struct("status", "incident_id"), F.struct("detected_at", "incident_id")).alias("_w")
    )
    return cables.select("cable_id").join(last, on="cable_id", how="left").select(
        "cable_id",
        F.coalesce(F.col("_w.status"), F.lit("active")).alias("status"),
        F.col("_w.incident_id").alias("incident_id"),
    )


def is_active(status: Column) -> Column:
    return F.coalesce(status.isin(*ACTIVE_STATUSES), F.lit(False))


def _active_order() -> list[Column]:
    return [F.desc("detected_at"), F.asc("incident_id")]


def active_incidents(incidents: DataFrame) -> DataFrame:
    """All active incidents (cut, degraded, under repair), newest first."""
    return (
        incidents.where(is_active(F.col("status")))
        .select("incident_id", "cable_id", "fault_type", "status", "zone", "lon", "lat",
                "detected_at", "estimated_repair_days")
        .orderBy(*_active_order())
    )


def _rank_limited(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def top_active_incidents(incidents: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest active incidents with reporter and correlated vessels."""
    cols = ["incident_id", "cable_id", "fault_type", "status", "zone", "lat", "lon", "detected_at",
            "estimated_repair_days", "reported_by", "vessel_correlations"]
    active = incidents.where(is_active(F.col("status"))).select(*cols)
    return _rank_limited(active, _active_order(), n)


def latest_news(news: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` newest headlines (ties by link)."""
    cols = ["news_id", "source", "title", "link", "published_at", "zone", "severity"]
    return _rank_limited(news.select(*cols), [F.desc("published_at"), F.asc("link")], n)


def latest_briefs(briefs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest briefs without actions or raw model text (ties by brief id)."""
    cols = ["brief_id", "generated_at", "related_incident_ids", "headline", "executive_summary",
            "risk_level", "affected_zones", "affected_cloud_providers",
            "estimated_impacted_traffic_pct", "confidence_score", "model_version"]
    return _rank_limited(briefs.select(*cols), [F.desc("generated_at"), F.asc("brief_id")], n)
