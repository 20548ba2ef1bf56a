"""Table names, stored schemas and the fixed vocabularies of the risk model."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Default evaluation instant for "now" in every job; callers pass their own.
DEFAULT_AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)

# Enumerations of the incident and brief models, in declared order.
FAULT_TYPES = (
    "anchor_drag", "seismic_activity", "fishing_trawler", "suspected_sabotage",
    "shark_bite", "equipment_failure", "unknown",
)
STATUSES = ("active", "degraded", "cut", "under_repair", "planned")
RISK_LEVELS = ("low", "medium", "high", "critical")
PROVIDERS = ("aws", "azure", "gcp", "oci")
ZONES = (
    "red_sea_bab_el_mandeb", "baltic_sea", "taiwan_luzon_strait",
    "malacca_singapore_strait", "west_africa_coast", "egypt_land_bridge", "other",
)
# Statuses that make an incident "active" (a cable that is hurt right now).
# The status "active" itself means a healthy cable.
ACTIVE_STATUSES = ("cut", "degraded", "under_repair")

VESSEL_DDL = (
    "struct<mmsi:string,vessel_name:string,flag_state:string,"
    "distance_to_fault_km:double,is_flagged_shadow_fleet:boolean>"
)
ACTION_DDL = "struct<action:string,priority:string,rationale:string>"

# Stored table schemas (Spark DDL).
SCHEMAS = {
    "cable_incidents": (
        "incident_id string, cable_id string, fault_type string, status string, zone string, "
        "lat double, lon double, detected_at timestamp, reported_by string, "
        "affected_segment_km double, repair_vessel_assigned string, estimated_repair_days int, "
        f"vessel_correlations array<{VESSEL_DDL}>, raw_source_payload string, ingested_at timestamp"
    ),
    "latency_samples": (
        "metric_id string, provider string, origin_region string, destination_region string, "
        "sampled_at timestamp, latency_ms double, baseline_latency_ms double, "
        "packet_loss_pct double, anomaly_score double, nearest_cable_id string"
    ),
    "weather_samples": (
        "sample_id string, cable_id string, zone string, sample_lat double, sample_lon double, "
        "sampled_at timestamp, wind_speed_kmh double, wind_gust_kmh double, wave_height_m double, "
        "precipitation_mm double, weather_fault_probability double, repair_vessel_delayed boolean, "
        "raw_payload string"
    ),
    "news_signals": (
        "news_id string, source string, title string, link string, published_at timestamp, "
        "zone string, severity string, matched_keywords array<string>, raw_payload string"
    ),
    "risk_briefs": (
        "brief_id string, generated_at timestamp, related_incident_ids array<string>, "
        "headline string, executive_summary string, risk_level string, affected_zones array<string>, "
        "affected_cloud_providers array<string>, estimated_impacted_traffic_pct double, "
        f"confidence_score double, recommended_actions array<{ACTION_DDL}>, model_version string, "
        "raw_llm_response string"
    ),
    "cable_risk_scores": (
        "cable_id string, zone string, incident_score double, weather_score double, "
        "news_score double, composite_score double, max_news_severity string, "
        "repair_delayed boolean, computed_at timestamp"
    ),
    "rejected_records": "quarantined_at timestamp, feed string, reason string, payload string",
    "cloud_regions": (
        "region_id string, provider string, region_code string, display_name string, lat double, lon double, "
        "tier string"
    ),
    "cable_systems": (
        "cable_id string, cable_name string, owner_consortium string, rfs_year smallint, capacity_tbps double, "
        "length_km double, route array<struct<lon:double,lat:double>>, zone string, hyperscaler_owned boolean, "
        "metadata string, updated_at timestamp"
    ),
    "landing_stations": (
        "landing_id string, cable_id string, station_name string, country string, lat double, lon double, "
        "nearest_cloud_region string"
    ),
    "feed_responses": (
        "response_id bigint, cycle_id bigint, feed string, request_key string, "
        "fetched_at timestamp, http_status int, body string"
    ),
}


def column_names(table: str) -> list[str]:
    """Top-level column names of a stored table, in schema order."""
    names, depth, start, ddl = [], 0, 0, SCHEMAS[table]
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, root).cable_incidents``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
