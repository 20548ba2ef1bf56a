"""Spatial jobs: incident-region proximity, vessels near faults, exposure and risk cells."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.catalog import DEFAULT_AS_OF, Tables
from tidewatch.operators import cells, latest, proximity, scoring
from tidewatch.stored import JobTables, publish_counted


def incident_region_proximity(spark: SparkSession, tables_dir: str, radius_km: float | None = 2000.0) -> DataFrame:
    """Every incident paired with every cloud region within the radius."""
    t = Tables(spark, tables_dir)
    return proximity.incident_region_proximity(t.cable_incidents, t.cloud_regions, radius_km)


def vessels_near_faults(spark: SparkSession, tables_dir: str, radius_km: float = 50.0,
                        lookback_hours: float = 72.0) -> DataFrame:
    """Vessels seen near each fault before its detection."""
    t = Tables(spark, tables_dir)
    return proximity.vessels_near_faults(t.cable_incidents, t.vessel_positions, radius_km, lookback_hours)


def shadow_fleet_near_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active faults with flagged shadow-fleet vessels nearby."""
    t = Tables(spark, tables_dir)
    return proximity.flagged_vessels_near_active_faults(t.cable_incidents, t.vessel_positions)


def reported_vessel_check(spark: SparkSession, tables_dir: str, radius_km: float = 50.0,
                          lookback_hours: float = 72.0) -> DataFrame:
    """Vessels each incident reports versus vessels the position table shows near the fault."""
    t = Tables(spark, tables_dir)
    near = proximity.vessels_near_faults(t.cable_incidents, t.vessel_positions, radius_km, lookback_hours, reports=True)
    return proximity.reported_vessel_check(t.cable_incidents, near)


def _exposure(t: Tables, radius_km: float | None, as_of: datetime) -> DataFrame:
    # Only active incidents count, so they are filtered before the pair search.
    active = t.cable_incidents.where(latest.is_active(F.col("status")))
    pairs = proximity.incident_region_pairs(active, t.cloud_regions, radius_km)
    scores = scoring.cable_risk_scores(t.cable_systems, t.cable_incidents, t.weather_samples, t.news_signals, as_of)
    anomaly = latest.region_latest_anomaly(t.cloud_regions, t.latency_samples)
    return proximity.region_risk_exposure(pairs, scores, anomaly)


def region_risk_exposure(spark: SparkSession, tables_dir: str, radius_km: float | None = 2000.0,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cloud regions near active faults with the worst affected cable score and their anomaly."""
    return _exposure(Tables(spark, tables_dir), radius_km, as_of)


def provider_exposure_summary(spark: SparkSession, tables_dir: str, radius_km: float | None = 2000.0,
                              as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per provider, its regions near active faults and the worst cable risk among them."""
    t = Tables(spark, tables_dir)
    return proximity.provider_exposure_summary(_exposure(t, radius_km, as_of), t.cloud_regions)


def refresh_risk_cells(spark: SparkSession, incidents: DataFrame, resolution: int = 3,
                       as_of: datetime = DEFAULT_AS_OF, stored: bool = False) -> tuple[DataFrame, int]:
    """Rebuild the risk-cell table; return the written table and its row count.

    With ``stored``, later runs that build on each other find it as ``risk_cells``.
    """
    return publish_counted(spark, "risk_cells", cells.risk_cells(incidents, resolution, as_of), stored)


def risk_cell_refresh(spark: SparkSession, tables_dir: str, resolution: int = 3,
                      as_of: datetime = DEFAULT_AS_OF, stored: bool = False) -> DataFrame:
    """Rebuild the hexagonal risk-cell table from all incidents and return it."""
    written, _ = refresh_risk_cells(spark, JobTables(spark, tables_dir, stored).cable_incidents, resolution, as_of, stored)
    return written


# Reference SQL (DuckDB, tables registered under their names) stating what the
# jobs above return by brute force; the tests compare the jobs with it.

_ACTIVE = "status IN ('cut', 'degraded', 'under_repair')"


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(2 * 6371.0 * asin(LEAST(1.0, sqrt({h}))))"


INCIDENT_REGION_PAIRS_SQL = f"""
SELECT i.incident_id, i.cable_id, i.status, i.lat AS incident_lat, i.lon AS incident_lon, r.region_id, r.provider,
       r.display_name, r.lat AS region_lat, r.lon AS region_lon,
       {_haversine_sql('i.lat', 'i.lon', 'r.lat', 'r.lon')} AS distance_km
FROM cable_incidents i, cloud_regions r
WHERE {_haversine_sql('i.lat', 'i.lon', 'r.lat', 'r.lon')} <= 2000.0
"""

INCIDENT_REGION_PROXIMITY_SQL = INCIDENT_REGION_PAIRS_SQL

VESSELS_NEAR_FAULTS_SQL = f"""
SELECT i.incident_id, p.mmsi, MAX(p.vessel_name) AS vessel_name, MAX(p.flag_state) AS flag_state,
       MIN({_haversine_sql('i.lat', 'i.lon', 'p.lat', 'p.lon')}) AS distance_to_fault_km,
       COALESCE(BOOL_OR(p.is_flagged_shadow_fleet), false) AS is_flagged_shadow_fleet
FROM cable_incidents i JOIN vessel_positions p
  ON p.observed_at BETWEEN i.detected_at - INTERVAL 72 HOUR AND i.detected_at
WHERE length(p.mmsi) = 9 AND {_haversine_sql('i.lat', 'i.lon', 'p.lat', 'p.lon')} <= 50.0
GROUP BY i.incident_id, p.mmsi
"""

SHADOW_FLEET_NEAR_FAULTS_SQL = f"""
SELECT v.incident_id, i.cable_id, COUNT(DISTINCT v.mmsi) AS flagged_vessel_count,
       MIN(v.distance_to_fault_km) AS nearest_flagged_km, list_sort(list(DISTINCT v.mmsi)) AS flagged_mmsis
FROM ({VESSELS_NEAR_FAULTS_SQL}) v JOIN cable_incidents i ON i.incident_id = v.incident_id
WHERE v.is_flagged_shadow_fleet AND i.{_ACTIVE}
GROUP BY v.incident_id, i.cable_id
"""


def _exposure_sql() -> str:
    from tidewatch.plans.reports import REGION_LATEST_ANOMALY_SQL
    from tidewatch.plans.scores import CABLE_RISK_SCORES_SQL

    return f"""
SELECT p.region_id, p.provider, COUNT(DISTINCT p.incident_id) AS active_incident_count, MIN(p.distance_km) AS nearest_km,
       list_sort(list(DISTINCT p.cable_id)) AS exposed_cable_ids,
       COALESCE(MAX(s.composite_score), 0.0) AS max_composite_score, COALESCE(MAX(a.anomaly_score), 0.0) AS anomaly_score
FROM ({INCIDENT_REGION_PAIRS_SQL}) p
LEFT JOIN ({CABLE_RISK_SCORES_SQL}) s ON s.cable_id = p.cable_id
LEFT JOIN ({REGION_LATEST_ANOMALY_SQL}) a ON a.region_id = p.region_id
WHERE p.{_ACTIVE}
GROUP BY p.region_id, p.provider
"""


REGION_RISK_EXPOSURE_SQL = _exposure_sql()

PROVIDER_EXPOSURE_SUMMARY_SQL = f"""
SELECT e.provider, COUNT(*) AS exposed_regions,
       (SELECT COUNT(*) FROM cloud_regions r WHERE r.provider = e.provider) AS total_regions,
       MAX(e.max_composite_score) AS max_composite_score, list_sort(list(e.region_id)) AS exposed_region_ids
FROM ({REGION_RISK_EXPOSURE_SQL}) e GROUP BY e.provider
"""

REPORTED_VESSEL_CHECK_SQL = f"""
WITH rep AS (
  SELECT incident_id, v.mmsi AS mmsi, MIN(v.distance_to_fault_km) AS reported_km,
         COALESCE(BOOL_OR(v.is_flagged_shadow_fleet), false) AS rflag
  FROM (SELECT incident_id, UNNEST(vessel_correlations) AS v FROM cable_incidents) GROUP BY incident_id, v.mmsi),
seen AS ({VESSELS_NEAR_FAULTS_SQL})
SELECT COALESCE(r.incident_id, s.incident_id) AS incident_id, COALESCE(r.mmsi, s.mmsi) AS mmsi,
       r.incident_id IS NOT NULL AS reported, s.incident_id IS NOT NULL AS seen,
       r.reported_km, s.distance_to_fault_km AS seen_km,
       CASE WHEN r.incident_id IS NOT NULL AND s.incident_id IS NOT NULL
            THEN r.rflag = s.is_flagged_shadow_fleet END AS shadow_flag_agrees
FROM rep r FULL OUTER JOIN seen s ON r.incident_id = s.incident_id AND r.mmsi = s.mmsi
"""


def incident_route_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every incident to its cable's route, and whether its zone matches the cable's."""
    from tidewatch.operators import routes

    t = Tables(spark, tables_dir)
    return routes.incident_route_distance(t.cable_incidents, t.cable_systems)
