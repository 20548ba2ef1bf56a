"""Report jobs over the stored tables: latest readings, summaries, checks and map layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewatch.catalog import DEFAULT_AS_OF, Tables
from tidewatch.operators import latest, layers, network, quality, scoring, summaries
from tidewatch.plans.scores import CABLE_RISK_SCORES_SQL, ZONE_NEWS_SCORE_SQL


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active faults, cuts, affected zones and mean repair time."""
    return summaries.risk_summary(Tables(spark, tables_dir).cable_incidents)


def store_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the main stored tables."""
    t = Tables(spark, tables_dir)
    names = ["cable_incidents", "cloud_regions", "risk_briefs", "latency_samples", "rejected_records"]
    return summaries.row_counts({n: getattr(t, n) for n in names})


def fault_alert_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One network-wide alert level."""
    return summaries.fault_alert_level(Tables(spark, tables_dir).cable_incidents)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rejects per feed and reason."""
    return summaries.quarantine_summary(Tables(spark, tables_dir).rejected_records)


def latest_news(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The newest headlines, ranked."""
    return latest.latest_news(Tables(spark, tables_dir).news_signals, n)


def latest_briefs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The newest risk briefs, ranked, without actions or raw text."""
    return latest.latest_briefs(Tables(spark, tables_dir).risk_briefs, n)


def active_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All active incidents, newest first."""
    return latest.active_incidents(Tables(spark, tables_dir).cable_incidents)


def top_active_incidents(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The newest active incidents with reporter and vessels, ranked."""
    return latest.top_active_incidents(Tables(spark, tables_dir).cable_incidents, n)


def latest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest weather sample per zone."""
    return latest.latest_weather(Tables(spark, tables_dir).weather_samples)


def latest_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest probe per origin region and provider."""
    return latest.latest_anomaly(Tables(spark, tables_dir).latency_samples)


def region_latest_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cloud region with its latest anomaly score."""
    t = Tables(spark, tables_dir)
    return latest.region_latest_anomaly(t.cloud_regions, t.latency_samples)


def cable_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each cable's most recent incident."""
    t = Tables(spark, tables_dir)
    return latest.cable_latest_status(t.cable_systems, t.cable_incidents)


def cable_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source and target landing station of each cable, with its latest status."""
    t = Tables(spark, tables_dir)
    return network.cable_endpoints(t.cable_systems, t.landing_stations, t.cable_incidents)


def cable_route_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cable route exploded into ordered points."""
    return network.cable_route_points(Tables(spark, tables_dir).cable_systems)


def enrich_zone_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents joined to probe anomalies whose origin region equals the incident zone."""
    t = Tables(spark, tables_dir)
    return network.enrich_zone_anomaly(t.cable_incidents, t.latency_samples)


def incident_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rule violation counts of the incident batch gate."""
    return quality.incident_gate(Tables(spark, tables_dir).cable_incidents)


def latency_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rule violation counts of the latency batch gate."""
    return quality.latency_gate(Tables(spark, tables_dir).latency_samples)


def weather_signal_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored weather samples rescored and compared with their stored scores."""
    return quality.weather_signal_recompute(Tables(spark, tables_dir).weather_samples)


def headline_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored headline's severity re-derived from its title."""
    return quality.headline_severity_check(Tables(spark, tables_dir).news_signals)


def headline_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched keywords in each stored headline."""
    return quality.headline_keywords(Tables(spark, tables_dir).news_signals)


def latency_delta_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency change against baseline for every probe."""
    return quality.latency_deltas(Tables(spark, tables_dir).latency_samples)


def incident_heat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-map layer of active incidents."""
    return layers.incident_heat_points(Tables(spark, tables_dir).cable_incidents)


def region_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker layer of regions sized by latest anomaly."""
    t = Tables(spark, tables_dir)
    return layers.region_markers(latest.region_latest_anomaly(t.cloud_regions, t.latency_samples))


def cable_arcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arc layer between each cable's two ends."""
    t = Tables(spark, tables_dir)
    return layers.cable_arcs(network.cable_endpoints(t.cable_systems, t.landing_stations, t.cable_incidents))


def latency_region_degradation(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                               window_days: int = 90, threshold_pct: float = 20.0) -> DataFrame:
    """Share of recent probes per origin region whose latency exceeded baseline by the threshold."""
    t = Tables(spark, tables_dir)
    return quality.latency_region_degradation(t.latency_samples, t.cloud_regions, as_of, window_days, threshold_pct)


def zone_risk_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per risk zone combining faults, weather and news."""
    t = Tables(spark, tables_dir)
    return summaries.zone_risk_overview(spark, t.cable_systems, t.cable_incidents, t.weather_samples, t.news_signals)


def cable_status_board(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per cable: latest status, active incidents, composite risk and known ends."""
    t = Tables(spark, tables_dir)
    scores = scoring.cable_risk_scores(t.cable_systems, t.cable_incidents, t.weather_samples, t.news_signals, as_of)
    return summaries.cable_status_board(t.cable_systems, t.cable_incidents, scores, t.landing_stations)


# Reference SQL (DuckDB, tables registered under their names) stating what the
# jobs above return; the tests compare the jobs with it.

_ACTIVE = "status IN ('cut', 'degraded', 'under_repair')"

RISK_SUMMARY_SQL = f"""
SELECT COUNT(*) FILTER (WHERE {_ACTIVE}) AS active_faults,
       COUNT(*) FILTER (WHERE status = 'cut') AS cuts,
       COUNT(DISTINCT zone) FILTER (WHERE {_ACTIVE}) AS active_zones,
       COALESCE(AVG(estimated_repair_days) FILTER (WHERE status IN ('cut', 'under_repair')), 0.0) AS mean_repair_days
FROM cable_incidents
"""

STORE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in ("cable_incidents", "cloud_regions", "risk_briefs", "latency_samples", "rejected_records")
)

FAULT_ALERT_LEVEL_SQL = f"""
SELECT CASE WHEN COUNT(*) FILTER (WHERE status = 'cut') > 0 THEN 'crit'
            WHEN COUNT(*) FILTER (WHERE {_ACTIVE}) > 0 THEN 'warn' ELSE 'ok' END AS alert_level
FROM cable_incidents
"""

QUARANTINE_SUMMARY_SQL = """
SELECT feed, reason, COUNT(*) AS reject_count, MAX(quarantined_at) AS newest_at
FROM rejected_records GROUP BY feed, reason
"""

LATEST_NEWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY published_at DESC, link) AS INTEGER) AS rank,
       news_id, source, title, link, published_at, zone, severity
FROM news_signals ORDER BY published_at DESC, link LIMIT 15
"""

LATEST_BRIEFS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY generated_at DESC, brief_id) AS INTEGER) AS rank,
       brief_id, generated_at, related_incident_ids, headline, executive_summary, risk_level, affected_zones,
       affected_cloud_providers, estimated_impacted_traffic_pct, confidence_score, model_version
FROM risk_briefs ORDER BY generated_at DESC, brief_id LIMIT 10
"""

ACTIVE_INCIDENTS_SQL = f"""
SELECT incident_id, cable_id, fault_type, status, zone, lon, lat, detected_at, estimated_repair_days
FROM cable_incidents WHERE {_ACTIVE} ORDER BY detected_at DESC, incident_id
"""

TOP_ACTIVE_INCIDENTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY detected_at DESC, incident_id) AS INTEGER) AS rank,
       incident_id, cable_id, fault_type, status, zone, lat, lon, detected_at, estimated_repair_days,
       reported_by, vessel_correlations
FROM cable_incidents WHERE {_ACTIVE} ORDER BY detected_at DESC, incident_id LIMIT 20
"""

LATEST_WEATHER_SQL = """
SELECT zone, sample_id, sampled_at, wave_height_m, wind_gust_kmh, weather_fault_probability, repair_vessel_delayed
FROM weather_samples
QUALIFY ROW_NUMBER() OVER (PARTITION BY zone ORDER BY sampled_at DESC, sample_id DESC) = 1
ORDER BY weather_fault_probability DESC, zone
"""

LATEST_ANOMALY_SQL = """
SELECT origin_region, provider, metric_id, sampled_at, destination_region, latency_ms, anomaly_score
FROM latency_samples
QUALIFY ROW_NUMBER() OVER (PARTITION BY origin_region, provider
                           ORDER BY sampled_at DESC, metric_id DESC, anomaly_score DESC, latency_ms DESC) = 1
"""

REGION_LATEST_ANOMALY_SQL = f"""
SELECT r.region_id, r.provider, r.region_code, r.display_name, r.lat, r.lon,
       COALESCE(a.anomaly_score, 0.0) AS anomaly_score, a.sampled_at
FROM cloud_regions r LEFT JOIN ({LATEST_ANOMALY_SQL}) a
  ON a.provider = r.provider AND a.origin_region = r.region_code
"""

CABLE_LATEST_STATUS_SQL = """
SELECT c.cable_id, COALESCE(l.status, 'active') AS status, l.incident_id
FROM cable_systems c LEFT JOIN (
  SELECT cable_id, status, incident_id FROM cable_incidents
  QUALIFY ROW_NUMBER() OVER (PARTITION BY cable_id ORDER BY detected_at DESC, incident_id DESC) = 1
) l ON l.cable_id = c.cable_id
"""

CABLE_ENDPOINTS_SQL = f"""
WITH ends AS (
  SELECT cable_id, MIN(landing_id) AS s_id, MAX(landing_id) AS t_id FROM landing_stations GROUP BY cable_id)
SELECT c.cable_id, c.cable_name, e.s_id AS source_landing_id, s.lat AS source_lat, s.lon AS source_lon,
       e.t_id AS target_landing_id, t.lat AS target_lat, t.lon AS target_lon, st.status
FROM cable_systems c JOIN ends e ON e.cable_id = c.cable_id
JOIN landing_stations s ON s.landing_id = e.s_id JOIN landing_stations t ON t.landing_id = e.t_id
JOIN ({CABLE_LATEST_STATUS_SQL}) st ON st.cable_id = c.cable_id
"""

CABLE_ROUTE_POINTS_SQL = """
SELECT cable_id, CAST(p.i - 1 AS INTEGER) AS point_index, route[p.i].lon AS lon, route[p.i].lat AS lat
FROM cable_systems, LATERAL generate_series(1, len(route)) AS p(i)
"""

ENRICH_ZONE_ANOMALY_SQL = """
SELECT i.incident_id, i.cable_id, i.zone, l.metric_id, COALESCE(l.anomaly_score, 0.0) AS anomaly_score
FROM cable_incidents i LEFT JOIN latency_samples l ON l.origin_region = i.zone
"""


def _gate_sql(table: str, rules: dict[str, str]) -> str:
    counts = ", ".join(f"COUNT(*) FILTER (WHERE {cond}) AS {name}" for name, cond in rules.items())
    total = " + ".join(rules)
    rows = "\nUNION ALL\n".join(f"SELECT '{n}' AS rule, {n} AS violations, ({total}) = 0 AS batch_passes FROM c"
                                for n in rules)
    return f"WITH c AS (SELECT {counts} FROM {table})\n{rows}"


INCIDENT_GATE_SQL = _gate_sql("cable_incidents", {
    "cable_id_present": "cable_id IS NULL",
    "fault_type_valid": "COALESCE(fault_type NOT IN ('anchor_drag', 'seismic_activity', 'fishing_trawler', "
                        "'suspected_sabotage', 'shark_bite', 'equipment_failure', 'unknown'), true)",
    "status_valid": "COALESCE(status NOT IN ('active', 'degraded', 'cut', 'under_repair', 'planned'), true)",
    "lat_range": "lat IS NULL OR isnan(lat) OR lat < -90 OR lat > 90",
    "lon_range": "lon IS NULL OR isnan(lon) OR lon < -180 OR lon > 180",
    "repair_days_range": "estimated_repair_days IS NOT NULL AND (estimated_repair_days < 0 OR estimated_repair_days > 365)",
})

LATENCY_GATE_SQL = _gate_sql("latency_samples", {
    "provider_valid": "COALESCE(provider NOT IN ('aws', 'azure', 'gcp', 'oci'), true)",
    "origin_present": "origin_region IS NULL",
    "destination_present": "destination_region IS NULL",
    "latency_range": "latency_ms IS NULL OR isnan(latency_ms) OR latency_ms < 0",
    "baseline_range": "baseline_latency_ms IS NULL OR isnan(baseline_latency_ms) OR baseline_latency_ms < 0",
    "loss_range": "packet_loss_pct IS NULL OR isnan(packet_loss_pct) OR packet_loss_pct < 0 OR packet_loss_pct > 100",
    "anomaly_range": "anomaly_score IS NULL OR isnan(anomaly_score) OR anomaly_score < 0 OR anomaly_score > 1",
})

_CLIP = "GREATEST(0.0, LEAST(1.0, {x}))"
_P = (f"0.30 * {_CLIP.format(x='COALESCE(wave_height_m, 0.0) / 4.0')} "
      f"+ 0.30 * {_CLIP.format(x='COALESCE(wind_gust_kmh, 0.0) / 80.0')} "
      f"+ 0.20 * {_CLIP.format(x='COALESCE(wind_speed_kmh, 0.0) / 60.0')} "
      f"+ CASE WHEN COALESCE(precipitation_mm, 0.0) > 5 THEN 0.20 ELSE 0.0 END")
_PROB = f"FLOOR({_CLIP.format(x=_P)} * 1000.0 + 0.5) / 1000.0"
_DELAY = "(COALESCE(wave_height_m, 0.0) > 2.5 OR COALESCE(wind_gust_kmh, 0.0) > 60)"

WEATHER_SIGNAL_RECOMPUTE_SQL = f"""
SELECT sample_id, CAST({_PROB} AS DOUBLE) AS computed_probability, {_DELAY} AS computed_delayed,
       (CAST({_PROB} AS DOUBLE) = weather_fault_probability AND {_DELAY} = repair_vessel_delayed) AS agrees
FROM (SELECT DISTINCT ON (sample_id) * FROM weather_samples)
"""

_TIER = ("CASE WHEN regexp_matches(lower(title), 'cut|severed|severance|sabotage|sever') THEN 4 "
         "WHEN regexp_matches(lower(title), 'anchor|trawler|damage|fault|outage|drone|mine') THEN 3 "
         "WHEN regexp_matches(lower(title), 'tension|military|exercise|drill|monitor|degrad') THEN 2 ELSE 0 END")
_BASE = ("CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 WHEN 'critical' THEN 4 "
         "ELSE 2 END")

HEADLINE_SEVERITY_SQL = f"""
SELECT news_id, CASE GREATEST({_BASE}, {_TIER}) WHEN 1 THEN 'low' WHEN 2 THEN 'medium' WHEN 3 THEN 'high'
                     ELSE 'critical' END AS severity
FROM news_signals
"""

HEADLINE_KEYWORDS_SQL = """
SELECT news_id, list_filter(['cut', 'severed', 'severance', 'sabotage', 'anchor', 'trawler', 'seismic', 'outage',
                             'houthi', 'red sea', 'baltic', 'taiwan', 'malacca', 'cable', 'drone', 'mine'],
                            lambda k: contains(lower(title), k)) AS keywords
FROM news_signals
"""

LATENCY_DELTA_PCT_SQL = """
SELECT metric_id, sampled_at,
       CASE WHEN baseline_latency_ms = 0 THEN 0.0
            ELSE (latency_ms - baseline_latency_ms) / baseline_latency_ms * 100.0 END AS latency_delta_pct
FROM latency_samples
"""

INCIDENT_HEAT_POINTS_SQL = f"""
SELECT incident_id, lat, lon,
       CASE status WHEN 'cut' THEN 1.0 WHEN 'under_repair' THEN 0.8 WHEN 'degraded' THEN 0.5 END AS heat_weight,
       CAST(CASE WHEN status = 'cut' THEN 9 ELSE 6 END AS INTEGER) AS marker_radius,
       cable_id || '=' || status AS label
FROM cable_incidents WHERE {_ACTIVE}
"""

REGION_MARKERS_SQL = f"""
SELECT region_id, provider, lat, lon, anomaly_score, 6.0 + 12.0 * anomaly_score AS marker_radius
FROM ({REGION_LATEST_ANOMALY_SQL}) r
"""

ZONE_RISK_OVERVIEW_SQL = f"""
WITH zones AS (SELECT unnest(['red_sea_bab_el_mandeb', 'baltic_sea', 'taiwan_luzon_strait',
                              'malacca_singapore_strait', 'west_africa_coast', 'egypt_land_bridge', 'other']) AS zone),
listed AS (SELECT zone, COUNT(*) AS n FROM cable_systems GROUP BY zone),
faults AS (SELECT zone, COUNT(*) FILTER (WHERE {_ACTIVE}) AS a, COUNT(*) FILTER (WHERE status = 'cut') AS c
           FROM cable_incidents GROUP BY zone),
wz AS (SELECT zone, MAX(weather_fault_probability) AS s, BOOL_OR(repair_vessel_delayed) AS d
       FROM weather_samples GROUP BY zone),
lw AS (SELECT zone, weather_fault_probability AS p FROM weather_samples
       QUALIFY ROW_NUMBER() OVER (PARTITION BY zone ORDER BY sampled_at DESC, sample_id DESC) = 1),
nz AS ({ZONE_NEWS_SCORE_SQL})
SELECT z.zone, COALESCE(listed.n, 0) AS listed_cables, COALESCE(faults.a, 0) AS active_incidents,
       COALESCE(faults.c, 0) AS cuts, COALESCE(wz.s, 0.0) AS weather_score, COALESCE(wz.d, false) AS repair_delayed,
       lw.p AS latest_fault_probability, COALESCE(nz.news_score, 0.0) AS news_score, nz.max_news_severity
FROM zones z LEFT JOIN listed USING (zone) LEFT JOIN faults USING (zone) LEFT JOIN wz USING (zone)
LEFT JOIN lw USING (zone) LEFT JOIN nz USING (zone)
"""

CABLE_STATUS_BOARD_SQL = f"""
WITH ends AS (SELECT DISTINCT cable_id FROM landing_stations)
SELECT st.cable_id, st.status,
       (SELECT COUNT(*) FROM cable_incidents i WHERE i.cable_id = st.cable_id AND i.{_ACTIVE}) AS active_incident_count,
       sc.composite_score, (e.cable_id IS NOT NULL) AS has_endpoints
FROM ({CABLE_LATEST_STATUS_SQL}) st
LEFT JOIN ({CABLE_RISK_SCORES_SQL}) sc ON sc.cable_id = st.cable_id
LEFT JOIN ends e ON e.cable_id = st.cable_id
"""

LATENCY_REGION_DEGRADATION_SQL = """
WITH recent AS (
  SELECT DISTINCT * FROM latency_samples
  WHERE sampled_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 90 DAY
    AND sampled_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00'),
d AS (SELECT origin_region, provider, anomaly_score,
             CASE WHEN baseline_latency_ms = 0 THEN 0.0
                  ELSE (latency_ms - baseline_latency_ms) / baseline_latency_ms * 100.0 END AS delta
      FROM recent),
agg AS (SELECT origin_region, provider, COUNT(*) AS probes, COUNT(*) FILTER (WHERE delta > 20.0) AS degraded_probes,
               AVG(delta) AS mean_delta_pct, MAX(anomaly_score) AS max_anomaly_score
        FROM d GROUP BY origin_region, provider)
SELECT a.origin_region, a.provider, r.region_id, a.probes, a.degraded_probes,
       a.degraded_probes / a.probes AS degraded_share, a.mean_delta_pct, a.max_anomaly_score
FROM agg a LEFT JOIN cloud_regions r ON r.provider = a.provider AND r.region_code = a.origin_region
"""
