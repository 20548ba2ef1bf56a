"""Assessment jobs: regions by measured paths, grounding of briefs, vessels near faults, risk by month."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidewatch import store
from tidewatch.catalog import DEFAULT_AS_OF, Tables
from tidewatch.operators import assessments, cells, faults, latest, proximity, scoring, weights
from tidewatch.plans.geo import VESSELS_NEAR_FAULTS_SQL, _haversine_sql
from tidewatch.plans.scores import CABLE_RISK_SCORES_SQL
from tidewatch.session import new_run_dir


def brief_grounding_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored brief against the incidents it cites: unknown or later ones, unsupported zones, understated risk."""
    t = Tables(spark, tables_dir)
    return assessments.brief_grounding(t.risk_briefs, t.cable_incidents)


def region_path_risk(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cloud regions whose measured paths to other regions cross faulty cables, and how many of them do."""
    t = Tables(spark, tables_dir)
    scores = scoring.cable_risk_scores(t.cable_systems, t.cable_incidents, t.weather_samples, t.news_signals, as_of)
    return assessments.region_path_risk(t.cloud_regions, t.path_traces, latest.cable_latest_status(t.cable_systems, t.cable_incidents), scores)


def vessel_fault_record(spark: SparkSession, tables_dir: str, radius_km: float = 50.0, lookback_hours: float = 72.0) -> DataFrame:
    """Vessels that keep turning up near cables before faults, against how often they are seen at all."""
    t = Tables(spark, tables_dir)
    near = proximity.vessels_near_faults(t.cable_incidents, t.vessel_positions, radius_km, lookback_hours, keep=["cable_id", "detected_at"])
    return assessments.vessel_fault_record(near, t.vessel_positions)


def cable_risk_by_month(spark: SparkSession, tables_dir: str, first_month: date = date(2025, 1, 1),
                        last_month: date = date(2026, 12, 1)) -> DataFrame:
    """Write and return every cable's composite risk month by month, with its change."""
    t = Tables(spark, tables_dir)
    scores = assessments.cable_risk_by_month(t.cable_systems, t.cable_incidents, t.weather_samples, t.news_signals, first_month, last_month)
    return store.write(scores, new_run_dir(spark, "monthly_cable_scores"))


def cable_path_anomaly(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Measured latency anomaly of every cable; also rebuilds the risk cells with it."""
    t = Tables(spark, tables_dir)
    found = store.write(assessments.cable_path_anomaly(t.cable_systems, t.latency_samples, t.path_traces, as_of, days),
                        new_run_dir(spark, "cable_path_anomalies"))
    store.write(assessments.with_cell_anomaly(cells.risk_cells(t.cable_incidents, as_of=as_of), found), new_run_dir(spark, "risk_cells"))
    return found


def incident_report_merge(spark: SparkSession, tables_dir: str, radius_km: float = 50.0, days: int = 14) -> DataFrame:
    """The physical fault behind every incident report, so that several reporters don't inflate fault counts."""
    return faults.merged_reports(Tables(spark, tables_dir).cable_incidents, radius_km, days)


def fault_latency_confirmation(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Whether traffic that used a faulty cable got slower once the fault was detected."""
    t = Tables(spark, tables_dir)
    return faults.latency_confirmation(t.cable_incidents, t.path_traces, t.latency_samples, days)


def score_weight_fit(spark: SparkSession, tables_dir: str, first_month: date = date(2025, 1, 1), last_month: date = date(2026, 11, 1)) -> DataFrame:
    """How well each signal of one month foretold the faults of the next, next to the weights the score uses."""
    t = Tables(spark, tables_dir)
    return weights.score_weight_fit(t.cable_systems, t.cable_incidents, t.weather_samples, t.news_signals, first_month, last_month)


# Reference SQL (DuckDB, tables registered under their names) stating what the
# jobs above return; the tests compare the jobs with it.

INCIDENT_REPORT_MERGE_SQL = f"""
WITH RECURSIVE links AS (
  SELECT a.incident_id AS a, b.incident_id AS b FROM cable_incidents a JOIN cable_incidents b
  ON a.cable_id = b.cable_id AND abs(epoch_us(a.detected_at) - epoch_us(b.detected_at)) <= 14 * 86400000000
  WHERE {_haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 50.0),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
named AS (SELECT a AS incident_id, MIN(b) AS fault_id FROM reached GROUP BY a),
placed AS (SELECT i.*, n.fault_id FROM cable_incidents i JOIN named n USING (incident_id)),
faults AS (
  SELECT fault_id, COUNT(*) AS reports, COUNT(DISTINCT reported_by) AS reporters, MIN(detected_at) AS first_detected_at,
         arg_max(status, (detected_at, incident_id)) AS latest_status
  FROM placed GROUP BY fault_id)
SELECT p.incident_id, f.* FROM placed p JOIN faults f USING (fault_id)
"""

FAULT_LATENCY_CONFIRMATION_SQL = """
WITH spans AS (
  SELECT *, LEAD(traced_at) OVER (PARTITION BY provider, origin_region, destination_region ORDER BY traced_at, trace_id) AS until
  FROM path_traces),
routes AS (
  SELECT i.incident_id, i.detected_at, s.provider, s.origin_region, s.destination_region
  FROM cable_incidents i JOIN spans s ON i.detected_at >= s.traced_at AND (s.until IS NULL OR i.detected_at < s.until)
  WHERE i.status IN ('cut', 'degraded', 'under_repair') AND list_contains(s.cable_ids, i.cable_id)),
probes AS (
  SELECT r.incident_id, p.sampled_at < r.detected_at AS early,
         CASE WHEN p.baseline_latency_ms = 0 THEN 0.0 ELSE (p.latency_ms - p.baseline_latency_ms) / p.baseline_latency_ms * 100 END AS delta
  FROM routes r JOIN (SELECT DISTINCT * FROM latency_samples) p USING (provider, origin_region, destination_region)
  WHERE p.sampled_at >= r.detected_at - INTERVAL 168 HOUR AND p.sampled_at < r.detected_at + INTERVAL 168 HOUR),
sides AS (
  SELECT incident_id, COUNT(*) FILTER (early) AS nb, COUNT(*) FILTER (NOT early) AS na,
         AVG(delta) FILTER (early) AS db, AVG(delta) FILTER (NOT early) AS da
  FROM probes GROUP BY incident_id)
SELECT i.incident_id, i.cable_id, (SELECT COUNT(*) FROM routes r WHERE r.incident_id = i.incident_id) AS routes,
       COALESCE(nb, 0) AS probes_before, COALESCE(na, 0) AS probes_after, db AS delta_before, da AS delta_after, da - db AS shift_pct
FROM cable_incidents i LEFT JOIN sides USING (incident_id)
WHERE i.status IN ('cut', 'degraded', 'under_repair')
"""

BRIEF_GROUNDING_AUDIT_SQL = """
WITH cited AS (
  SELECT DISTINCT brief_id, generated_at, lower(id) AS id FROM (
    SELECT brief_id, generated_at, unnest(related_incident_ids) AS id FROM risk_briefs) WHERE id IS NOT NULL),
facts AS (
  SELECT c.*, i.zone, i.status, i.incident_id IS NULL AS unknown, i.detected_at > c.generated_at AS later,
         i.detected_at <= c.generated_at AS seen,
         CASE status WHEN 'cut' THEN 4 WHEN 'under_repair' THEN 3 WHEN 'degraded' THEN 2 ELSE 1 END AS level
  FROM cited c LEFT JOIN cable_incidents i ON lower(i.incident_id) = c.id)
SELECT brief_id,
       coalesce((SELECT list(DISTINCT id ORDER BY id) FROM facts f WHERE f.brief_id = b.brief_id AND unknown), []) AS unknown_ids,
       coalesce((SELECT list(DISTINCT id ORDER BY id) FROM facts f WHERE f.brief_id = b.brief_id AND later), []) AS later_ids,
       coalesce((SELECT list(DISTINCT z ORDER BY z) FROM (SELECT unnest(b.affected_zones) AS z) WHERE z IS NOT NULL AND z NOT IN (
         SELECT zone FROM facts f WHERE f.brief_id = b.brief_id AND seen)), []) AS unsupported_zones,
       coalesce((SELECT list(DISTINCT zone ORDER BY zone) FROM facts f WHERE f.brief_id = b.brief_id AND seen AND level > 1
         AND NOT coalesce(list_contains(b.affected_zones, zone), false)), []) AS missed_zones,
       ['low', 'medium', 'high', 'critical'][(SELECT max(level) FROM facts f WHERE f.brief_id = b.brief_id AND seen)] AS evidence_level,
       coalesce(list_position(['low', 'medium', 'high', 'critical'], risk_level)
         < (SELECT max(level) FROM facts f WHERE f.brief_id = b.brief_id AND seen), false)
         AND risk_level IN ('low', 'medium', 'high', 'critical') AS understated
FROM risk_briefs b
"""

CABLE_PATH_ANOMALY_SQL = """
WITH probes AS (
  SELECT *, row_number() OVER () AS probe FROM (SELECT DISTINCT * FROM latency_samples
    WHERE sampled_at BETWEEN TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 90 DAY AND TIMESTAMPTZ '2027-01-01 00:00:00+00')),
crossed AS (
  SELECT probe, arg_max(t.cable_ids, (t.traced_at, t.trace_id)) AS cable_ids
  FROM probes p JOIN path_traces t USING (provider, origin_region, destination_region) WHERE t.traced_at <= p.sampled_at GROUP BY probe),
met AS (SELECT DISTINCT probe, unnest(cable_ids) AS cable_id FROM crossed)
SELECT c.cable_id, count(probe) AS probes, count(DISTINCT (provider, origin_region)) FILTER (WHERE probe IS NOT NULL) AS origin_regions,
       coalesce(avg(anomaly_score), 0) AS mean_anomaly, coalesce(max(anomaly_score), 0) AS max_anomaly,
       coalesce(avg(CASE WHEN baseline_latency_ms = 0 THEN 0 ELSE (latency_ms - baseline_latency_ms) / baseline_latency_ms * 100 END), 0) AS mean_delta_pct
FROM cable_systems c LEFT JOIN (met JOIN probes USING (probe)) USING (cable_id) GROUP BY c.cable_id
"""

REGION_PATH_RISK_SQL = f"""
WITH current AS (
  SELECT provider, origin_region, destination_region, arg_max(cable_ids, (traced_at, trace_id)) AS cable_ids
  FROM path_traces GROUP BY ALL),
last AS (SELECT cable_id, arg_max(status, (detected_at, incident_id)) AS status FROM cable_incidents GROUP BY cable_id),
faulty AS (
  SELECT cable_id, composite_score FROM ({CABLE_RISK_SCORES_SQL}) JOIN last USING (cable_id)
  WHERE last.status IN ('cut', 'degraded', 'under_repair')),
crossed AS (
  SELECT provider, origin_region, destination_region, cable_id, composite_score
  FROM (SELECT provider, origin_region, destination_region, unnest(cable_ids) AS cable_id FROM current) JOIN faulty USING (cable_id))
SELECT region_id, provider, routes, broken_routes, coalesce(broken_routes / nullif(routes, 0), 0) AS broken_share,
       faulty_cable_ids, max_composite_score
FROM (SELECT r.region_id, r.provider,
       (SELECT count(*) FROM current c WHERE c.provider = r.provider AND c.origin_region = r.region_code) AS routes,
       (SELECT count(DISTINCT destination_region) FROM crossed c WHERE c.provider = r.provider AND c.origin_region = r.region_code) AS broken_routes,
       coalesce((SELECT list(DISTINCT cable_id ORDER BY cable_id) FROM crossed c WHERE c.provider = r.provider AND c.origin_region = r.region_code), []) AS faulty_cable_ids,
       coalesce((SELECT max(composite_score) FROM crossed c WHERE c.provider = r.provider AND c.origin_region = r.region_code), 0) AS max_composite_score
FROM cloud_regions r)
"""

VESSEL_FAULT_RECORD_SQL = f"""
WITH seen AS (
  SELECT mmsi, max(flag_state) AS flag_state, coalesce(bool_or(is_flagged_shadow_fleet), false) AS flagged,
         count(DISTINCT CAST(observed_at AT TIME ZONE 'UTC' AS DATE)) AS days_seen FROM vessel_positions GROUP BY mmsi)
SELECT mmsi, any_value(s.flag_state) AS flag_state, any_value(s.flagged) AS is_flagged_shadow_fleet, count(*) AS faults,
       count(DISTINCT i.cable_id) AS cables, min(n.distance_to_fault_km) AS closest_km, min(i.detected_at) AS first_fault_at,
       max(i.detected_at) AS last_fault_at, any_value(s.days_seen) AS days_seen, count(*) / any_value(s.days_seen) AS faults_per_day
FROM ({VESSELS_NEAR_FAULTS_SQL}) n JOIN cable_incidents i USING (incident_id) JOIN seen s USING (mmsi) GROUP BY mmsi
"""

CABLE_RISK_BY_MONTH_SQL = """
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
faults AS (
  SELECT cable_id, CAST(date_trunc('month', detected_at AT TIME ZONE 'UTC') AS DATE) AS month,
         max(CASE status WHEN 'cut' THEN 1.0 WHEN 'under_repair' THEN 0.7 WHEN 'degraded' THEN 0.4 ELSE 0 END) AS i
  FROM cable_incidents GROUP BY ALL),
storms AS (
  SELECT zone, CAST(date_trunc('month', sampled_at AT TIME ZONE 'UTC') AS DATE) AS month, max(weather_fault_probability) AS w
  FROM weather_samples GROUP BY ALL),
headlines AS (
  SELECT zone, CAST(date_trunc('month', published_at AT TIME ZONE 'UTC') AS DATE) AS month,
         max(CASE severity WHEN 'critical' THEN 1.0 WHEN 'high' THEN 0.75 WHEN 'medium' THEN 0.45 WHEN 'low' THEN 0.15 ELSE 0 END) AS n
  FROM news_signals GROUP BY ALL),
scored AS (
  SELECT cable_id, month, coalesce(i, 0) AS i, coalesce(w, 0) AS w, coalesce(n, 0) AS n,
         least(1.0, 0.5 * coalesce(i, 0) + 0.3 * coalesce(w, 0) + 0.4 * coalesce(n, 0)) AS score
  FROM cable_systems CROSS JOIN months LEFT JOIN faults USING (cable_id, month)
  LEFT JOIN storms USING (zone, month) LEFT JOIN headlines USING (zone, month)),
changed AS (SELECT *, score - lag(score) OVER (PARTITION BY cable_id ORDER BY month) AS change FROM scored)
SELECT cable_id, month, i AS incident_score, w AS weather_score, n AS news_score, score AS composite_score,
       CASE WHEN abs(change) < 1e-9 THEN 0 ELSE change END AS change FROM changed
"""
