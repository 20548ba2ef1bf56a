"""Each job with a reference SQL statement must return the same multiset of rows as DuckDB
running that statement over the same Parquet tables (sf0.01 and the odd-rows copy)."""

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from tidewatch.plans import assessments, briefs, geo, maintenance, reports, scores

UTC = timezone.utc

CASES = {
    "incident_score": (scores.incident_score, scores.INCIDENT_SCORE_SQL),
    "zone_weather_score": (scores.zone_weather_score, scores.ZONE_WEATHER_SCORE_SQL),
    "zone_news_score": (scores.zone_news_score, scores.ZONE_NEWS_SCORE_SQL),
    "ranked_cable_scores": (scores.ranked_cable_scores, scores.RANKED_CABLE_SCORES_SQL),
    "score_range_check": (scores.score_range_check, scores.SCORE_RANGE_CHECK_SQL),
    "risk_summary": (reports.risk_summary, reports.RISK_SUMMARY_SQL),
    "store_row_counts": (reports.store_row_counts, reports.STORE_ROW_COUNTS_SQL),
    "fault_alert_level": (reports.fault_alert_level, reports.FAULT_ALERT_LEVEL_SQL),
    "quarantine_summary": (reports.quarantine_summary, reports.QUARANTINE_SUMMARY_SQL),
    "latest_news": (reports.latest_news, reports.LATEST_NEWS_SQL),
    "latest_briefs": (reports.latest_briefs, reports.LATEST_BRIEFS_SQL),
    "active_incidents": (reports.active_incidents, reports.ACTIVE_INCIDENTS_SQL),
    "top_active_incidents": (reports.top_active_incidents, reports.TOP_ACTIVE_INCIDENTS_SQL),
    "latest_weather": (reports.latest_weather, reports.LATEST_WEATHER_SQL),
    "latest_anomaly": (reports.latest_anomaly, reports.LATEST_ANOMALY_SQL),
    "region_latest_anomaly": (reports.region_latest_anomaly, reports.REGION_LATEST_ANOMALY_SQL),
    "cable_latest_status": (reports.cable_latest_status, reports.CABLE_LATEST_STATUS_SQL),
    "cable_endpoints": (reports.cable_endpoints, reports.CABLE_ENDPOINTS_SQL),
    "cable_route_points": (reports.cable_route_points, reports.CABLE_ROUTE_POINTS_SQL),
    "enrich_zone_anomaly": (reports.enrich_zone_anomaly, reports.ENRICH_ZONE_ANOMALY_SQL),
    "incident_gate": (reports.incident_gate, reports.INCIDENT_GATE_SQL),
    "latency_gate": (reports.latency_gate, reports.LATENCY_GATE_SQL),
    "weather_signal_recompute": (reports.weather_signal_recompute, reports.WEATHER_SIGNAL_RECOMPUTE_SQL),
    "headline_severity": (reports.headline_severity, reports.HEADLINE_SEVERITY_SQL),
    "headline_keywords": (reports.headline_keywords, reports.HEADLINE_KEYWORDS_SQL),
    "latency_delta_pct": (reports.latency_delta_pct, reports.LATENCY_DELTA_PCT_SQL),
    "latency_region_degradation": (reports.latency_region_degradation, reports.LATENCY_REGION_DEGRADATION_SQL),
    "incident_heat_points": (reports.incident_heat_points, reports.INCIDENT_HEAT_POINTS_SQL),
    "region_markers": (reports.region_markers, reports.REGION_MARKERS_SQL),
    "zone_risk_overview": (reports.zone_risk_overview, reports.ZONE_RISK_OVERVIEW_SQL),
    "cable_status_board": (reports.cable_status_board, reports.CABLE_STATUS_BOARD_SQL),
    "incident_region_proximity": (geo.incident_region_proximity, geo.INCIDENT_REGION_PROXIMITY_SQL),
    "vessels_near_faults": (geo.vessels_near_faults, geo.VESSELS_NEAR_FAULTS_SQL),
    "shadow_fleet_near_faults": (geo.shadow_fleet_near_faults, geo.SHADOW_FLEET_NEAR_FAULTS_SQL),
    "reported_vessel_check": (geo.reported_vessel_check, geo.REPORTED_VESSEL_CHECK_SQL),
    "region_risk_exposure": (geo.region_risk_exposure, geo.REGION_RISK_EXPOSURE_SQL),
    "provider_exposure_summary": (geo.provider_exposure_summary, geo.PROVIDER_EXPOSURE_SUMMARY_SQL),
    "latency_retention_prune": (maintenance.latency_retention_prune, maintenance.LATENCY_RETENTION_PRUNE_SQL),
    "quarantine_purge": (maintenance.quarantine_purge, maintenance.QUARANTINE_PURGE_SQL),
    "reference_load": (maintenance.reference_load, maintenance.ORPHAN_LANDING_STATIONS_SQL),
    "brief_actions": (briefs.brief_actions, briefs.BRIEF_ACTIONS_SQL),
    "brief_grounding_audit": (assessments.brief_grounding_audit, assessments.BRIEF_GROUNDING_AUDIT_SQL),
    "region_path_risk": (assessments.region_path_risk, assessments.REGION_PATH_RISK_SQL),
    "vessel_fault_record": (assessments.vessel_fault_record, assessments.VESSEL_FAULT_RECORD_SQL),
    "cable_risk_by_month": (assessments.cable_risk_by_month, assessments.CABLE_RISK_BY_MONTH_SQL),
    "incident_report_merge": (assessments.incident_report_merge, assessments.INCIDENT_REPORT_MERGE_SQL),
    "fault_latency_confirmation": (assessments.fault_latency_confirmation, assessments.FAULT_LATENCY_CONFIRMATION_SQL),
    "cable_path_anomaly": (assessments.cable_path_anomaly, assessments.CABLE_PATH_ANOMALY_SQL),
}

# Distances within this many kilometres of a radius may fall either way.
EDGE_KM = 1e-6


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 8)
    if isinstance(v, datetime):
        return (v if v.tzinfo else v.replace(tzinfo=UTC)).astimezone(UTC).isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name, scratch_dir):
    spark.conf.set("spark.tidewatch.store.dir", scratch_dir)
    job, sql = CASES[name]
    df = job(spark, folder)
    got = Counter(norm(tuple(r)) for r in df.collect())
    con = duck(folder)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = Counter(norm(tuple(r)) for r in res.fetchall())
    assert cols == df.columns
    if got != want and "distance_km" in df.columns:
        # Pairs on the radius itself may go either way.
        i = df.columns.index("distance_km")
        got = Counter({k: v for k, v in got.items() if abs(k[i] - 2000.0) > EDGE_KM})
        want = Counter({k: v for k, v in want.items() if abs(k[i] - 2000.0) > EDGE_KM})
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
