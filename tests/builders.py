"""Small tables built in tests, in the stored layouts."""

from __future__ import annotations

from datetime import datetime, timezone

from tidewatch.catalog import SCHEMAS

T0 = datetime(2026, 6, 1, tzinfo=timezone.utc)

CABLE_DDL = (
    "cable_id string, cable_name string, owner_consortium string, rfs_year smallint, capacity_tbps double, "
    "length_km double, route array<struct<lon:double,lat:double>>, zone string, hyperscaler_owned boolean, "
    "metadata string, updated_at timestamp"
)
STATION_DDL = ("landing_id string, cable_id string, station_name string, country string, lat double, lon double, "
               "nearest_cloud_region string")
REGION_DDL = ("region_id string, provider string, region_code string, display_name string, lat double, lon double, "
              "tier string")
POSITION_DDL = ("mmsi string, vessel_name string, flag_state string, is_flagged_shadow_fleet boolean, lat double, "
                "lon double, observed_at timestamp")


def cables(spark, rows):
    """rows: (cable_id, zone[, route])"""
    out = []
    for r in rows:
        route = r[2] if len(r) > 2 else [(0.0, 0.0), (1.0, 1.0)]
        out.append((r[0], r[0].upper(), None, None, None, 100.0, route, r[1], None, None, T0))
    return spark.createDataFrame(out, CABLE_DDL)


def incidents(spark, rows):
    """rows: dicts with any stored incident column; sensible defaults for the rest."""
    base = dict(fault_type="anchor_drag", status="cut", zone="other", lat=0.0, lon=0.0, detected_at=T0,
                reported_by="test", affected_segment_km=None, repair_vessel_assigned=None,
                estimated_repair_days=None, vessel_correlations=[], raw_source_payload="{}", ingested_at=T0)
    cols = ["incident_id", "cable_id", "fault_type", "status", "zone", "lat", "lon", "detected_at", "reported_by",
            "affected_segment_km", "repair_vessel_assigned", "estimated_repair_days", "vessel_correlations",
            "raw_source_payload", "ingested_at"]
    data = []
    for r in rows:
        d = {**base, **r}
        data.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(data, SCHEMAS["cable_incidents"])


def weather(spark, rows):
    """rows: (sample_id, zone, probability, delayed[, sampled_at, wind, gust, wave, rain])"""
    data = []
    for r in rows:
        at = r[4] if len(r) > 4 else T0
        wind, gust, wave, rain = (r[5:9] if len(r) > 5 else (0.0, 0.0, 0.0, 0.0))
        data.append((r[0], None, r[1], 0.0, 0.0, at, wind, gust, wave, rain, r[2], r[3], "{}"))
    return spark.createDataFrame(data, SCHEMAS["weather_samples"])


def news(spark, rows):
    """rows: (news_id, zone, severity[, title, link, published_at, source])"""
    data = []
    for r in rows:
        title = r[3] if len(r) > 3 else "headline"
        link = r[4] if len(r) > 4 else f"https://t/{r[0]}"
        at = r[5] if len(r) > 5 else T0
        source = r[6] if len(r) > 6 else "wire"
        data.append((r[0], source, title, link, at, r[1], r[2], [], "{}"))
    return spark.createDataFrame(data, SCHEMAS["news_signals"])


def responses(spark, rows):
    """rows: (response_id, cycle_id, feed, request_key, body[, http_status, fetched_at])"""
    data = []
    for r in rows:
        status = r[5] if len(r) > 5 else 200
        at = r[6] if len(r) > 6 else T0
        data.append((r[0], r[1], r[2], r[3], at, status, r[4]))
    return spark.createDataFrame(data, SCHEMAS["feed_responses"])
