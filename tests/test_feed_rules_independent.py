"""Feed item validation checked against an independent plain-Python statement of the rules,
over every landed incident and probe response of the sf0.01 and odd-rows tables."""

import json
import os
import re
import uuid

import pyarrow.parquet as pq
import pytest

from tidewatch.catalog import FAULT_TYPES, PROVIDERS, STATUSES, ZONES
from tidewatch.sources import incidents, latency

NUM_TEXT = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$")


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM_TEXT.match(v):
        return float(v)
    return None


def integer(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, str) and re.match(r"^\s*[+-]?\d+\s*$", v):
        return int(v)
    return None


def instant(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and (bool(ISO.match(v.strip())) or bool(NUM_TEXT.match(v)))


def canonical_uuid(v):
    if not isinstance(v, str):
        return None
    t = v.lower()
    if re.match(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$", t) or re.match(r"^[0-9a-f]{32}$", t):
        return str(uuid.UUID(t))
    return None


def vessel_ok(v):
    if not isinstance(v, dict) or set(v) - {"mmsi", "vessel_name", "flag_state", "distance_to_fault_km",
                                            "is_flagged_shadow_fleet"}:
        return False
    d = number(v.get("distance_to_fault_km"))
    flag = v.get("is_flagged_shadow_fleet")
    return (isinstance(v.get("mmsi"), str) and len(v["mmsi"]) == 9 and d is not None and d >= 0
            and all(v.get(k) is None or isinstance(v.get(k), str) for k in ("vessel_name", "flag_state"))
            and (flag is None or isinstance(flag, bool) or flag in (0, 1)
                 or (isinstance(flag, str) and flag.strip().lower() in
                     ("true", "1", "yes", "on", "t", "y", "false", "0", "no", "off", "f", "n"))))


INCIDENT_KEYS = set(incidents.INCIDENT_KEYS)


def incident_ok(m):
    if not isinstance(m, dict) or set(m) - INCIDENT_KEYS:
        return False
    loc = m.get("fault_location")
    lat = number(loc.get("lat")) if isinstance(loc, dict) else None
    lon = number(loc.get("lon")) if isinstance(loc, dict) else None
    days = m.get("estimated_repair_days", None)
    seg = m.get("affected_segment_km", None)
    vessels = m.get("vessel_correlations", [])
    return all([
        "incident_id" not in m or canonical_uuid(m["incident_id"]) is not None,
        isinstance(m.get("cable_id"), str) and m["cable_id"].strip() != "",
        isinstance(m.get("cable_name"), str),
        m.get("fault_type") in FAULT_TYPES, m.get("status") in STATUSES, m.get("zone") in ZONES,
        lat is not None and -90 <= lat <= 90 and lon is not None and -180 <= lon <= 180,
        "detected_at" in m and instant(m["detected_at"]),
        isinstance(m.get("reported_by"), str),
        seg is None or (number(seg) is not None and number(seg) >= 0),
        m.get("repair_vessel_assigned") is None or isinstance(m.get("repair_vessel_assigned"), str),
        days is None or (integer(days) is not None and 0 <= integer(days) <= 365),
        isinstance(vessels, list) and all(vessel_ok(v) for v in vessels),
        "raw_source_payload" not in m or isinstance(m["raw_source_payload"], dict),
    ])


def probe_ok(m, request_key):
    keys = {"metric_id", "provider", "origin_region", "destination_region", "sampled_at", "latency_ms",
            "baseline_latency_ms", "packet_loss_pct", "anomaly_score", "nearest_cable_id"}
    if not isinstance(m, dict) or set(m) - keys:
        return False
    provider = m["provider"] if "provider" in m else request_key
    nums = {k: number(m.get(k)) for k in ("latency_ms", "baseline_latency_ms", "packet_loss_pct", "anomaly_score")}
    return all([
        "metric_id" not in m or canonical_uuid(m["metric_id"]) is not None,
        provider in PROVIDERS,
        isinstance(m.get("origin_region"), str), isinstance(m.get("destination_region"), str),
        "sampled_at" in m and instant(m["sampled_at"]),
        nums["latency_ms"] is not None and nums["latency_ms"] >= 0,
        nums["baseline_latency_ms"] is not None and nums["baseline_latency_ms"] >= 0,
        nums["packet_loss_pct"] is not None and 0 <= nums["packet_loss_pct"] <= 100,
        nums["anomaly_score"] is not None and 0 <= nums["anomaly_score"] <= 1,
        m.get("nearest_cable_id") is None or isinstance(m.get("nearest_cable_id"), str),
    ])


def expected(path, feed, check):
    rows = {}
    for r in pq.read_table(path).to_pylist():
        if r["feed"] != feed or not (200 <= r["http_status"] <= 299):
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            body = None
        if not isinstance(body, list):
            rows[(r["response_id"], 0)] = False
            continue
        for i, item in enumerate(body):
            rows[(r["response_id"], i + 1)] = check(item, r)
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incident_validity_matches(spark, data_root, folder):
    path = os.path.join(data_root, folder, "feed_responses.parquet")
    want = expected(path, "incidents", lambda m, r: incident_ok(m))
    got = {(r["response_id"], r["item_pos"]): r["valid"]
           for r in incidents.scan_incident_feed(spark.read.parquet(path)).collect()}
    assert len(want) > 100 and 0 < sum(not v for v in want.values())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_validity_matches(spark, data_root, folder):
    path = os.path.join(data_root, folder, "feed_responses.parquet")
    want = expected(path, "latency", lambda m, r: probe_ok(m, r["request_key"]))
    got = {(r["response_id"], r["item_pos"]): r["valid"]
           for r in latency.scan_latency_feed(spark.read.parquet(path)).collect()}
    assert len(want) > 100 and 0 < sum(not v for v in want.values())
    assert got == want
