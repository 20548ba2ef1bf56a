import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import builders as B
from tidewatch.sources import incidents, latency, responses, vessels, weather

# All feed bodies below are made up for the tests.


def incident(**changed):
    """A valid incident item; a value of ``...`` leaves the key out."""
    item = {
        "zone": "baltic_sea", "status": "cut", "fault_type": "anchor_drag", "reported_by": "harbour watch",
        "cable_id": "amber-ring", "cable_name": "Amber Ring", "detected_at": "2026-03-14T09:26:53",
        "fault_location": {"lon": 17.75, "lat": 56.25},
    } | changed
    return {key: value for key, value in item.items() if value is not ...}


def vessel(**over):
    base = {"mmsi": "123456789", "vessel_name": "TEST ONE", "flag_state": "XX", "distance_to_fault_km": 2.5}
    base.update(over)
    return base


def decode(spark, items, feed="incidents", key="primary", raw=None):
    body = raw if raw is not None else json.dumps(items)
    df = B.responses(spark, [(1, 1, feed, key, body)])
    fn = {"incidents": incidents.decode_incident_items, "latency": latency.decode_latency_items,
          "vessels": vessels.decode_vessel_items}[feed]
    return sorted(fn(df).collect(), key=lambda r: r["item_pos"])


def test_incident_rules(spark):
    items = [
        incident(),
        {"bad": 1},
        incident(fault_location={"lat": 91, "lon": 17.75}),
        incident(extra_key=1),
        incident(vessel_correlations=[vessel(), vessel(mmsi="123")]),
        incident(fault_location={"lat": "12.5", "lon": 17.75}),
        incident(estimated_repair_days=5.5),
        incident(estimated_repair_days=5.0, cable_id="  amber-ring "),
        incident(cable_id="   "),
        incident(status="CUT"),
        incident(incident_id="ABCDEF00-1111-2222-3333-444455556666", detected_at=1767225600),
        incident(detected_at=...),
        incident(estimated_repair_days=400),
        incident(vessel_correlations=[vessel(is_flagged_shadow_fleet=None)], raw_source_payload={"a": [1, 2]}),
        incident(raw_source_payload="text"),
        incident(detected_at="2026-03-14T16:26:53+07:00"),
    ]
    rows = decode(spark, items)
    valid = [r["valid"] for r in rows]
    assert valid == [True, False, False, False, False, True, False, True, False, False, True, False, False, True,
                     False, True]
    assert rows[0]["detected_at"] == datetime(2026, 3, 14, 9, 26, 53)
    assert rows[0]["vessel_correlations"] == [] and rows[0]["raw_source_payload"] == "{}"
    assert rows[2]["errors"] == ["fault_location"] and rows[3]["errors"] == ["unknown_key"]
    assert rows[4]["errors"] == ["vessel_correlations"]
    assert rows[5]["lat"] == 12.5
    assert rows[7]["cable_id"] == "amber-ring" and rows[7]["estimated_repair_days"] == 5
    assert rows[10]["incident_id"] == "abcdef00-1111-2222-3333-444455556666"
    assert rows[10]["detected_at"] == datetime(2026, 1, 1)
    assert rows[13]["vessel_correlations"][0]["is_flagged_shadow_fleet"] is False
    assert json.loads(rows[13]["raw_source_payload"]) == {"a": [1, 2]}
    assert rows[15]["detected_at"] == datetime(2026, 3, 14, 9, 26, 53)
    assert all(r["incident_id"] is None and r["cable_id"] is None for r in rows if not r["valid"])
    ids = [r["incident_id"] for r in rows if r["valid"]]
    assert len(set(ids)) == len(ids)
    assert decode(spark, items)[0]["incident_id"] == rows[0]["incident_id"]


def test_non_array_bodies(spark):
    for raw in ['{"cable_id": "x"}', '[{"cable_id": "x"', '', 'null']:
        rows = decode(spark, None, raw=raw)
        assert [(r["item_pos"], r["valid"], r["payload"]) for r in rows] == [(0, False, raw)]
    assert decode(spark, [], raw="[]") == []


def test_vessel_feed(spark):
    rows = decode(spark, [vessel(), vessel(mmsi="123"), vessel(mmsi=123456789), vessel(distance_to_fault_km=-1),
                          vessel(note="x"), vessel(is_flagged_shadow_fleet=True), vessel(mmsi="ABCDEFGHI")],
                  feed="vessels", key="1.0,2.0")
    assert [r["valid"] for r in rows] == [True, False, False, False, False, True, True]
    assert rows[0]["is_flagged_shadow_fleet"] is False and rows[5]["is_flagged_shadow_fleet"] is True
    assert rows[1]["mmsi"] is None


def probe(**over):
    base = {"origin_region": "sa-west-2", "destination_region": "af-north-3", "sampled_at": "2026-08-01T00:00:00Z",
            "latency_ms": 88, "baseline_latency_ms": 80, "packet_loss_pct": 0.25, "anomaly_score": 0.3}
    base.update(over)
    return base


def test_latency_provider_fill_and_rules(spark):
    rows = decode(spark, [probe(), probe(provider=None), probe(provider="gcp"), {"status": "ok"},
                          probe(packet_loss_pct=130), probe(latency_ms=-1), probe(anomaly_score="0.4"),
                          probe(provider="AWS"), probe(jitter_ms=3)], feed="latency", key="aws")
    assert [r["valid"] for r in rows] == [True, False, True, False, False, False, True, False, False]
    assert rows[0]["provider"] == "aws" and rows[2]["provider"] == "gcp"
    assert rows[6]["anomaly_score"] == 0.4
    assert rows[0]["sampled_at"] == datetime(2026, 8, 1)


def test_failed_responses(spark):
    df = B.responses(spark, [
        (1, 1, "incidents", "primary", "[]"), (2, 1, "incidents", "primary", "oops", 500),
        (3, 1, "latency", "aws", "[{", 200), (4, 1, "rss", "q", "<rss><channel><title>t</title></channel></rss>"),
        (5, 1, "rss", "q", "<rss><channel><title>t</title><item>"), (6, 1, "forecast", "z", '{"a": 1}'),
    ])
    got = {r["response_id"]: r["reason"] for r in responses.failed_responses(df).collect()}
    assert got == {2: "http_status", 3: "unparseable", 5: "unparseable"}


def rss_body(items, channel="feed title"):
    parts = []
    for it in items:
        fields = "".join(f"<{k}>{v}</{k}>" for k, v in it.items())
        parts.append(f"<item>{fields}</item>")
    return f'<?xml version="1.0"?><rss version="2.0"><channel><title>{channel}</title>{"".join(parts)}</channel></rss>'


def test_weather_pairs(spark):
    fc = {"latitude": -3.25, "longitude": 8.5, "current": {"wind_speed_10m": 24, "wind_gusts_10m": 56, "precipitation": 3}}
    mr = {"latitude": -3.25, "longitude": 8.5, "current": {"wave_height": 2.4}}
    df = B.responses(spark, [
        (1, 1, "forecast", "west_africa_coast", json.dumps(fc)), (2, 1, "marine", "west_africa_coast", json.dumps(mr)),
        (3, 1, "marine", "west_africa_coast", json.dumps({"current": {"wave_height": 9.0}})),
        (4, 1, "forecast", "baltic_sea", json.dumps({"latitude": 1, "longitude": 2, "current": None})),
        (5, 1, "marine", "baltic_sea", json.dumps({"current": None})),
        (6, 1, "forecast", "taiwan_luzon_strait", json.dumps(fc)),
        (7, 1, "marine", "taiwan_luzon_strait", "{truncated"),
        (8, 2, "forecast", "west_africa_coast", json.dumps(fc)), (9, 2, "marine", "west_africa_coast", "x", 500),
    ])
    rows = {(r["cycle_id"], r["zone"]): r for r in weather.weather_samples_from_responses(df).collect()}
    assert set(rows) == {(1, "west_africa_coast"), (1, "baltic_sea")}
    w = rows[(1, "west_africa_coast")]
    assert w["weather_fault_probability"] == 0.47 and w["repair_vessel_delayed"] is False and w["wave_height_m"] == 2.4
    assert (w["sample_lat"], w["sample_lon"]) == (-3.25, 8.5)
    b = rows[(1, "baltic_sea")]
    assert b["weather_fault_probability"] == 0.0 and b["wind_speed_kmh"] == 0.0


def test_weather_sample_rules(spark):
    fc_bad = {"latitude": 95.0, "longitude": 8.5, "current": {"wind_speed_10m": -3}}
    mr = {"current": {"wave_height": 1.0}}
    df = B.responses(spark, [(1, 1, "forecast", "baltic_sea", json.dumps(fc_bad)),
                             (2, 1, "marine", "baltic_sea", json.dumps(mr))])
    rows = weather.weather_sample_errors(weather.weather_samples_from_responses(df)).collect()
    assert rows[0]["errors"] == ["sample_lat", "wind_speed_kmh"]


def test_repeated_keys_keep_the_last_value(spark):
    # A made-up body whose object repeats a key.
    body = '[{"mmsi": "000000000", "mmsi": "123456789", "distance_to_fault_km": 1.0}]'
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    rows = decode(spark, None, feed="vessels", raw=body)
    assert rows[0]["valid"] and rows[0]["mmsi"] == "123456789"


def test_one_xml_document_and_nothing_else(spark):
    # Made-up bodies: what may surround a root element, and what may not.
    rss = "<rss version='2.0'><channel><title>a</title></channel></rss>"
    good = [rss, "\ufeff<?xml version='1.0'?>" + rss, '<!DOCTYPE rss [<!ENTITY x "y"> <!ELEMENT a ANY>]>\n' + rss, "<!-- a --> " + rss + " <!-- b -->\n",
            "<rss/>", "<feed><entry/><entry/></feed>", "<!DOCTYPE feed><feed/>"]
    bad = [rss + "<foo/>", "<foo/>" + rss, rss + rss, rss + " Hope this helps!", "<rss><a></rss>", "<feed/><feed/>", "<feed/><foo/>", "words", "", "<rss>"]
    df = spark.createDataFrame(list(enumerate(good + bad)), "n int, body string")
    got = df.select("n", responses.parse_xml(F.col("body"), "rss", "channel string")["well_formed"].alias("ok")).collect()
    assert {(good + bad)[r.n]: r.ok for r in got} == dict.fromkeys(good, True) | dict.fromkeys(bad, False)
