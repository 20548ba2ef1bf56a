"""A worked scenario on invented cables: scores, summary figures and distances follow by hand from the rules."""

import pytest
from pyspark.sql import functions as F

from tests import builders as B
from tidewatch.functions.scoring import weather_fault_probability
from tidewatch.operators import network, proximity, scoring, summaries
from tidewatch.sources import incidents as incident_source
from tidewatch.sources import responses

RED, BALTIC, TAIWAN, MALACCA = "red_sea_bab_el_mandeb", "baltic_sea", "taiwan_luzon_strait", "malacca_singapore_strait"

CABLES = [("coral-arc", RED), ("coral-spur", RED), ("amber-ring", BALTIC), ("jade-loop", TAIWAN),
          ("monsoon-east", MALACCA), ("quiet-deep", "other")]

INCIDENTS = [
    dict(incident_id="a", cable_id="coral-arc", status="degraded", zone=RED, lat=0.0, lon=10.0, estimated_repair_days=12),
    dict(incident_id="b", cable_id="coral-arc", status="under_repair", zone=RED, lat=50.0, lon=0.0, estimated_repair_days=30),
    dict(incident_id="c", cable_id="amber-ring", status="cut", zone=BALTIC, lat=-70.0, lon=90.0, estimated_repair_days=9),
    dict(incident_id="d", cable_id="quiet-deep", status="degraded", zone="other", lat=-70.0, lon=-90.0),
    dict(incident_id="e", cable_id="jade-loop", status="planned", zone=TAIWAN, lat=0.0, lon=10.0, estimated_repair_days=99),
]

# zone: (wind, gust, wave, rain), probability, delay
WEATHER = {
    RED: ((12, 16, 3, 0), 0.325, True),  # 0.2 * 0.2 + 0.3 * 0.2 + 0.3 * 0.75
    BALTIC: ((90, 80, 1, 9), 0.775, True),  # 0.2 + 0.3 + 0.3 * 0.25 + 0.2
    MALACCA: ((0, 0, 0, 5), 0.0, False),
}
NEWS = [("n1", RED, "medium"), ("n2", BALTIC, "high"), ("n3", BALTIC, "medium"), ("n4", TAIWAN, "critical")]


def test_weather_probabilities(spark):
    for (wind, gust, wave, rain), expected, _ in WEATHER.values():
        p = weather_fault_probability(*(F.lit(float(x)) for x in (wind, gust, wave, rain)))
        assert spark.range(1).select(p.alias("p")).first()["p"] == pytest.approx(expected, abs=1e-12)


def test_composite_scores(spark):
    weather = B.weather(spark, [(f"w-{zone}", zone, p, delay) for zone, (_, p, delay) in WEATHER.items()])
    incidents = B.incidents(spark, INCIDENTS)
    got = {r["cable_id"]: r["composite_score"] for r in
           scoring.cable_risk_scores(B.cables(spark, CABLES), incidents, weather, B.news(spark, NEWS)).collect()}
    assert got == pytest.approx({
        "coral-arc": 0.6275,  # 0.5 * 0.7 + 0.3 * 0.325 + 0.4 * 0.45
        "coral-spur": 0.2775,  # 0.3 * 0.325 + 0.4 * 0.45
        "amber-ring": 1.0,  # 0.5 + 0.3 * 0.775 + 0.4 * 0.75, capped
        "jade-loop": 0.4, "monsoon-east": 0.0, "quiet-deep": 0.2,
    })
    summary = summaries.risk_summary(incidents).first()
    assert (summary["active_faults"], summary["cuts"], summary["active_zones"], summary["mean_repair_days"]) == (4, 1, 3, 19.5)  # repair estimates of cut and under-repair cables
    assert summaries.fault_alert_level(incidents).first()["alert_level"] == "crit"


def test_region_distances(spark):
    """Ten degrees of a great circle are 1,112 km."""
    regions = spark.createDataFrame([
        ("east", "aws", "east", None, 0.0, 20.0, None), ("north", "gcp", "north", None, 60.0, 0.0, None),
        ("far", "oci", "far", None, 0.0, 40.0, None),
    ], B.REGION_DDL)
    got = {(r["incident_id"], r["region_id"]): r["distance_km"]
           for r in proximity.incident_region_proximity(B.incidents(spark, INCIDENTS), regions).collect()}
    assert got == pytest.approx({("a", "east"): 1111.95, ("e", "east"): 1111.95, ("b", "north"): 1111.95}, abs=0.1)


def test_failed_sources_add_nothing(spark):
    df = B.responses(spark, [(1, 1, "incidents", "primary", "server error", 500),
                             (2, 1, "latency", "aws", "bad gateway", 502)])
    assert incident_source.decode_incident_items(df).count() == 0
    assert {r["reason"] for r in responses.failed_responses(df).collect()} == {"http_status"}


def test_flatten_keeps_schema_when_empty(spark):
    df = B.responses(spark, [(1, 1, "incidents", "primary", "[]")])
    flat = incident_source.flatten_incidents(incident_source.decode_incident_items(df))
    assert flat.count() == 0
    assert flat.columns == ["response_id", "item_pos"] + incident_source.FLAT_COLUMNS
    assert dict(flat.dtypes)["estimated_repair_days"] == "int" and dict(flat.dtypes)["detected_at"] == "timestamp"


def test_zone_anomaly_enrichment_and_delta(spark):
    from tidewatch.functions.scoring import latency_delta_pct

    inc = B.incidents(spark, [dict(incident_id="i", cable_id="c", zone=BALTIC), dict(incident_id="j", cable_id="c")])
    lat = spark.createDataFrame([("m", "aws", BALTIC, "x", B.T0, 150.0, 100.0, 0.0, 0.7, None),
                                 ("z", "aws", "us-east-1", "x", B.T0, 1.0, 0.0, 0.0, 0.1, None)],
                                "metric_id string, provider string, origin_region string, destination_region string, "
                                "sampled_at timestamp, latency_ms double, baseline_latency_ms double, "
                                "packet_loss_pct double, anomaly_score double, nearest_cable_id string")
    got = {r["incident_id"]: (r["metric_id"], r["anomaly_score"]) for r in network.enrich_zone_anomaly(inc, lat).collect()}
    assert got == {"i": ("m", 0.7), "j": (None, 0.0)}
    deltas = dict(lat.select("metric_id", latency_delta_pct(F.col("latency_ms"), F.col("baseline_latency_ms"))).collect())
    assert deltas == {"m": 50.0, "z": 0.0}
