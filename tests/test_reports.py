from datetime import timedelta

from pyspark.sql import functions as F

from tests import builders as B
from tidewatch.operators import latest, layers, network, quality, summaries


def test_risk_summary_and_alert(spark):
    inc = B.incidents(spark, [
        dict(incident_id="1", cable_id="coral-arc", status="cut", zone="red_sea_bab_el_mandeb", estimated_repair_days=20),
        dict(incident_id="2", cable_id="amber-ring", status="under_repair", zone="baltic_sea", estimated_repair_days=15),
        dict(incident_id="3", cable_id="topaz", status="degraded", zone="taiwan_luzon_strait", estimated_repair_days=28),
        dict(incident_id="4", cable_id="coral-spur", status="degraded", zone="red_sea_bab_el_mandeb", estimated_repair_days=18),
        dict(incident_id="5", cable_id="jade-loop", status="degraded", zone="west_africa_coast", estimated_repair_days=10),
        dict(incident_id="6", cable_id="x", status="active", zone="other", estimated_repair_days=99),
    ])
    row = summaries.risk_summary(inc).first()
    assert (row["active_faults"], row["cuts"], row["active_zones"]) == (5, 1, 4)
    assert row["mean_repair_days"] == 17.5
    assert summaries.fault_alert_level(inc).first()["alert_level"] == "crit"
    assert summaries.fault_alert_level(inc.where("status != 'cut'")).first()["alert_level"] == "warn"
    assert summaries.fault_alert_level(inc.where("status = 'active'")).first()["alert_level"] == "ok"
    assert summaries.fault_alert_level(inc.limit(0)).first()["alert_level"] == "ok"
    empty = summaries.risk_summary(inc.limit(0)).first()
    assert empty["mean_repair_days"] == 0.0 and empty["active_faults"] == 0


def test_latest_per_key_breaks_ties_the_same_under_any_partitioning(spark):
    w = B.weather(spark, [
        ("s1", "baltic_sea", 0.9, True, B.T0 - timedelta(days=300)),
        ("s2", "baltic_sea", 0.1, False, B.T0),
        ("s3", "baltic_sea", 0.2, False, B.T0),
        ("s3", "baltic_sea", 0.2, False, B.T0),
        ("s4", " baltic_sea", 0.5, False, B.T0),
    ])
    for parts in (1, 3, 7):
        got = {r["zone"]: r["sample_id"] for r in latest.latest_weather(w.repartition(parts)).collect()}
        assert got == {"baltic_sea": "s3", " baltic_sea": "s4"}


def test_latest_anomaly_and_region_join(spark):
    lat = spark.createDataFrame([
        ("m1", "aws", "us-east-1", "eu", B.T0, 10.0, 10.0, 0.0, 0.2, None),
        ("m2", "aws", "us-east-1", "ap", B.T0 + timedelta(hours=1), 10.0, 10.0, 0.0, 0.7, None),
        ("m0", "aws", "us-east-1", "ap", B.T0 + timedelta(hours=1), 10.0, 10.0, 0.0, 0.9, None),
        ("m3", "gcp", "us-east-1", "eu", B.T0, 10.0, 10.0, 0.0, 0.4, None),
    ], "metric_id string, provider string, origin_region string, destination_region string, sampled_at timestamp, "
       "latency_ms double, baseline_latency_ms double, packet_loss_pct double, anomaly_score double, "
       "nearest_cable_id string")
    got = {(r["origin_region"], r["provider"]): r["metric_id"] for r in latest.latest_anomaly(lat).collect()}
    assert got == {("us-east-1", "aws"): "m2", ("us-east-1", "gcp"): "m3"}
    regions = spark.createDataFrame([("aws:us-east-1", "aws", "us-east-1", "N. Virginia", 38.0, -77.0, None),
                                     ("oci:x", "oci", "x", None, 0.0, 0.0, None)], B.REGION_DDL)
    rows = {r["region_id"]: r for r in latest.region_latest_anomaly(regions, lat).collect()}
    assert rows["aws:us-east-1"]["anomaly_score"] == 0.7
    assert rows["oci:x"]["anomaly_score"] == 0.0 and rows["oci:x"]["sampled_at"] is None
    markers = {r["region_id"]: r["marker_radius"] for r in layers.region_markers(latest.region_latest_anomaly(regions, lat)).collect()}
    assert abs(markers["aws:us-east-1"] - (6 + 12 * 0.7)) < 1e-9


def test_endpoints_use_string_order_and_latest_status(spark):
    cab = B.cables(spark, [("a", "other"), ("b", "other"), ("c", "other")])
    st = spark.createDataFrame([
        ("lp-a-9", "a", "s", "XX", 1.0, 1.0, None), ("lp-a-10", "a", "s", "XX", 2.0, 2.0, None),
        ("lp-a-2", "a", "s", "XX", 3.0, 3.0, None), ("lp-b-1", "b", "s", "XX", 5.0, 6.0, None),
        ("lp-z-1", "zz", "s", "XX", 0.0, 0.0, None),
    ], B.STATION_DDL)
    inc = B.incidents(spark, [
        dict(incident_id="old", cable_id="a", status="cut", detected_at=B.T0 - timedelta(days=10)),
        dict(incident_id="new", cable_id="a", status="active", detected_at=B.T0),
        dict(incident_id="t1", cable_id="b", status="degraded", detected_at=B.T0),
        dict(incident_id="t2", cable_id="b", status="cut", detected_at=B.T0),
    ])
    rows = {r["cable_id"]: r for r in network.cable_endpoints(cab, st, inc).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"]["source_landing_id"] == "lp-a-10" and rows["a"]["target_landing_id"] == "lp-a-9"
    assert rows["a"]["status"] == "active"
    assert rows["b"]["source_landing_id"] == rows["b"]["target_landing_id"] == "lp-b-1"
    assert rows["b"]["status"] == "cut"
    status = {r["cable_id"]: (r["status"], r["incident_id"]) for r in latest.cable_latest_status(cab, inc).collect()}
    assert status["c"] == ("active", None)
    arcs = {r["cable_id"]: r["arc"] for r in layers.cable_arcs(network.cable_endpoints(cab, st, inc)).collect()}
    assert len(arcs["a"]) == 49
    assert arcs["a"][0] == [2.0, 2.0] and arcs["a"][-1] == [1.0, 1.0]
    assert all(abs(p[0] - 5.0) < 1e-9 and abs(p[1] - 6.0) < 1e-9 for p in arcs["b"])


def test_top_n_and_active_filter(spark):
    inc = B.incidents(spark, [dict(incident_id=f"i{i}", cable_id="c", status=s, detected_at=B.T0 + timedelta(minutes=i % 3))
                              for i, s in enumerate(["cut", "degraded", "under_repair", "active", "planned"] * 4)])
    top = latest.top_active_incidents(inc.repartition(5), 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    keys = [(r["detected_at"], r["incident_id"]) for r in top]
    assert keys == sorted(keys, key=lambda k: (-k[0].timestamp(), k[1]))
    assert latest.active_incidents(inc).count() == 12
    heat = {r["incident_id"]: (r["heat_weight"], r["marker_radius"], r["label"]) for r in layers.incident_heat_points(inc).collect()}
    assert heat["i0"] == (1.0, 9, "c=cut") and heat["i1"] == (0.5, 6, "c=degraded") and heat["i2"] == (0.8, 6, "c=under_repair")


def test_gates(spark):
    inc = B.incidents(spark, [dict(incident_id="1", cable_id="a", fault_type="meteor"),
                              dict(incident_id="2", cable_id=None, lat=91.0, estimated_repair_days=400)])
    got = {r["rule"]: (r["violations"], r["batch_passes"]) for r in quality.incident_gate(inc).collect()}
    assert got["fault_type_valid"] == (1, False) and got["cable_id_present"] == (1, False)
    assert got["lat_range"][0] == 1 and got["repair_days_range"][0] == 1 and got["status_valid"][0] == 0
    ok = {r["batch_passes"] for r in quality.incident_gate(inc.where("incident_id = '1'").withColumn("fault_type", F.lit("anchor_drag"))).collect()}
    assert ok == {True}
    assert {r["batch_passes"] for r in quality.incident_gate(inc.limit(0)).collect()} == {True}


def test_zone_overview_has_all_seven_zones(spark):
    cab = B.cables(spark, [("a", "baltic_sea"), ("b", "baltic_sea")])
    inc = B.incidents(spark, [dict(incident_id="1", cable_id="a", status="cut", zone="baltic_sea")])
    w = B.weather(spark, [("s", "baltic_sea", 0.4, False)])
    n = B.news(spark, [("n", "baltic_sea", "high")])
    rows = {r["zone"]: r for r in summaries.zone_risk_overview(spark, cab, inc, w, n).collect()}
    assert len(rows) == 7
    b = rows["baltic_sea"]
    assert (b["listed_cables"], b["active_incidents"], b["cuts"], b["weather_score"], b["news_score"]) == (2, 1, 1, 0.4, 0.75)
    assert rows["other"]["latest_fault_probability"] is None and rows["other"]["max_news_severity"] is None
