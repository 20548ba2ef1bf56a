import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import builders as B
from tidewatch.functions.geo import haversine_km
from tidewatch.operators import cells, proximity


def py_haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_antimeridian_distance(spark):
    d = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(179.9), F.lit(0.0), F.lit(-179.9)).alias("d")).first()["d"]
    assert d == pytest.approx(22.24, abs=0.01)


def _points(seed, n):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        kind = i % 4
        if kind == 0:
            lat, lon = rnd.uniform(-90, 90), rnd.uniform(-180, 180)
        elif kind == 1:
            lat, lon = rnd.uniform(-5, 5), rnd.choice([179.95, -179.95, 180.0, -180.0]) + rnd.uniform(-0.04, 0.04)
        elif kind == 2:
            lat, lon = rnd.choice([89.99, -89.99, 90.0, -90.0]), rnd.uniform(-180, 180)
        else:
            lat, lon = 10 + rnd.uniform(-3, 3), 40 + rnd.uniform(-3, 3)
        pts.append((round(lat, 4), round(max(-180.0, min(180.0, lon)), 4)))
    return pts


@pytest.mark.parametrize("radius", [50.0, 700.0, 2000.0, None])
def test_region_join_equals_brute_force(spark, radius):
    incs = _points(1, 160)
    regs = _points(2, 60)
    inc = B.incidents(spark, [dict(incident_id=f"i{k}", cable_id="c", lat=a, lon=b) for k, (a, b) in enumerate(incs)])
    reg = spark.createDataFrame([(f"r{k}", "aws", f"r{k}", None, a, b, None) for k, (a, b) in enumerate(regs)], B.REGION_DDL)
    got = {(r["incident_id"], r["region_id"]) for r in proximity.incident_region_proximity(inc, reg, radius).collect()}
    want = set()
    for i, (a, b) in enumerate(incs):
        for j, (c, d) in enumerate(regs):
            dist = py_haversine(a, b, c, d)
            if radius is None or dist <= radius - 1e-6:
                want.add((f"i{i}", f"r{j}"))
            elif dist <= radius + 1e-6:
                got.discard((f"i{i}", f"r{j}"))
    assert want <= got
    assert len(got - want) == 0


def test_vessels_near_faults_equals_brute_force(spark):
    rnd = random.Random(7)
    faults = []
    for k, (lat, lon) in enumerate(_points(3, 40)):
        faults.append(dict(incident_id=f"i{k}", cable_id="c", lat=lat, lon=lon,
                           detected_at=B.T0 + timedelta(hours=rnd.randint(0, 400))))
    positions = []
    for k in range(900):
        f = faults[k % len(faults)]
        dlat = rnd.uniform(-0.6, 0.6)
        lat = max(-90.0, min(90.0, f["lat"] + dlat))
        lon = f["lon"] + rnd.uniform(-0.6, 0.6)
        lon = lon - 360 if lon > 180 else (lon + 360 if lon < -180 else lon)
        at = f["detected_at"] + timedelta(hours=rnd.uniform(-80, 5))
        mmsi = f"{rnd.randint(0, 25):09d}" if k % 50 else "12345678"
        name = None if k % 7 == 0 else f"V{mmsi}"
        positions.append((mmsi, name, "XX", (k % 5 == 0) if k % 3 else None, round(lat, 5), round(lon, 5), at))
    positions += positions[:20]
    inc = B.incidents(spark, faults)
    pos = spark.createDataFrame(positions, B.POSITION_DDL)
    got = {(r["incident_id"], r["mmsi"]): r for r in proximity.vessels_near_faults(inc, pos).collect()}
    want = {}
    for f in faults:
        for (mmsi, name, flag, shadow, lat, lon, at) in positions:
            if len(mmsi) != 9:
                continue
            if not (f["detected_at"] - timedelta(hours=72) <= at <= f["detected_at"]):
                continue
            d = py_haversine(f["lat"], f["lon"], lat, lon)
            if d <= 50.0:
                cur = want.setdefault((f["incident_id"], mmsi), dict(d=d, names=set(), shadow=False))
                cur["d"] = min(cur["d"], d)
                if name:
                    cur["names"].add(name)
                cur["shadow"] = cur["shadow"] or bool(shadow)
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k]["distance_to_fault_km"] == pytest.approx(w["d"], abs=1e-6)
        assert got[k]["is_flagged_shadow_fleet"] == w["shadow"]
        assert (got[k]["vessel_name"] in w["names"]) if w["names"] else got[k]["vessel_name"] is None


def test_hex_cells_group_nearby_points_and_count_all(spark):
    inc = B.incidents(spark, [
        dict(incident_id="1", cable_id="a", status="cut", lat=10.0, lon=40.0),
        dict(incident_id="2", cable_id="b", status="degraded", lat=10.001, lon=40.001),
        dict(incident_id="3", cable_id="a", status="planned", lat=-60.0, lon=-120.0),
        dict(incident_id="4", cable_id="z", status="active", lat=90.0, lon=180.0),
    ])
    rows = cells.risk_cells(inc).collect()
    assert sum(r["incident_count"] for r in rows) == 4
    big = [r for r in rows if r["incident_count"] == 2][0]
    assert big["max_risk_level"] == "critical" and big["affected_cable_ids"] == ["a", "b"]
    assert {r["max_risk_level"] for r in rows if r["incident_count"] == 1} == {"low"}
    assert all(r["resolution"] == 3 and r["avg_anomaly_score"] == 0.0 for r in rows)


def test_hex_cell_area_matches_resolution():
    assert cells.hex_size_km(3) ** 2 * 3 * math.sqrt(3) / 2 == pytest.approx(12_400.0)
    assert cells.hex_size_km(4) ** 2 * 3 * math.sqrt(3) / 2 == pytest.approx(12_400.0 / 7)


def test_hex_cell_is_nearest_centre(spark):
    rnd = random.Random(11)
    pts = [(rnd.uniform(-70, 70), rnd.uniform(-179, 179)) for _ in range(300)]
    df = spark.createDataFrame(pts, "lat double, lon double").select(
        "lat", "lon", cells.hex_cell(F.col("lat"), F.col("lon"), 3).alias("c"))
    size = cells.hex_size_km(3)
    for r in df.collect():
        _, q, rr = (int(x) for x in r["c"].split(":"))
        x = math.radians(r["lon"]) * 6371.0
        y = math.sin(math.radians(r["lat"])) * 6371.0
        cx = size * (math.sqrt(3) * q + math.sqrt(3) / 2 * rr)
        cy = size * 1.5 * rr
        best = math.hypot(x - cx, y - cy)
        for dq, dr in [(1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]:
            nx = size * (math.sqrt(3) * (q + dq) + math.sqrt(3) / 2 * (rr + dr))
            ny = size * 1.5 * (rr + dr)
            assert best <= math.hypot(x - nx, y - ny) + 1e-6


def test_reported_vessel_check(spark):
    inc = B.incidents(spark, [
        dict(incident_id="i1", cable_id="c", lat=10.0, lon=40.0,
             vessel_correlations=[("111111111", "A", "XX", 2.0, True), ("222222222", "B", "XX", 5.0, False)]),
        dict(incident_id="i2", cable_id="c", lat=-10.0, lon=-40.0),
    ])
    near = spark.createDataFrame([("i1", "111111111", "A", "XX", 1.5, False), ("i2", "333333333", None, "XX", 9.0, True)],
                                 "incident_id string, mmsi string, vessel_name string, flag_state string, "
                                 "distance_to_fault_km double, is_flagged_shadow_fleet boolean")
    rows = {(r["incident_id"], r["mmsi"]): r for r in proximity.reported_vessel_check(inc, near).collect()}
    assert set(rows) == {("i1", "111111111"), ("i1", "222222222"), ("i2", "333333333")}
    a = rows[("i1", "111111111")]
    assert a["reported"] and a["seen"] and a["reported_km"] == 2.0 and a["seen_km"] == 1.5
    assert a["shadow_flag_agrees"] is False
    assert rows[("i1", "222222222")]["seen"] is False and rows[("i1", "222222222")]["shadow_flag_agrees"] is None
    assert rows[("i2", "333333333")]["reported"] is False


def test_narrowed_shadow_fleet_join_equals_full_join(spark):
    rnd = random.Random(13)
    statuses = ["cut", "degraded", "under_repair", "active", "planned"]
    faults = [dict(incident_id=f"i{k}", cable_id=f"c{k % 3}", status=statuses[k % 5], lat=lat, lon=lon,
                   detected_at=B.T0 + timedelta(hours=k)) for k, (lat, lon) in enumerate(_points(9, 30))]
    positions = []
    for k in range(700):
        f = faults[k % len(faults)]
        mmsi = f"{rnd.randint(0, 12):09d}"
        flag = [True, False, None][rnd.randint(0, 2)] if int(mmsi) % 3 == 0 else [False, None][k % 2]
        positions.append((mmsi, None, "XX", flag, max(-90.0, min(90.0, f["lat"] + rnd.uniform(-0.4, 0.4))),
                          ((f["lon"] + rnd.uniform(-0.4, 0.4) + 180) % 360) - 180,
                          f["detected_at"] - timedelta(hours=rnd.uniform(0, 80))))
    inc = B.incidents(spark, faults)
    pos = spark.createDataFrame(positions, B.POSITION_DDL)
    full = proximity.shadow_fleet_near_faults(inc, proximity.vessels_near_faults(inc, pos))
    narrow = proximity.flagged_vessels_near_active_faults(inc, pos)
    assert full.count() > 0
    assert full.exceptAll(narrow).count() == 0 and narrow.exceptAll(full).count() == 0


def test_matches_of_vessels_and_faults_are_not_shuffled(spark, capsys):
    inc = spark.range(3).selectExpr("string(id) AS incident_id", "'c' AS cable_id", "0D AS lat", "0D AS lon", "timestamp'2026-01-02' AS detected_at")
    pos = spark.range(2).selectExpr("string(100000000 + id) AS mmsi", "'V' AS vessel_name", "'XX' AS flag_state", "true AS is_flagged_shadow_fleet",
                                    "0.1D AS lat", "0D AS lon", "timestamp'2026-01-01' AS observed_at")
    near = proximity.vessels_near_faults(inc, pos, keep=["cable_id"])
    near.explain()
    assert "hashpartitioning(incident_id" not in capsys.readouterr().out
    assert near.count() == 6


def test_reports_meet_the_vessels_seen_without_shuffling_matches(spark, capsys):
    report = lambda mmsi, km, flag: (mmsi, "V", "XX", km, flag)
    inc = B.incidents(spark, [
        dict(incident_id="a", cable_id="c", lat=0.0, lon=0.0, detected_at=B.T0, vessel_correlations=[report("111111111", 3.0, True), report("111111111", 2.0, False)]),
        dict(incident_id="b", cable_id="c", lat=0.0, lon=0.0, detected_at=B.T0, vessel_correlations=[report("222222222", 5.0, False), report("short", 1.0, None)]),
    ])
    pos = spark.createDataFrame([("111111111", "V", "XX", False, 0.1, 0.0, B.T0)], B.POSITION_DDL)
    got = proximity.reported_vessel_check(inc, proximity.vessels_near_faults(inc, pos, reports=True))
    got.explain()
    assert "hashpartitioning(incident_id" not in capsys.readouterr().out
    want = proximity.reported_vessel_check(inc, proximity.vessels_near_faults(inc, pos))
    assert got.count() == 4 and sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_vessels_near_an_id_that_repeats_in_two_places(spark):
    inc = B.incidents(spark, [dict(incident_id="i", cable_id="c", lat=lat, lon=0.0, detected_at=B.T0) for lat in (0.0, 40.0)])
    pos = spark.createDataFrame([("111111111", "V", "XX", False, lat, 0.0, B.T0) for lat in (0.1, 40.2)],
                                "mmsi string, vessel_name string, flag_state string, is_flagged_shadow_fleet boolean, lat double, lon double, observed_at timestamp")
    row, = proximity.vessels_near_faults(inc, pos).collect()
    assert row.distance_to_fault_km == pytest.approx(11.1, abs=0.1)
