"""Merged fault reports and latency checks against brute force, on made-up tables."""

import random
from datetime import timedelta

import pytest

from tests import builders as B
from tests.test_geo import py_haversine
from tidewatch.catalog import SCHEMAS
from tidewatch.operators import faults, links

TRACE_DDL = "trace_id bigint, provider string, origin_region string, destination_region string, traced_at timestamp, cable_ids array<string>"


def roots(nodes, pairs):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            for n in (a, b):
                if root[n] != low:
                    root[n], changed = low, True
    return root


def test_groups_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    pairs += [(rng.randint(300, 420), rng.randint(300, 420)) for _ in range(70)]
    got = {r["node"]: r["group"] for r in links.linked_groups(spark.createDataFrame(pairs, "a long, b long")).collect()}
    real = [p for p in pairs if p[0] != p[1]]
    assert got == roots({n for p in real for n in p}, real)


def reports_of(rows):
    """Expected fault rows by comparing all pairs."""
    linked = [(a["incident_id"], b["incident_id"]) for a in rows for b in rows
              if a["cable_id"] == b["cable_id"] and abs(a["detected_at"] - b["detected_at"]) <= timedelta(days=14)
              and py_haversine(a["lat"], a["lon"], b["lat"], b["lon"]) <= 50.0]
    root = roots([r["incident_id"] for r in rows], linked)
    out = set()
    for r in rows:
        own = [o for o in rows if root[o["incident_id"]] == root[r["incident_id"]]]
        newest = max(own, key=lambda o: (o["detected_at"], o["incident_id"]))
        out.add((r["incident_id"], root[r["incident_id"]], len(own), len({o["reported_by"] for o in own}),
                 min(o["detected_at"] for o in own).replace(tzinfo=None), newest["status"]))
    return out


def test_merged_reports_equal_brute_force(spark):
    rng = random.Random(8)
    rows = []

    def add(cable, lat, lon, days, **more):
        rows.append({"incident_id": f"i{rng.randint(0, 10**9):09d}", "cable_id": cable, "lat": float(lat), "lon": (lon + 180.0) % 360 - 180,
                     "detected_at": B.T0 + timedelta(days=days), "reported_by": rng.choice("abc"), "status": rng.choice(["cut", "active", "planned"]), **more})

    for k in range(12):
        add("chain", 10 + 0.3 * k, 20, 13 * k)  # each one linked only with its neighbours
    add("edge", 0.0, 179.9, 0)
    add("edge", 0.0, -179.9, 14)  # across the antimeridian, exactly at the limit
    add("edge", 0.0, -179.9, 28.001)
    for _ in range(250):  # a busy cable with dense and thin places
        add("hot", rng.choice([5, 5.6, 7]) + rng.gauss(0, 0.12), 60 + rng.gauss(0, 0.3), rng.choice([0, 30, 47, 200]) + rng.gauss(0, 4))
    for _ in range(40):
        add("pole", 89.8 + rng.random() / 5, rng.uniform(-180, 180), rng.uniform(0, 60))
    got = {(*r[:4], r[4].replace(tzinfo=None), r[5]) for r in faults.merged_reports(B.incidents(spark, rows)).collect()}
    assert got == reports_of(rows)
    assert faults.merged_reports(B.incidents(spark, [])).count() == 0


def test_dense_cells_that_stay_apart_are_compared_report_by_report(spark):
    # The first and last report of either place are too far apart, yet one pair in between is close enough.
    place = lambda name, lat, day: {"incident_id": name, "cable_id": "c", "lat": lat, "lon": 0.0, "detected_at": B.T0 + timedelta(days=day)}
    rows = [place("a", 0.02, 0), place("b", 0.2, 1), place("c", 0.02, 2), place("d", 0.69, 0), place("e", 0.6, 1), place("f", 0.69, 2)]
    got = {r.incident_id: r.fault_id for r in faults.merged_reports(B.incidents(spark, rows)).collect()}
    assert set(got.values()) == {"a"}


def confirmed(incidents, traces, probes):
    out = set()
    for i in incidents:
        if i["status"] not in ("cut", "degraded", "under_repair"):
            continue
        routes = {t[1:4] for t in traces}
        used = set()
        for route in routes:
            past = [t for t in traces if t[1:4] == route and t[4] <= i["detected_at"]]
            if past and i["cable_id"] in max(past, key=lambda t: (t[4], t[0]))[5]:
                used.add(route)
        sides = []
        for start, end in ((-7, 0), (0, 7)):
            own = [p for p in set(probes) if p[1:4] in used and i["detected_at"] + timedelta(days=start) <= p[4] < i["detected_at"] + timedelta(days=end)]
            sides.append([0.0 if p[6] == 0 else (p[5] - p[6]) / p[6] * 100 for p in own])
        means = [sum(s) / len(s) if s else None for s in sides]
        shift = None if None in means else means[1] - means[0]
        out.add((i["incident_id"], i["cable_id"], len(used), len(sides[0]), len(sides[1]), *(None if m is None else round(m, 8) for m in (*means, shift))))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_latency_confirmation_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    at = lambda days: B.T0 + timedelta(days=days)
    incidents = [{"incident_id": f"i{k}", "cable_id": rng.choice("pqr"), "status": rng.choice(["cut", "degraded", "active"]), "detected_at": at(rng.randint(0, 90))}
                 for k in range(25)]
    routes = [("aws", o, d) for o in "xy" for d in "zw"]
    traces = [(k, *rng.choice(routes), at(rng.randint(-20, 90)), rng.choices("pqrs", k=rng.randint(0, 3))) for k in range(60)]
    probes = [(f"m{k}", *rng.choice(routes), at(rng.choice([rng.randint(-10, 100), rng.uniform(-10, 100)])), rng.uniform(50, 90), rng.choice([0.0, 60.0]), 0.0, 0.1, None)
              for k in range(600)]
    for i in incidents[:6]:  # probes exactly on the edges of the windows
        probes += [(f"{i['incident_id']}{d}", *routes[0], i["detected_at"] + timedelta(days=d), 80.0, 60.0, 0.0, 0.1, None) for d in (-7, 0, 7)]
    probes += probes[:40]  # exact repeats
    traces_df = spark.createDataFrame(traces, TRACE_DDL)
    got = faults.latency_confirmation(B.incidents(spark, incidents), traces_df, spark.createDataFrame(probes, SCHEMAS["latency_samples"]))
    rows = {(*r[:5], *(None if v is None else round(v, 8) for v in r[5:])) for r in got.collect()}
    want = confirmed(incidents, traces, probes)
    assert not rows ^ want, sorted(rows ^ want)[:6]


def test_repeated_cells_are_not_sent_to_every_executor(spark, capsys):
    point = "named_struct('detected_at', current_timestamp(), 'incident_id', 'i', 'lat', 0D, 'lon', 0D)"
    cells = spark.range(3).selectExpr(
        "'c' AS cable_id", "named_struct('t', 0L, 'x', id, 'y', 0L, 'z', 0L) AS cell", "string(id) AS node", "1L AS size", f"array({point}, {point}) AS ends"
    )
    pairs = faults._close_cells(cells)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {(r.a, r.b) for r in pairs.collect()} == {("0", "1"), ("0", "2"), ("1", "2")}


def test_probes_are_shuffled_once(spark, capsys):
    incidents = [{"incident_id": "i", "cable_id": "c", "status": "cut", "detected_at": B.T0}]
    traces = spark.createDataFrame([(1, "aws", "x", "y", B.T0 - timedelta(days=1), ["c"])], TRACE_DDL)
    probe = ("m", "aws", "x", "y", B.T0, 90.0, 60.0, 0.0, 0.1, None)
    found = faults.latency_confirmation(B.incidents(spark, incidents), traces, spark.createDataFrame([probe, probe], SCHEMAS["latency_samples"]))
    found.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(metric_id" not in plan and plan.count("hashpartitioning(provider") == 1
    assert [(r.routes, r.probes_before, r.probes_after, r.delta_after) for r in found.collect()] == [(1, 0, 1, 50.0)]
