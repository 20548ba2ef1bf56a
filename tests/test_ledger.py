"""The run ledger against counts worked out by hand, and against one ingest per cycle, on feeds made up for the tests."""

import json
from datetime import timedelta

from tests import builders as B
from tests.test_stored import IDS, folder, fresh_store, incident
from tidewatch import stored
from tidewatch.catalog import SCHEMAS
from tidewatch.plans import feeds, ledger

STORES = {"incidents": "cable_incidents", "latency": "latency_samples", "weather": "weather_samples", "news": "news_signals"}
PROBE = ("m-old", "aws", "x", "y", B.T0, 1.0, 1.0, 0.0, 0.0, None)


def probe(metric=None):
    given = {"provider": "aws", "origin_region": "x", "destination_region": "y", "sampled_at": "2026-05-01", "latency_ms": 2, "baseline_latency_ms": 1,
             "packet_loss_pct": 0, "anomaly_score": 0}
    return given | ({"metric_id": metric} if metric else {})


def rss(*links):
    items = "".join(f"<item><title>t</title><link>{link}</link></item>" for link in links)
    return f"<rss><channel>{items}</channel></rss>"


def backlog():
    """(cycle, feed, request key, body) of three polling cycles."""
    air = '{"latitude": 1.0, "longitude": 2.0, "current": null}'
    return [
        (1, "incidents", "primary", json.dumps([incident(0, "cut"), incident(0, "degraded"), incident(1, "cut"), {"bad": 1}])),
        (1, "latency", "aws", json.dumps([probe(IDS[2]), probe(), probe()])),
        (1, "rss", "baltic seabed line damage", rss("https://t/1", "https://t/1", "https://t/old")),
        (2, "forecast", "other", air), (2, "marine", "other", "{}"), (2, "marine", "baltic_sea", "{}"),
        (2, "latency", "aws", json.dumps([probe(IDS[2]), probe(IDS[3])])),
        (3, "incidents", "primary", json.dumps([incident(1, "degraded"), incident(2, "cut"), incident(2, "cut")])),
        (3, "rss", "luzon strait undersea fault", rss("https://t/1", "https://t/2")),
        (3, "forecast", "other", air), (3, "marine", "other", "{}"),
    ]


def tables(spark, root, cycles):
    rows = [(n, *row, 200, B.T0 + timedelta(hours=n)) for n, row in enumerate(backlog()) if row[0] in cycles]
    return folder(spark, root, rows, cable_incidents=B.incidents(spark, [{"incident_id": IDS[0], "cable_id": "amber-ring"}]),
                  latency_samples=spark.createDataFrame([(IDS[3], *PROBE[1:])] * 3 + [PROBE], SCHEMAS["latency_samples"]),
                  news_signals=B.news(spark, [("n", "other", "low", "t", "https://t/old")]))


def test_counts_of_three_runs_and_of_a_repeat(spark, scratch_dir, fresh_store):
    root = tables(spark, f"{scratch_dir}/all", {1, 2, 3})
    got = {(r.cycle_id, r.store): tuple(r)[2:] for r in ledger.store_run_ledger(spark, root, stored=True).collect()}
    assert got == {  # accepted, inserted, replaced, stored rows
        (1, "incidents"): (3, 1, 1, 2), (2, "incidents"): (0, 0, 0, 2), (3, "incidents"): (3, 1, 1, 3),
        (1, "latency"): (3, 3, 0, 7), (2, "latency"): (2, 0, 2, 5), (3, "latency"): (0, 0, 0, 5),
        (1, "weather"): (0, 0, 0, 0), (2, "weather"): (1, 1, 0, 1), (3, "weather"): (1, 1, 0, 2),
        (1, "news"): (3, 1, 0, 2), (2, "news"): (0, 0, 0, 2), (3, "news"): (2, 1, 0, 3),
    }
    state = lambda: {n: sorted(map(str, getattr(stored.JobTables(spark, root, True), t).collect())) for n, t in STORES.items()}
    after = state()
    assert {n: len(rows) for n, rows in after.items()} == {"incidents": 3, "latency": 5, "weather": 2, "news": 3}
    assert stored.read_quarantine(spark).count() == 1
    again = ledger.store_run_ledger(spark, root, stored=True)
    assert again.agg({"inserted": "sum"}).first()[0] == 0 and state() == after
    assert stored.read_quarantine(spark).count() == 1


def test_stores_equal_one_ingest_per_cycle(spark, scratch_dir, fresh_store):
    at_once = {(r.cycle_id, r.store): r.stored_rows for r in ledger.store_run_ledger(spark, tables(spark, f"{scratch_dir}/all", {1, 2, 3})).collect()}
    for cycle in (1, 2, 3):
        root = tables(spark, f"{scratch_dir}/{cycle}", {cycle})
        for name, ingest in (("incidents", feeds.incident_feed_ingest), ("latency", feeds.latency_feed_ingest)):
            assert ingest(spark, root, stored=True).count() == at_once[cycle, name]
