import json
from datetime import datetime, timedelta, timezone

from tests import builders as B
from tidewatch.plans import feeds

T = datetime(2026, 3, 1, tzinfo=timezone.utc)
AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)
ID_A = "00000000-0000-0000-0000-0000000000aa"


def item(status, **over):
    # Incident feed items made up for the test.
    d = {"incident_id": ID_A.upper(), "cable_id": " c1 ", "cable_name": "C1", "fault_type": "unknown",
         "status": status, "zone": "other", "fault_location": {"lat": 1.0, "lon": 2.0},
         "detected_at": "2026-01-01T00:00:00Z", "reported_by": "ops"}
    d.update(over)
    return d


def test_incident_upsert_rules(spark, scratch_dir):
    spark.conf.set("spark.tidewatch.store.dir", scratch_dir)
    raw = B.responses(spark, [
        (1, 1, "incidents", "primary", json.dumps([item("degraded"), item("cut", reported_by="late")]), 200,
         T + timedelta(hours=1)),
        (2, 1, "incidents", "primary", json.dumps([item("under_repair")]), 200, T),
    ])
    state = B.incidents(spark, [dict(incident_id=ID_A, cable_id="old", status="active", reported_by="x",
                                     estimated_repair_days=9),
                                dict(incident_id="other", cable_id="c9", status="planned")])
    rows = {r["incident_id"]: r for r in feeds.apply_incident_batch(spark, raw, state, AS_OF).collect()}
    assert set(rows) == {ID_A, "other"}
    a = rows[ID_A]
    assert (a["status"], a["reported_by"], a["cable_id"]) == ("cut", "late", "c1")
    assert a["estimated_repair_days"] is None and a["vessel_correlations"] == [] and a["raw_source_payload"] == "{}"
    assert a["ingested_at"] == datetime(2027, 1, 1)
    assert rows["other"]["status"] == "planned"


def test_reject_rows(spark):
    raw = B.responses(spark, [
        (1, 1, "incidents", "primary", json.dumps([item("cut"), item("CUT")])),
        (2, 1, "vessels", "1.0,2.0", '{"not": "an array"}'),
        (3, 1, "latency", "aws", json.dumps([{"status": "ok"}])),
    ])
    rows = {(r["response_id"], r["item_pos"]): r for r in feeds.feed_rejects(raw, AS_OF).collect()}
    assert set(rows) == {(1, 2), (2, 0), (3, 1)}
    assert rows[(1, 2)]["reason"] == "status" and rows[(1, 2)]["feed"] == "incidents"
    assert json.loads(rows[(1, 2)]["payload"]) == item("CUT")
    assert rows[(2, 0)]["payload"] == '{"not": "an array"}' and rows[(2, 0)]["reason"] == "not_a_json_array"
    assert "unknown_key" in rows[(3, 1)]["reason"].split(";")
    assert all(r["quarantined_at"] == datetime(2027, 1, 1) for r in rows.values())


def rss_body(items):
    # RSS made up for the test.
    parts = "".join(f"<item><title>{t}</title><link>{link}</link></item>" for t, link in items)
    return f"<rss version=\"2.0\"><channel><title>wire</title>{parts}</channel></rss>"
