"""State that carries over between runs, on small feeds made up for the tests."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from tests import builders as B
from tidewatch import stored
from tidewatch.catalog import DEFAULT_AS_OF, SCHEMAS
from tidewatch.plans import briefs, feeds, maintenance

IDS = [f"00000000-0000-0000-0000-00000000000{i}" for i in range(6)]


@pytest.fixture()
def fresh_store(spark, scratch_dir):
    spark.conf.set("spark.tidewatch.store.dir", f"{scratch_dir}/store")
    yield
    spark.conf.unset("spark.tidewatch.store.dir")


def folder(spark, root, feed_rows, **tables):
    """A tables folder with one cable, empty stores and the given feed responses."""
    given = {"feed_responses": B.responses(spark, feed_rows), "cable_systems": B.cables(spark, [("amber-ring", "baltic_sea")])} | tables
    for name, schema in SCHEMAS.items():
        df = given.get(name)
        (spark.createDataFrame([], schema) if df is None else df).write.parquet(f"{root}/{name}.parquet")
    return root


def incident(i, status, **changed):
    return {"incident_id": IDS[i], "cable_id": "amber-ring", "cable_name": "Amber Ring", "fault_type": "anchor_drag", "status": status,
            "zone": "baltic_sea", "fault_location": {"lat": 56.0, "lon": 18.0}, "detected_at": "2026-05-01", "reported_by": "watch"} | changed


def body(cycle, *items, at=B.T0):
    return (cycle, cycle, "incidents", "primary", json.dumps(items), 200, at + timedelta(hours=cycle))


@pytest.mark.parametrize("layout", ["log", "rewrite"])
def test_two_ingests_build_on_each_other(spark, scratch_dir, fresh_store, layout):
    first = folder(spark, f"{scratch_dir}/1", [body(1, incident(0, "cut"), incident(1, "degraded"))])
    second = folder(spark, f"{scratch_dir}/2", [body(2, incident(1, "under_repair"), incident(2, "cut"))])
    feeds.incident_feed_ingest(spark, first, layout=layout, stored=True)
    state = feeds.incident_feed_ingest(spark, second, layout=layout, stored=True)
    want = {IDS[0]: "cut", IDS[1]: "under_repair", IDS[2]: "cut"}
    assert {r.incident_id: r.status for r in state.collect()} == want
    assert {r.incident_id: r.status for r in stored.JobTables(spark, second, stored=True).cable_incidents.collect()} == want
    alone = feeds.incident_feed_ingest(spark, second, layout=layout)
    assert {r.incident_id for r in alone.collect()} == {IDS[1], IDS[2]}


def test_one_bad_time_is_quarantined_alone(spark, scratch_dir, fresh_store):
    nanoseconds = incident(1, "cut", detected_at=1_767_225_600_000_000_000)
    milliseconds = incident(2, "cut", detected_at=1_767_225_600_000)
    root = folder(spark, f"{scratch_dir}/t", [body(1, incident(0, "cut"), nanoseconds, milliseconds, incident(3, "cut", estimated_repair_days=1e300))])
    assert [r.incident_id for r in feeds.incident_feed_ingest(spark, root).collect()] == [IDS[0]]
    assert stored.read_quarantine(spark).count() == 3


def test_quarantine_survives_append_purge_and_rerun(spark, scratch_dir, fresh_store):
    root = folder(spark, f"{scratch_dir}/q", [body(1, incident(0, "cut"), {"bad": 1}), (2, 2, "incidents", "primary", "[] and more", 200, B.T0)])
    rows = feeds.quarantine_feed_rejects(spark, root).collect()
    assert sorted((r.response_id, r.item_pos, r.feed, r.payload) for r in rows) == [(1, 2, "incidents", '{"bad":1}'), (2, 0, "incidents", "[] and more")]
    assert all(r.reason and r.quarantined_at == DEFAULT_AS_OF.replace(tzinfo=None) for r in rows)
    feeds.quarantine_feed_rejects(spark, root)
    assert stored.read_quarantine(spark).count() == 2
    assert maintenance.purge_stored_quarantine(spark, DEFAULT_AS_OF) == 2
    later = DEFAULT_AS_OF + timedelta(days=1)
    feeds.quarantine_feed_rejects(spark, root, as_of=later)
    assert {r.quarantined_at for r in stored.read_quarantine(spark).collect()} == {later.replace(tzinfo=None)}


def test_weather_ingest(spark, scratch_dir, fresh_store):
    air = {"latitude": 56.0, "longitude": 18.0, "current": {"wind_speed_10m": 30, "wind_gusts_10m": 80, "precipitation": 0}}
    rows = [(1, 1, "forecast", "baltic_sea", json.dumps(air)), (2, 1, "marine", "baltic_sea", '{"current": {"wave_height": 4}}'),
            (3, 1, "forecast", "other", json.dumps(air) + " trailing words"), (4, 1, "marine", "other", "{}")]
    root = folder(spark, f"{scratch_dir}/w", rows)
    got = feeds.weather_feed_ingest(spark, root, stored=True).collect()
    assert [(r.zone, r.weather_fault_probability, r.repair_vessel_delayed) for r in got] == [("baltic_sea", 0.7, True)]
    assert feeds.weather_feed_ingest(spark, root, stored=True).count() == 0  # already stored by the first run
    assert feeds.weather_feed_ingest(spark, root).count() == 1


def test_news_ingest(spark, scratch_dir, fresh_store):
    item = lambda n, title: f"<item><title>{title}</title><link>https://t/{n}</link></item>"
    rss = lambda *items: f"<?xml version='1.0'?><rss><channel>{''.join(items)}</channel></rss>"
    rows = [(1, 1, "rss", "baltic seabed line damage", rss(item(1, "Cable cut"), item(2, "Quiet week"))),
            (2, 1, "rss", "luzon strait undersea fault", rss(item(2, "Quiet week"), item(3, "Ship seen"))),
            (3, 1, "rss", "luzon strait undersea fault", rss(item(4, "Lost")) + " Hope this helps!")]
    known = B.news(spark, [("old", "other", "low", "Ship seen", "https://t/3")])
    root = folder(spark, f"{scratch_dir}/n", rows, news_signals=known)
    got = feeds.news_feed_ingest(spark, root).collect()
    assert sorted((r.link, r.zone, r.title, r.source) for r in got) == [
        ("https://t/1", "baltic_sea", "Cable cut", None), ("https://t/2", "baltic_sea", "Quiet week", None)]


def test_replies_that_share_a_brief_id_leave_one_brief(spark, monkeypatch, fresh_store):
    from tidewatch.operators import briefs as rules

    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    columns = rules.BRIEF_COLUMNS
    row = lambda request, hour: (request, "same", at + timedelta(hours=hour), ["x"], f"at {hour}", "s", "low", [], [], 1.0, 0.5, [], "m", "{}")
    schema = "request_id string, " + SCHEMAS["risk_briefs"] if isinstance(SCHEMAS["risk_briefs"], str) else None
    stored_briefs = spark.createDataFrame([], SCHEMAS["risk_briefs"])
    accepted = spark.createDataFrame([row("a", 1), row("b", 3), row("c", 2)], schema).select("request_id", *columns)
    monkeypatch.setattr(rules, "accepted_briefs", lambda decoded: accepted)
    replies = spark.createDataFrame([], "request_id string, model string, received_at timestamp, response_text string")
    _, written = briefs.ingest_replies(spark, replies, stored_briefs)
    assert [(r.brief_id, r.headline) for r in written.collect()] == [("same", "at 3")]
