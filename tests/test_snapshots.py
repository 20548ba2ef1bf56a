"""Published score and cell tables after several batches of incidents made up for the test."""

from datetime import datetime, timezone

from tests import builders as B
from tests.test_stored import IDS, body, folder, fresh_store, incident
from tidewatch import stored
from tidewatch.operators import cells, scoring
from tidewatch.plans import feeds, scores

CABLES = [("amber-ring", "baltic_sea"), ("jade-arc", "other"), ("old-line", "other")]


def rows(df):
    return sorted(map(str, df.collect()))


def test_changed_parts_equal_a_full_rebuild_and_later_runs_read_them(spark, scratch_dir, fresh_store):
    at = lambda cable, lat: {"cable_id": cable, "fault_location": {"lat": lat, "lon": 18.0}}
    batches = [
        [incident(0, "cut"), incident(1, "degraded", **at("jade-arc", 10.0))],
        [incident(1, "degraded", **at("amber-ring", 40.0)), incident(2, "cut", **at("unlisted", 10.0))],  # one report moves to another cable and cell
        [incident(0, "active"), incident(3, "under_repair", **at("new-line", -20.0))],
    ]
    for n, items in enumerate(batches, 1):
        listed = CABLES if n < 3 else [("amber-ring", "other"), CABLES[1], ("new-line", "baltic_sea")]  # a new zone, a new cable, one gone
        root = folder(spark, f"{scratch_dir}/{n}", [body(n, *items)], cable_systems=B.cables(spark, listed),
                      weather_samples=B.weather(spark, [("w", "other", 0.5, True)]), news_signals=B.news(spark, [("n", "baltic_sea", "high")]))
        as_of = datetime(2027, 1, n, tzinfo=timezone.utc)
        state = feeds.incident_feed_ingest(spark, root, as_of=as_of, stored=True)
        t = stored.JobTables(spark, root, stored=True)
        assert rows(t.risk_cells) == rows(cells.risk_cells(state, as_of=as_of))
        assert rows(t.cable_risk_scores) == rows(scoring.cable_risk_scores(t.cable_systems, state, t.weather_samples, t.news_signals, as_of))
    assert rows(t.cable_risk_scores) == rows(scores.cable_risk_refresh(spark, root, as_of=as_of, stored=True))


def test_folding_the_log_in_changes_no_row(spark, scratch_dir, fresh_store):
    root = folder(spark, f"{scratch_dir}/t", [body(1, incident(0, "cut"), incident(1, "cut"))], cable_incidents=B.incidents(spark, [{"incident_id": IDS[1], "cable_id": "x"}]))
    feeds.incident_feed_ingest(spark, root, stored=True)
    t = stored.JobTables(spark, root, stored=True)
    before = rows(t.cable_incidents)
    t.compact("cable_incidents")
    base, version = t._base("cable_incidents")
    assert rows(base) == rows(t.cable_incidents) == before and len(before) == 2
    assert t._log("cable_incidents", version).updates() is None
