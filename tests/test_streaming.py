import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests import builders as B
from tidewatch.catalog import SCHEMAS
from tidewatch.plans import feeds
from tidewatch.streaming.cycles import IngestCycle, SignalCycle

T = datetime(2026, 1, 1, tzinfo=timezone.utc)


def item(iid, status, **over):
    # Incident feed items made up for the test.
    d = {"incident_id": iid, "cable_id": "c1", "cable_name": "C1", "fault_type": "unknown", "status": status,
         "zone": "other", "fault_location": {"lat": 1.0, "lon": 2.0}, "detected_at": "2026-01-01T00:00:00Z",
         "reported_by": "ops"}
    d.update(over)
    return d


ID_A = "00000000-0000-0000-0000-00000000000a"
ID_B = "00000000-0000-0000-0000-00000000000b"


def test_stream_equals_batch_across_restart(spark, scratch_dir):
    spark.conf.set("spark.tidewatch.store.dir", scratch_dir)
    waves = [
        [(1, 1, "incidents", "primary", json.dumps([item(ID_A, "degraded")]), 200, T + timedelta(hours=2)),
         (2, 1, "incidents", "primary", "boom", 503, T)],
        [(3, 2, "incidents", "primary", json.dumps([item(ID_A, "cut"), {"bad": 1}]), 200, T + timedelta(hours=1)),
         (4, 2, "incidents", "primary", json.dumps([item(ID_B, "under_repair")]), 200, T + timedelta(hours=3))],
        [(5, 3, "latency", "aws", json.dumps([{"origin_region": "o", "destination_region": "d",
                                               "sampled_at": "2026-01-01T00:00:00Z", "latency_ms": 1,
                                               "baseline_latency_ms": 1, "packet_loss_pct": 0,
                                               "anomaly_score": 0.1}]), 200, T)],
    ]
    state = B.incidents(spark, [dict(incident_id=ID_B, cable_id="c1", status="active"),
                                dict(incident_id="kept", cable_id="c2", status="planned")])
    latency = spark.createDataFrame([], "metric_id string, provider string, origin_region string, "
                                        "destination_region string, sampled_at timestamp, latency_ms double, "
                                        "baseline_latency_ms double, packet_loss_pct double, anomaly_score double, "
                                        "nearest_cable_id string")
    cab = B.cables(spark, [("c1", "other")])
    cycle = IngestCycle(spark, f"{scratch_dir}/out", state, latency, cab, B.weather(spark, []), B.news(spark, []))
    landing, ck = f"{scratch_dir}/landing", f"{scratch_dir}/ck"
    for wave in waves:
        B.responses(spark, wave).coalesce(1).write.mode("append").parquet(landing)
        cycle.run(landing, ck, max_files_per_trigger=1)
    cycle.run(landing, ck)
    streamed = cycle.incidents()
    all_responses = B.responses(spark, [r for w in waves for r in w])
    batch = feeds.apply_incident_batch(spark, all_responses, state)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    got = {r["incident_id"]: r["status"] for r in streamed.collect()}
    assert got == {ID_A: "degraded", ID_B: "under_repair", "kept": "planned"}
    assert cycle.latency().count() == 1
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 1


def test_keyed_log_merge_and_compaction(spark, scratch_dir):
    from tidewatch.streaming.keyed_log import KeyedLog

    base = spark.createDataFrame([("a", 1, 0), ("b", 2, 0), ("b", 2, 0)], "k string, v int, o int")
    log = KeyedLog(spark, f"{scratch_dir}/log", "k", ["o"])
    assert sorted(tuple(r) for r in log.merged(base).collect()) == [("a", 1, 0), ("b", 2, 0), ("b", 2, 0)]
    log.write_batch(0, spark.createDataFrame([("a", 10, 5), ("c", 3, 1)], "k string, v int, o int"))
    log.write_batch(1, spark.createDataFrame([("a", 11, 4)], "k string, v int, o int"))
    log.write_batch(1, spark.createDataFrame([("a", 12, 4)], "k string, v int, o int"))
    merged = sorted(tuple(r) for r in log.merged(base).collect())
    assert merged == [("a", 10, 5), ("b", 2, 0), ("b", 2, 0), ("c", 3, 1)]
    compacted = log.compact(base, f"{scratch_dir}/base-1")
    assert sorted(tuple(r) for r in compacted.collect()) == merged


def test_replayed_micro_batch_changes_nothing(spark, scratch_dir):
    spark.conf.set("spark.tidewatch.store.dir", scratch_dir)
    batch = B.responses(spark, [
        (1, 1, "incidents", "primary", json.dumps([item(ID_A, "cut"), {"bad": 1}]), 200, T),
        (2, 1, "incidents", "primary", "[{", 200, T),
    ])
    state = B.incidents(spark, [dict(incident_id="kept", cable_id="c2", status="planned")])
    latency = spark.createDataFrame([], "metric_id string, provider string, origin_region string, "
                                        "destination_region string, sampled_at timestamp, latency_ms double, "
                                        "baseline_latency_ms double, packet_loss_pct double, anomaly_score double, "
                                        "nearest_cable_id string")
    cycle = IngestCycle(spark, f"{scratch_dir}/out", state, latency, B.cables(spark, [("c1", "other")]),
                        B.weather(spark, []), B.news(spark, []))
    cycle.process(batch, 0)
    first = cycle.incidents().collect()
    cycle.process(batch, 0)
    assert sorted(map(tuple, cycle.incidents().collect())) == sorted(map(tuple, first))
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 2


def test_ingest_cycle_scores_follow_the_state(spark, scratch_dir):
    spark.conf.set("spark.tidewatch.store.dir", scratch_dir)
    batch = B.responses(spark, [(1, 1, "incidents", "primary", json.dumps([item(ID_A, "cut")]), 200, T)])
    state = B.incidents(spark, [dict(incident_id="kept", cable_id="c1", status="planned")])
    latency = spark.createDataFrame([], "metric_id string, provider string, origin_region string, "
                                        "destination_region string, sampled_at timestamp, latency_ms double, "
                                        "baseline_latency_ms double, packet_loss_pct double, anomaly_score double, "
                                        "nearest_cable_id string")
    cab = B.cables(spark, [("c1", "other")])
    cycle = IngestCycle(spark, f"{scratch_dir}/out", state, latency, cab, B.weather(spark, []), B.news(spark, []))
    assert cycle.scores().first()["incident_score"] == 0.0
    cycle.process(batch, 0)
    assert cycle.scores().first()["incident_score"] == 1.0
    written = spark.read.parquet(f"{scratch_dir}/out/cable_risk_scores/batch_id=0")
    assert written.first()["incident_score"] == 1.0 and cycle.cells().count() >= 1


def test_raw_weather_takes_one_folder_per_batch_however_many_cycles(spark, scratch_dir):
    spark.conf.set("spark.tidewatch.store.dir", scratch_dir)
    cycle = SignalCycle(spark, f"{scratch_dir}/out", B.cables(spark, [("c1", "other")]), B.incidents(spark, []), B.weather(spark, []), B.news(spark, []))
    cycle.process(B.responses(spark, [(i, i, "forecast", "other", "{}", 200, T) for i in range(20)]), 0)
    assert [p.name for p in Path(scratch_dir, "out/weather_responses").iterdir() if p.is_dir()] == ["batch_id=0"]
    assert len(list(Path(scratch_dir, "out/weather_responses").rglob("*.parquet"))) <= 4


def test_cells_and_scores_of_a_batch_share_one_merged_state(spark, scratch_dir):
    spark.conf.set("spark.tidewatch.store.dir", scratch_dir)
    state = B.incidents(spark, [dict(incident_id="kept", cable_id="c1", status="planned")])
    latency = spark.createDataFrame([], SCHEMAS["latency_samples"])
    cycle = IngestCycle(spark, f"{scratch_dir}/out", state, latency, B.cables(spark, [("c1", "other")]), B.weather(spark, []), B.news(spark, []))
    cycle.process(B.responses(spark, [(1, 1, "incidents", "primary", json.dumps([item(ID_A, "cut")]), 200, T)]), 0)
    assert {r.incident_id for r in spark.read.parquet(f"{scratch_dir}/out/incident_state/batch_id=0").collect()} == {"kept", ID_A}
