import json
from datetime import datetime, timedelta, timezone

from tests import builders as B
from tidewatch.catalog import SCHEMAS
from tidewatch.operators import briefs, context
from tidewatch.plans import briefs as plans

REPLY_DDL = "request_id string, model string, received_at timestamp, response_text string"

# Model replies below are made up for the tests.
GOOD = {
    "headline": "Amber Ring cut leaves northern links thin",
    "executive_summary": "One cut and heavy seas put two regions on a single path.",
    "risk_level": "critical",
    "confidence_score": 0.6,
    "estimated_impacted_traffic_pct": 12.5,
    "affected_zones": ["baltic_sea", "other"],
    "affected_cloud_providers": ["gcp", "azure"],
    "related_incident_ids": ["0F1E2D3C-4B5A-6978-8796-A5B4C3D2E1F0"],
    "recommended_actions": [
        {"action": "Shift replication south", "priority": "medium", "rationale": "The southern path has room"},
        {"action": "Book a repair ship", "priority": "high", "rationale": "The nearest one is idle"},
    ],
}


def reply(**over):
    d = dict(GOOD)
    d.update(over)
    return json.dumps({k: v for k, v in d.items() if v is not ...})


def test_reply_validation_and_stamp(spark):
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [
        ("r1", "model-a", t, reply(extra="ignored", model_version="claimed")),
        ("r2", "model-a", t, reply(headline="x" * 141)),
        ("r3", "model-a", t, reply(recommended_actions=[])),
        ("r4", "model-a", t, "Sure! Here is the brief."),
        ("r5", "model-a", t, "```json\n" + reply() + "\n```"),
        ("r6", "model-a", t, ""),
        ("r7", "model-a", t, reply(confidence_score=1.5)),
        ("r8", "model-a", t, reply(affected_zones=["atlantis"])),
        ("r9", "model-a", t, reply(related_incident_ids=["not-a-uuid"])),
        ("r1", "model-b", t + timedelta(minutes=5), reply(headline="retry")),
        ("r10", "model-a", t, reply(recommended_actions=[{"action": "a", "priority": "urgent", "rationale": "r"}])),
        ("r11", "model-a", t, reply(recommended_actions=[{"action": "a", "priority": "low", "rationale": "r"}] * 7)),
    ]
    decoded = briefs.decode_replies(spark.createDataFrame(rows, REPLY_DDL))
    ok = {(r["request_id"], r["model"]): r["valid"] for r in decoded.collect()}
    assert ok[("r1", "model-a")] and ok[("r1", "model-b")]
    assert not any(ok[(k, "model-a")] for k in ["r2", "r3", "r4", "r5", "r6", "r7", "r8", "r9", "r10", "r11"])
    accepted = briefs.accepted_briefs(decoded).collect()
    assert len(accepted) == 1
    a = accepted[0]
    assert a["headline"] == "retry" and a["model_version"] == "model-b"
    assert a["related_incident_ids"] == ["0f1e2d3c-4b5a-6978-8796-a5b4c3d2e1f0"]
    assert json.loads(a["raw_llm_response"])["model_version"] == "model-b"
    assert a["generated_at"] == datetime(2026, 1, 1, 0, 5)
    first = [r for r in decoded.collect() if r["request_id"] == "r1" and r["model"] == "model-a"][0]
    raw = json.loads(first["raw_llm_response"])
    assert raw["model_version"] == "model-a" and raw["extra"] == "ignored"


def test_actions_and_audit(spark):
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    row = ("b1", t, [], "h", "s", "high", [], [], 1.0, 0.5,
           [("Reroute", "high", "why"), (None, None, None)], "m1", '{"headline": "x", "model_version": "old"}')
    row2 = ("b0", t - timedelta(days=1), [], "h", "s", "high", [], [], 1.0, 0.5, [], "m0", "not json")
    df = spark.createDataFrame([row, row2], SCHEMAS["risk_briefs"])
    acts = briefs.brief_actions(df).collect()
    assert [(a["position"], a["action"], a["priority"], a["rationale"]) for a in acts] == [
        (1, "Reroute", "high", "why"), (2, "N/A", "medium", "")]
    assert briefs.brief_actions(df, "b0").count() == 0
    audit = briefs.latest_brief_audit(df).collect()
    assert len(audit) == 1 and audit[0]["brief_id"] == "b1"
    assert json.loads(audit[0]["audited_response"]) == {"headline": "x", "model_version": "m1"}
    assert briefs.latest_brief_audit(df.where("brief_id = 'b0'")).first()["audited_response"] == "not json"


def test_context_lines(spark):
    vessels = [("412345678", "SHIP", "XX", 2.3, True)]
    inc = B.incidents(spark, [
        dict(incident_id="i1", cable_id="coral-arc", status="cut", zone="red_sea_bab_el_mandeb", lat=12.605, lon=43.5,
             detected_at=datetime(2026, 1, 2, 3, 4, 5, 600, tzinfo=timezone.utc), estimated_repair_days=21,
             vessel_correlations=vessels),
        dict(incident_id="i2", cable_id="eq", status="degraded", zone="west_africa_coast", lat=-0.001, lon=3.4,
             detected_at=datetime(2026, 1, 1, tzinfo=timezone.utc)),
        dict(incident_id="i3", cable_id="ok", status="active"),
    ])
    lines = [r["line"] for r in context.incident_context(spark, inc).orderBy("rank").collect()]
    assert lines[0] == ("- [red_sea_bab_el_mandeb] coral-arc | type=anchor_drag | status=cut | location=(12.61, 43.50) | "
                        "detected=2026-01-02 03:04:05.000600+00:00 | repair_eta=21d | vessels=[{\"mmsi\": \"412345678\", "
                        "\"vessel_name\": \"SHIP\", \"flag_state\": \"XX\", \"distance_to_fault_km\": 2.3, "
                        "\"is_flagged_shadow_fleet\": true}]")
    assert lines[1].endswith("location=(0.00, 3.40) | detected=2026-01-01 00:00:00+00:00 | repair_eta=unknown | vessels=[]")
    none = context.incident_context(spark, inc.where("status = 'active'")).collect()
    assert [(r["rank"], r["line"]) for r in none] == [(1, "No active cable incidents currently in the system.")]

    w = B.weather(spark, [("s1", "baltic_sea", 0.5, True, B.T0, 25.0, 55.4, 2.85, 1.0),
                          ("s2", "red_sea_bab_el_mandeb", 0.652, False, B.T0, 0.0, 72.5, 3.45, 0.0)])
    n = B.news(spark, [("n1", "baltic_sea", "high", "Anchor drag", "https://t/1", B.T0, "Wire")])
    sc = context.signal_context(spark, inc, w, n).collect()
    by = {(r["section"], r["rank"]): r["line"] for r in sc}
    assert by[("weather", 1)] == "- WEATHER [red_sea_bab_el_mandeb] wave=3.5m gust=73km/h fault_prob=0.65 repair_delayed=False"
    assert by[("weather", 2)] == "- WEATHER [baltic_sea] wave=2.9m gust=55km/h fault_prob=0.50 repair_delayed=True"
    assert by[("news", 1)] == "- NEWS [baltic_sea/high] Anchor drag (Wire)"
    empty = context.signal_context(spark, inc, w.limit(0), n.limit(0)).collect()
    by = {(r["section"], r["rank"]): r["line"] for r in empty}
    assert by[("weather", 1)] == "- WEATHER: no marine samples available"
    assert by[("news", 1)] == "- NEWS: no matching headlines"

    req = context.brief_request(spark, inc, w, n).collect()
    assert len(req) == 1
    assert req[0]["related_incident_ids"] == ["i1", "i2"]
    assert len(req[0]["context_lines"]) == 5
    pos = [req[0]["prompt"].index(line) for line in req[0]["context_lines"]]
    assert pos == sorted(pos)
    assert context.brief_request(spark, inc.where("status = 'active'"), w, n).count() == 0


def test_generate_briefs_calls_client_per_prompt(spark):
    from tidewatch.plans.briefs import generate_briefs

    prompts = spark.createDataFrame([("q1", "alpha"), ("q2", "boom"), ("q3", "gamma")], "request_id string, prompt string")

    def make_client():
        # A stand-in for a hosted model, made up for the test: echoes the prompt, fails on "boom".
        def call(prompt):
            if prompt == "boom":
                raise RuntimeError("endpoint down")
            return json.dumps({"headline": prompt})
        return call

    rows = {r["request_id"]: r for r in generate_briefs(prompts.repartition(2), make_client, "stub-model").collect()}
    assert set(rows) == {"q1", "q2", "q3"}
    assert json.loads(rows["q1"]["response_text"]) == {"headline": "alpha"}
    assert rows["q2"]["response_text"] == ""
    assert all(r["model"] == "stub-model" and r["received_at"] is not None for r in rows.values())


def test_prompts_are_asked_again_until_a_usable_answer(spark, tmp_path, scratch_dir):
    spark.conf.set("spark.tidewatch.store.dir", scratch_dir)
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    prompts = spark.createDataFrame([(r, t, "text") for r in ("good", "later", "never", "silent")], "request_id string, created_at timestamp, prompt string")
    answers = [("good", 1, 200, reply(headline="first")), ("good", 2, 200, reply(headline="not asked for")),
               ("later", 1, 503, reply(headline="failed call")), ("later", 2, 200, "Sure!"), ("later", 3, 200, reply(headline="third")),
               ("never", 1, 200, "no"), ("never", 2, 500, None)]
    rows = [(n, r, k, "model-a", t + timedelta(minutes=k), status, text) for n, (r, k, status, text) in enumerate(answers)]
    prompts.write.parquet(f"{tmp_path}/brief_prompts.parquet")
    spark.createDataFrame(rows, "exchange_id bigint, request_id string, attempt int, model string, answered_at timestamp, http_status int, response_text string"
                          ).write.parquet(f"{tmp_path}/model_exchanges.parquet")
    got = {r.request_id: r for r in plans.brief_generation(spark, str(tmp_path)).collect()}
    assert {k: r.usable for k, r in got.items()} == {"good": True, "later": True, "never": False, "silent": False}
    assert json.loads(got["good"].response_text)["headline"] == "first" and got["good"].attempts == 1
    assert json.loads(got["later"].response_text)["headline"] == "third" and got["later"].attempts == 3
    assert got["never"].errors == ["not_json_object"] and got["silent"].errors == ["no_answer"]


def test_a_live_client_is_called_again_after_an_unusable_answer(spark, scratch_dir):
    spark.conf.set("spark.tidewatch.store.dir", scratch_dir)
    good = reply()

    def make_client():  # answers prompts that start with "good" only
        return lambda prompt: good if prompt.startswith("good") else "no"

    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    prompts = spark.createDataFrame([("a", t, "good one"), ("b", t, "bad one")], "request_id string, created_at timestamp, prompt string")
    got = {r.request_id: (r.usable, r.attempts) for r in plans.answered_prompts(prompts, plans.model_calls(make_client, "m"), attempts=2).collect()}
    assert got == {"a": (True, 1), "b": (False, 2)}
