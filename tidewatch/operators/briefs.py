"""Model replies to brief prompts: validation, model stamping, actions and audit.

A reply is accepted when its text is a JSON object meeting the brief rules:
``related_incident_ids`` UUIDs; ``headline`` text of at most 140 characters
and ``executive_summary`` of at most 1,200; ``risk_level`` and every action
``priority`` one of low, medium, high, critical; ``affected_zones`` among the
seven zones and ``affected_cloud_providers`` among aws, azure, gcp, oci;
``estimated_impacted_traffic_pct`` 0..100 and ``confidence_score`` 0..1; and
1 to 6 ``recommended_actions`` each with text ``action`` and ``rationale``.
Unknown keys are ignored.  The stored ``model_version`` is always the model
that was actually called, whatever the reply claims.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.catalog import ACTION_DDL, PROVIDERS, RISK_LEVELS, ZONES
from tidewatch.functions import variant as V
from tidewatch.functions.payloads import set_json_key
from tidewatch.store import latest_per_key

HEADLINE_MAX = 140
SUMMARY_MAX = 1200
MAX_ACTIONS = 6


def _text_list_ok(arr: Column, allowed=None) -> Column:
    if allowed is None:
        return arr.isNotNull() & F.forall(arr, lambda x: V.is_string(x))
    return arr.isNotNull() & F.forall(arr, lambda x: F.coalesce(V.string_value(x).isin(*allowed), F.lit(False)))


def _action_ok(a: Column) -> Column:
    m = V.as_object(a)
    return (
        m.isNotNull()
        & V.required_ok(m, "action", V.is_string(m["action"]))
        & V.required_ok(m, "priority", V.string_value(m["priority"]).isin(*RISK_LEVELS))
        & V.required_ok(m, "rationale", V.is_string(m["rationale"]))
    )


def _checks(m: Column) -> list[tuple[str, Column]]:
    ids = V.as_array(m["related_incident_ids"])
    actions = V.as_array(m["recommended_actions"])
    return [
        ("not_json_object", m.isNotNull()),
        ("related_incident_ids", ids.isNotNull()
         & F.forall(ids, lambda x: V.uuid_text(V.string_value(x)).isNotNull())),
        ("headline", V.required_ok(m, "headline", F.length(V.string_value(m["headline"])) <= HEADLINE_MAX)),
        ("executive_summary", V.required_ok(m, "executive_summary",
                                            F.length(V.string_value(m["executive_summary"])) <= SUMMARY_MAX)),
        ("risk_level", V.required_ok(m, "risk_level", V.string_value(m["risk_level"]).isin(*RISK_LEVELS))),
        ("affected_zones", _text_list_ok(V.as_array(m["affected_zones"]), ZONES)),
        ("affected_cloud_providers", _text_list_ok(V.as_array(m["affected_cloud_providers"]), PROVIDERS)),
        ("estimated_impacted_traffic_pct", V.required_ok(
            m, "estimated_impacted_traffic_pct", V.number_value(m["estimated_impacted_traffic_pct"]).between(0.0, 100.0))),
        ("confidence_score", V.required_ok(m, "confidence_score",
                                           V.number_value(m["confidence_score"]).between(0.0, 1.0))),
        ("recommended_actions", actions.isNotNull() & F.size(actions).between(1, MAX_ACTIONS)
         & F.forall(actions, _action_ok)),
        ("brief_id", V.optional_ok(m, "brief_id", V.uuid_text(V.string_value(m["brief_id"])).isNotNull())),
    ]


@functools.lru_cache(maxsize=1)
def _decoded_columns() -> tuple[Column, tuple[Column, ...]]:
    """The ``errors`` expression and output columns, built once per process."""
    m = F.col("_m")
    errors = F.when(m.isNull(), F.array(F.lit("not_json_object"))).otherwise(
        F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(code)) for code, ok in _checks(m)]))
    )
    valid = F.size(F.col("errors")) == 0

    def ok(c: Column) -> Column:
        return F.when(valid, c)

    def strings(key: str) -> Column:
        return F.transform(V.as_array(m[key]), lambda x: V.string_value(x))

    action = F.transform(V.as_array(m["recommended_actions"]), lambda a: F.struct(
        V.string_value(V.as_object(a)["action"]).alias("action"),
        V.string_value(V.as_object(a)["priority"]).alias("priority"),
        V.string_value(V.as_object(a)["rationale"]).alias("rationale"),
    ))
    given_id = V.uuid_text(V.string_value(m["brief_id"]))
    outputs = (
        F.col("request_id"), F.col("model"), F.col("received_at"), F.col("response_text"), valid.alias("valid"),
        F.col("errors"),
        ok(F.coalesce(given_id, V.derived_uuid(F.lit("brief"), F.col("request_id"), F.col("received_at"),
                                               F.col("model")))).alias("brief_id"),
        ok(F.col("received_at")).alias("generated_at"),
        ok(F.transform(V.as_array(m["related_incident_ids"]), lambda x: V.uuid_text(V.string_value(x))))
        .alias("related_incident_ids"),
        ok(V.string_value(m["headline"])).alias("headline"),
        ok(V.string_value(m["executive_summary"])).alias("executive_summary"),
        ok(V.string_value(m["risk_level"])).alias("risk_level"),
        ok(strings("affected_zones")).alias("affected_zones"),
        ok(strings("affected_cloud_providers")).alias("affected_cloud_providers"),
        ok(V.number_value(m["estimated_impacted_traffic_pct"])).alias("estimated_impacted_traffic_pct"),
        ok(V.number_value(m["confidence_score"])).alias("confidence_score"),
        ok(action.cast(f"array<{ACTION_DDL}>")).alias("recommended_actions"),
        ok(F.col("model")).alias("model_version"),
        ok(set_json_key(F.col("response_text"), "model_version", F.col("model"))).alias("raw_llm_response"),
    )
    return errors, outputs


def decode_replies(replies: DataFrame) -> DataFrame:
    """Every model reply with ``valid``, ``errors`` and the typed brief fields (null when rejected)."""
    errors, outputs = _decoded_columns()
    parsed = replies.withColumn("_m", V.as_object(V.parse_document(F.col("response_text"))))
    return parsed.withColumn("errors", errors).select(*outputs)


BRIEF_COLUMNS = [
    "brief_id", "generated_at", "related_incident_ids", "headline", "executive_summary", "risk_level",
    "affected_zones", "affected_cloud_providers", "estimated_impacted_traffic_pct", "confidence_score",
    "recommended_actions", "model_version", "raw_llm_response",
]


def accepted_briefs(decoded: DataFrame) -> DataFrame:
    """One brief per request id among accepted replies; the latest reply wins."""
    valid = decoded.where(F.col("valid")).select("request_id", *BRIEF_COLUMNS)
    return latest_per_key(valid, "request_id", ["generated_at", "brief_id", "model_version", "raw_llm_response"])


def rejected_replies(decoded: DataFrame, quarantined_at: Column) -> DataFrame:
    """Quarantine rows for rejected replies: reason codes and the reply text."""
    return decoded.where(~F.col("valid")).select(
        quarantined_at.alias("quarantined_at"), F.lit("model_responses").alias("feed"),
        F.array_join("errors", ";").alias("reason"), F.col("response_text").alias("payload"),
    )


def brief_actions(briefs: DataFrame, brief_id: str | None = None) -> DataFrame:
    """Recommended actions of each brief in order, with defaults for missing fields."""
    src = briefs if brief_id is None else briefs.where(F.col("brief_id") == brief_id)
    return src.select("brief_id", F.posexplode("recommended_actions").alias("pos", "a")).select(
        "brief_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.coalesce(F.col("a.action"), F.lit("N/A")).alias("action"),
        F.coalesce(F.col("a.priority"), F.lit("medium")).alias("priority"),
        F.coalesce(F.col("a.rationale"), F.lit("")).alias("rationale"),
    )


def latest_brief_audit(briefs: DataFrame) -> DataFrame:
    """The newest brief's raw reply with ``model_version`` set from the stored column."""
    newest = briefs.orderBy(F.desc("generated_at"), F.asc("brief_id")).limit(1)
    return newest.select(
        "brief_id", "generated_at", "model_version",
        set_json_key(F.col("raw_llm_response"), "model_version", F.col("model_version")).alias("audited_response"),
    )
