"""Latency probe feed: validation with the provider filled from the request.

Rules per item (ranges inclusive): an object with no keys beyond the probe
fields; ``provider`` is exactly aws, azure, gcp or oci, taken from the
response's request key when the item has no ``provider`` key (a present
null fails); ``origin_region`` and ``destination_region`` are text;
``sampled_at`` is ISO text (naive means UTC) or epoch seconds;
``latency_ms`` and ``baseline_latency_ms`` >= 0, ``packet_loss_pct`` 0..100,
``anomaly_score`` 0..1 (numbers or numeric text).  Optional ``metric_id`` (a
UUID; derived deterministically when absent) and ``nearest_cable_id`` (text).
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.catalog import PROVIDERS
from tidewatch.functions import variant as V
from tidewatch.sources.responses import json_items, successful

LATENCY_KEYS = (
    "metric_id", "provider", "origin_region", "destination_region", "sampled_at", "latency_ms",
    "baseline_latency_ms", "packet_loss_pct", "anomaly_score", "nearest_cable_id",
)

PROJECTED_COLUMNS = [
    "metric_id", "provider", "origin_region", "destination_region", "sampled_at", "latency_ms",
    "baseline_latency_ms", "packet_loss_pct", "anomaly_score", "nearest_cable_id",
]


def _provider(m: Column) -> Column:
    return F.when(V.has_key(m, "provider"), V.string_value(m["provider"])).otherwise(F.col("request_key"))


def _checks(m: Column) -> list[tuple[str, Column]]:
    def num(k):
        return V.number_value(m[k])

    return [
        ("not_object", m.isNotNull()),
        ("unknown_key", F.size(V.unknown_keys(m, LATENCY_KEYS)) == 0),
        ("metric_id", V.optional_ok(m, "metric_id", V.uuid_text(V.string_value(m["metric_id"])).isNotNull())),
        ("provider", _provider(m).isin(*PROVIDERS)),
        ("origin_region", V.required_ok(m, "origin_region", V.is_string(m["origin_region"]))),
        ("destination_region", V.required_ok(m, "destination_region", V.is_string(m["destination_region"]))),
        ("sampled_at", V.required_ok(m, "sampled_at", V.instant_value(m["sampled_at"]).isNotNull())),
        ("latency_ms", V.required_ok(m, "latency_ms", num("latency_ms") >= 0)),
        ("baseline_latency_ms", V.required_ok(m, "baseline_latency_ms", num("baseline_latency_ms") >= 0)),
        ("packet_loss_pct", V.required_ok(m, "packet_loss_pct", num("packet_loss_pct").between(0.0, 100.0))),
        ("anomaly_score", V.required_ok(m, "anomaly_score", num("anomaly_score").between(0.0, 1.0))),
        ("nearest_cable_id", V.optional_ok(m, "nearest_cable_id",
                                           V.nullable(m["nearest_cable_id"], V.is_string(m["nearest_cable_id"])))),
    ]


@functools.lru_cache(maxsize=1)
def _decoded_columns() -> tuple[Column, tuple[Column, ...]]:
    """The ``errors`` expression and output columns, built once per process (see incidents)."""
    m = F.col("_m")
    errors = F.when(F.col("item_pos") == 0, F.array(F.lit("not_a_json_array"))).otherwise(
        F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(code)) for code, ok in _checks(m)]))
    )
    valid = F.size(F.col("errors")) == 0

    def ok(c: Column) -> Column:
        return F.when(valid, c)

    given_id = V.uuid_text(V.string_value(m["metric_id"]))
    outputs = (
        F.col("response_id"), F.col("cycle_id"), F.col("feed"), F.col("request_key"), F.col("fetched_at"),
        F.col("item_pos"), valid.alias("valid"), F.col("errors"),
        F.when(F.col("item_pos") == 0, F.col("body")).otherwise(F.to_json(F.col("item"))).alias("payload"),
        ok(F.coalesce(given_id, V.derived_uuid(F.col("response_id"), F.col("item_pos")))).alias("metric_id"),
        ok(_provider(m)).alias("provider"),
        ok(V.string_value(m["origin_region"])).alias("origin_region"),
        ok(V.string_value(m["destination_region"])).alias("destination_region"),
        ok(V.instant_value(m["sampled_at"])).alias("sampled_at"),
        *[ok(V.number_value(m[k])).alias(k) for k in
          ("latency_ms", "baseline_latency_ms", "packet_loss_pct", "anomaly_score")],
        ok(V.string_value(m["nearest_cable_id"])).alias("nearest_cable_id"),
    )
    return errors, outputs


def decode_latency_items(responses: DataFrame) -> DataFrame:
    """Every probe item of the successful latency responses, validated and typed."""
    errors, outputs = _decoded_columns()
    items = json_items(successful(responses, "latency")).withColumn("_m", V.as_object(F.col("item")))
    return items.withColumn("errors", errors).select(*outputs)


def scan_latency_feed(responses: DataFrame) -> DataFrame:
    """Probe items marked valid or rejected, with typed values for the valid ones."""
    return decode_latency_items(responses).select(
        "response_id", "item_pos", "valid", "metric_id", "provider", "origin_region", "destination_region",
        "sampled_at", "latency_ms", "baseline_latency_ms", "packet_loss_pct", "anomaly_score",
    )


def project_latency(decoded: DataFrame) -> DataFrame:
    """The valid probes as the ten stored latency columns, with response id and position."""
    return decoded.where(F.col("valid")).select("response_id", "item_pos", *PROJECTED_COLUMNS)
