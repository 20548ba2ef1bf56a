"""Incident feed: strict item validation, flattening and quarantine rows.

Rules per item (ranges inclusive): the item is an object with no keys beyond
the incident fields; ``cable_id`` is text that is not blank after stripping;
``cable_name`` and ``reported_by`` are text; ``fault_type``, ``status`` and
``zone`` are exact enum values; ``fault_location`` is an object whose ``lat``
lies in -90..90 and ``lon`` in -180..180 (numbers or numeric text);
``detected_at`` is ISO text (naive means UTC) or epoch seconds.  Optional:
``incident_id`` (a UUID, stored lower-case; a deterministic id is derived
when absent), ``affected_segment_km`` >= 0, ``repair_vessel_assigned`` text,
``estimated_repair_days`` an integer in 0..365, ``vessel_correlations`` a
list of valid vessels (one bad vessel rejects the incident), and
``raw_source_payload`` an object.  Top-level text is stripped of outer
Unicode white space.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.catalog import FAULT_TYPES, STATUSES, VESSEL_DDL, ZONES
from tidewatch.functions import variant as V
from tidewatch.sources.responses import json_items, successful
from tidewatch.sources.vessels import vessel_struct, vessel_valid

INCIDENT_KEYS = (
    "incident_id", "cable_id", "cable_name", "fault_type", "status", "zone", "fault_location",
    "detected_at", "reported_by", "affected_segment_km", "repair_vessel_assigned",
    "estimated_repair_days", "vessel_correlations", "raw_source_payload",
)

FLAT_COLUMNS = [
    "incident_id", "cable_id", "fault_type", "status", "zone", "lat", "lon", "detected_at",
    "reported_by", "affected_segment_km", "repair_vessel_assigned", "estimated_repair_days",
]


def _enum_ok(m: Column, key: str, values) -> Column:
    return V.required_ok(m, key, V.string_value(m[key]).isin(*values))


def _checks(m: Column) -> list[tuple[str, Column]]:
    """(error code, passes) for every incident rule, given the item as a map."""
    loc = V.as_object(m["fault_location"])
    lat, lon = V.number_value(loc["lat"]), V.number_value(loc["lon"])
    vessels = V.as_array(m["vessel_correlations"])
    days = V.integer_value(m["estimated_repair_days"])
    seg = V.number_value(m["affected_segment_km"])
    return [
        ("unknown_key", F.size(V.unknown_keys(m, INCIDENT_KEYS)) == 0),
        ("incident_id", V.optional_ok(m, "incident_id", V.uuid_text(V.string_value(m["incident_id"])).isNotNull())),
        ("cable_id", V.required_ok(m, "cable_id", F.length(V.stripped_string(m["cable_id"])) > 0)),
        ("cable_name", V.required_ok(m, "cable_name", V.is_string(m["cable_name"]))),
        ("fault_type", _enum_ok(m, "fault_type", FAULT_TYPES)),
        ("status", _enum_ok(m, "status", STATUSES)),
        ("zone", _enum_ok(m, "zone", ZONES)),
        ("fault_location", V.required_ok(m, "fault_location", loc.isNotNull()
                                         & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))),
        ("detected_at", V.required_ok(m, "detected_at", V.instant_value(m["detected_at"]).isNotNull())),
        ("reported_by", V.required_ok(m, "reported_by", V.is_string(m["reported_by"]))),
        ("affected_segment_km", V.optional_ok(m, "affected_segment_km", V.nullable(m["affected_segment_km"], seg >= 0))),
        ("repair_vessel_assigned", V.optional_ok(m, "repair_vessel_assigned",
                                                 V.nullable(m["repair_vessel_assigned"], V.is_string(m["repair_vessel_assigned"])))),
        ("estimated_repair_days", V.optional_ok(m, "estimated_repair_days",
                                                V.nullable(m["estimated_repair_days"], days.between(0, 365)))),
        ("vessel_correlations", V.optional_ok(m, "vessel_correlations",
                                              vessels.isNotNull() & F.forall(vessels, vessel_valid))),
        ("raw_source_payload", V.optional_ok(m, "raw_source_payload", V.as_object(m["raw_source_payload"]).isNotNull())),
    ]


@functools.lru_cache(maxsize=1)
def _decoded_columns() -> tuple[Column, tuple[Column, ...]]:
    """The ``errors`` expression and the output columns of the decoder.

    They depend only on column names, so they are built once per process:
    building these trees costs thousands of calls into the JVM.
    """
    m = F.col("_m")
    errors = F.when(m.isNull(), F.array(F.lit("not_object"))).otherwise(
        F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(code)) for code, ok in _checks(m)]))
    )
    errors = F.when(F.col("item_pos") == 0, F.array(F.lit("not_a_json_array"))).otherwise(errors)
    loc = V.as_object(m["fault_location"])
    given_id = V.uuid_text(V.string_value(m["incident_id"]))
    vessels = V.as_array(m["vessel_correlations"])
    payload = V.as_object(m["raw_source_payload"])
    valid = F.size(F.col("errors")) == 0

    def ok(c: Column) -> Column:
        return F.when(valid, c)

    outputs = (
        F.col("response_id"), F.col("cycle_id"), F.col("feed"), F.col("request_key"), F.col("fetched_at"),
        F.col("http_status"), F.col("item_pos"), valid.alias("valid"), F.col("errors"),
        F.when(F.col("item_pos") == 0, F.col("body")).otherwise(F.to_json(F.col("item"))).alias("payload"),
        ok(F.coalesce(given_id, V.derived_uuid(F.col("response_id"), F.col("item_pos")))).alias("incident_id"),
        ok(V.stripped_string(m["cable_id"])).alias("cable_id"),
        ok(V.string_value(m["fault_type"])).alias("fault_type"),
        ok(V.string_value(m["status"])).alias("status"),
        ok(V.string_value(m["zone"])).alias("zone"),
        ok(V.number_value(loc["lat"])).alias("lat"),
        ok(V.number_value(loc["lon"])).alias("lon"),
        ok(V.instant_value(m["detected_at"])).alias("detected_at"),
        ok(V.stripped_string(m["reported_by"])).alias("reported_by"),
        ok(V.number_value(m["affected_segment_km"])).alias("affected_segment_km"),
        ok(V.stripped_string(m["repair_vessel_assigned"])).alias("repair_vessel_assigned"),
        ok(V.integer_value(m["estimated_repair_days"]).cast("int")).alias("estimated_repair_days"),
        ok(F.coalesce(F.transform(vessels, vessel_struct), F.array().cast(f"array<{VESSEL_DDL}>")))
        .alias("vessel_correlations"),
        ok(F.coalesce(F.to_json(payload), F.lit("{}"))).alias("raw_source_payload"),
    )
    return errors, outputs


def decode_incident_items(responses: DataFrame) -> DataFrame:
    """Every incident item of the successful incident responses, validated and typed.

    Columns: the response columns (without body), ``item_pos``, ``valid``,
    ``errors``, ``payload`` (the item as JSON text, or the body for position
    0) and the stored incident columns (null for invalid items).
    """
    errors, outputs = _decoded_columns()
    items = json_items(successful(responses, "incidents")).withColumn("_m", V.as_object(F.col("item")))
    return items.withColumn("errors", errors).select(*outputs)


def scan_incident_feed(responses: DataFrame) -> DataFrame:
    """Items of the incident responses marked valid or rejected, with their rule codes."""
    return decode_incident_items(responses).select(
        "response_id", "item_pos", "valid", "incident_id", "cable_id", "errors"
    )


def flatten_incidents(decoded: DataFrame) -> DataFrame:
    """The valid items as the twelve flat incident columns, with response id and position."""
    return decoded.where(F.col("valid")).select("response_id", "item_pos", *FLAT_COLUMNS)
