"""Vessel-correlation records: validation shared by the vessel feed and incident items.

A vessel is an object with no keys beyond ``mmsi, vessel_name, flag_state,
distance_to_fault_km, is_flagged_shadow_fleet``; ``mmsi`` is text of exactly
9 characters (digits not required); ``distance_to_fault_km`` is a number (or
numeric text) >= 0; name and flag are text or null; the shadow-fleet flag is
a boolean and defaults to false when absent or null.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import variant as V
from tidewatch.sources.responses import json_items, successful

VESSEL_KEYS = ("mmsi", "vessel_name", "flag_state", "distance_to_fault_km", "is_flagged_shadow_fleet")


def _optional_text_ok(m: Column, key: str) -> Column:
    return V.optional_ok(m, key, V.nullable(m[key], V.is_string(m[key])))


def vessel_checks(v: Column) -> list[tuple[str, Column]]:
    m = V.as_object(v)
    flag = m["is_flagged_shadow_fleet"]
    return [
        ("not_object", m.isNotNull()),
        ("unknown_key", F.size(V.unknown_keys(m, VESSEL_KEYS)) == 0),
        ("mmsi", V.required_ok(m, "mmsi", F.length(V.string_value(m["mmsi"])) == 9)),
        ("vessel_name", _optional_text_ok(m, "vessel_name")),
        ("flag_state", _optional_text_ok(m, "flag_state")),
        ("distance_to_fault_km", V.required_ok(m, "distance_to_fault_km",
                                               V.number_value(m["distance_to_fault_km"]) >= 0)),
        ("is_flagged_shadow_fleet", V.optional_ok(m, "is_flagged_shadow_fleet",
                                                  V.nullable(flag, V.bool_value(flag).isNotNull()))),
    ]


def vessel_valid(v: Column) -> Column:
    ok = None
    for _, c in vessel_checks(v):
        c = F.coalesce(c, F.lit(False))
        ok = c if ok is None else (ok & c)
    return ok


def vessel_struct(v: Column) -> Column:
    """The typed vessel record (call only on valid vessels)."""
    m = V.as_object(v)
    return F.struct(
        V.string_value(m["mmsi"]).alias("mmsi"),
        V.string_value(m["vessel_name"]).alias("vessel_name"),
        V.string_value(m["flag_state"]).alias("flag_state"),
        V.number_value(m["distance_to_fault_km"]).alias("distance_to_fault_km"),
        F.coalesce(V.bool_value(m["is_flagged_shadow_fleet"]), F.lit(False)).alias("is_flagged_shadow_fleet"),
    )


@functools.lru_cache(maxsize=1)
def _decoded_columns() -> tuple[Column, tuple[Column, ...]]:
    """The ``errors`` expression and output columns, built once per process."""
    item = F.col("item")
    errors = F.when(F.col("item_pos") == 0, F.array(F.lit("not_a_json_array"))).otherwise(
        F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(code))
                                  for code, ok in vessel_checks(item)]))
    )
    rec = F.when(F.col("valid"), vessel_struct(item))
    outputs = (
        F.col("response_id"), F.col("cycle_id"), F.col("feed"), F.col("request_key"), F.col("fetched_at"),
        F.col("item_pos"), F.col("valid"), F.col("errors"),
        F.when(F.col("item_pos") == 0, F.col("body")).otherwise(F.to_json(item)).alias("payload"),
        rec["mmsi"].alias("mmsi"), rec["vessel_name"].alias("vessel_name"), rec["flag_state"].alias("flag_state"),
        rec["distance_to_fault_km"].alias("distance_to_fault_km"),
        rec["is_flagged_shadow_fleet"].alias("is_flagged_shadow_fleet"),
    )
    return errors, outputs


def decode_vessel_items(responses: DataFrame) -> DataFrame:
    """Every item of the successful vessel responses, validated, with payload and errors."""
    errors, outputs = _decoded_columns()
    items = json_items(successful(responses, "vessels"))
    with_errors = items.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    return with_errors.select(*outputs)


def scan_vessel_feed(responses: DataFrame) -> DataFrame:
    """Vessel records of the vessel responses, valid or not (values null when rejected)."""
    return decode_vessel_items(responses).select(
        "response_id", "item_pos", "valid", "mmsi", "vessel_name", "flag_state",
        "distance_to_fault_km", "is_flagged_shadow_fleet",
    )
