"""JSON text helpers: quoting, a Python-style list rendering, and setting one key of an object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions import variant as V


def inner_text(text: Column) -> Column:
    """``text`` without its first and last character."""
    return F.substring(text, F.lit(2), F.length(text) - 2)


def json_string(text: Column) -> Column:
    """``text`` as a quoted, escaped JSON string; ``null`` for null."""
    return F.when(text.isNull(), F.lit("null")).otherwise(inner_text(F.to_json(F.array(text))))


def json_number(x: Column) -> Column:
    """A number in the shortest form that reads back as the same double: 0.0005, 12000000.0, 1e-05, 1e+16."""
    d = x.cast("double")
    text = d.cast("string")  # shortest digits, but with an exponent from 1e7 on and below 0.001
    plain = F.regexp_replace(text.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0+$", "$1")
    short = F.regexp_replace(text, r"\.0E", "E")
    power = F.regexp_extract(short, r"E-?(\d+)$", 1)
    sign = F.when(short.contains("E-"), F.lit("-")).otherwise(F.lit("+"))
    scientific = F.concat(F.substring_index(short, "E", 1), F.lit("e"), sign, F.when(F.length(power) < 2, F.lit("0")).otherwise(F.lit("")), power)
    size = F.abs(d)
    return (
        F.when(x.isNull() | F.isnan(d) | (size == float("inf")), F.lit("null"))
        .when(~text.contains("E"), text).when((size >= 1e-4) & (size < 1e16), plain).otherwise(scientific)
    )


def json_bool(b: Column) -> Column:
    return F.when(b.isNull(), F.lit("null")).when(b, F.lit("true")).otherwise(F.lit("false"))


def vessel_list_json(vessels: Column) -> Column:
    """Vessel records as a JSON list with ``", "`` and ``": "`` separators and keys in
    record order (mmsi, vessel_name, flag_state, distance_to_fault_km,
    is_flagged_shadow_fleet); an empty list is ``[]``."""

    def one(v: Column) -> Column:
        return F.concat(
            F.lit('{"mmsi": '), json_string(v["mmsi"]),
            F.lit(', "vessel_name": '), json_string(v["vessel_name"]),
            F.lit(', "flag_state": '), json_string(v["flag_state"]),
            F.lit(', "distance_to_fault_km": '), json_number(v["distance_to_fault_km"]),
            F.lit(', "is_flagged_shadow_fleet": '), json_bool(v["is_flagged_shadow_fleet"]),
            F.lit("}"),
        )

    rendered = F.array_join(F.transform(F.coalesce(vessels, F.array()), one), ", ")
    return F.concat(F.lit("["), rendered, F.lit("]"))


def set_json_key(text: Column, key: str, value: Column) -> Column:
    """Set ``key`` to the string ``value`` in a JSON object text, keeping every other key.

    Text that is not a JSON object is returned unchanged.
    """
    obj = V.as_object(V.parse_document(text))
    rest = F.map_filter(obj, lambda k, _: k != F.lit(key))
    body = inner_text(F.to_json(rest))
    field = F.concat(json_string(F.lit(key)), F.lit(":"), json_string(value))
    stamped = F.concat(F.lit("{"), F.when(F.length(body) > 0, F.concat(body, F.lit(","))).otherwise(F.lit("")),
                       field, F.lit("}"))
    return F.when(obj.isNotNull(), stamped).otherwise(text)
