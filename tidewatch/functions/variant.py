"""Strict, typed reads of parsed JSON (Spark VARIANT) values.

``from_json`` silently drops unknown keys, nulls a number given as text and
turns numbers into strings.  Feed validation needs to know the JSON type of
every field, so items are parsed once into VARIANT, objects become
``map<string, variant>`` (which also exposes their key set), and each field
is read through the helpers below, which look at the value's JSON type before
converting it.  An object that repeats a key keeps the last value.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import strip_text

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}([Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$"
_DATE_ONLY = r"^(\d{4}-\d{2}-\d{2})([Zz]|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r":[0-9.:]+([Zz]|[+-]\d{2}(:?\d{2})?)$"
# Instants outside the years 1 to 9999 are no times a feed can mean (such as epoch milliseconds read as seconds).
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799
_END_MARK = "end of document"
_UUID_HYPHENATED = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
_UUID_SIMPLE = r"^[0-9a-f]{32}$"
_TRUE_TEXT = ("true", "1", "yes", "on", "t", "y")
_FALSE_TEXT = ("false", "0", "no", "off", "f", "n")


def keep_last_of_repeated_keys() -> None:
    """Let the active session read objects that repeat a key; Spark looks this up once an expression joins a table."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """The value of a text that is one JSON document and nothing else; null otherwise.

    The parser stops after the first value, so the text is read as the first
    element of an array whose second one is a mark: text after the document
    keeps the mark from being found there.
    """
    keep_last_of_repeated_keys()
    parts = as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]'))))
    whole = (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, F.lit(1)), "$", "string") == _END_MARK)
    return F.when(whole, F.get(parts, F.lit(0)))


def as_object(v: Column) -> Column:
    """``map<string, variant>`` when ``v`` is a JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """``array<variant>`` when ``v`` is a JSON array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def has_key(obj: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(obj, F.lit(key)), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_bool(v: Column) -> Column:
    return F.coalesce(json_type(v) == "BOOLEAN", F.lit(False))


def string_value(v: Column) -> Column:
    """The text of a JSON string; null for any other type."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def number_value(v: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as double; else null."""
    text = F.try_variant_get(v, "$", "string")
    from_text = F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))
    return F.when(is_number(v), F.try_variant_get(v, "$", "double")).when(is_string(v), from_text)


def integer_value(v: Column) -> Column:
    """An integral JSON number (5 or 5.0) or integer text, as bigint; null otherwise (5.5 fails)."""
    d = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    from_number = F.when(F.rint(d) == d, d.try_cast("bigint"))
    return F.when(is_number(v), from_number).when(is_string(v) & text.rlike(_INTEGER_TEXT),
                                                  F.trim(text).try_cast("bigint"))


def bool_value(v: Column) -> Column:
    """JSON true/false, 0/1 or the usual boolean words; null otherwise."""
    text = F.lower(F.trim(F.try_variant_get(v, "$", "string")))
    d = F.try_variant_get(v, "$", "double")
    return (
        F.when(is_bool(v), F.try_variant_get(v, "$", "boolean"))
        .when(is_number(v) & (d == 1), F.lit(True)).when(is_number(v) & (d == 0), F.lit(False))
        .when(is_string(v) & text.isin(*_TRUE_TEXT), F.lit(True))
        .when(is_string(v) & text.isin(*_FALSE_TEXT), F.lit(False))
    )


def instant_text(text: Column) -> Column:
    """Parse ISO 8601 text; a naive time is UTC whatever the session time zone."""
    given = strip_text(text)
    t = F.regexp_replace(given, _DATE_ONLY, "$1T00:00$2")
    t = F.regexp_replace(t, r"^(\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2})(?!:)", "$1:00")
    zoned = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(given.rlike(_ISO_TIME), zoned.try_cast("timestamp"))


def epoch_instant(seconds: Column) -> Column:
    """The instant of an epoch time in seconds; null outside the years 1 to 9999."""
    micros = F.round(seconds * F.lit(1_000_000.0)).try_cast("bigint")
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_micros(micros))


def instant_value(v: Column) -> Column:
    """ISO text (naive means UTC) or epoch seconds, as a timestamp; null otherwise."""
    text = F.try_variant_get(v, "$", "string")
    secs = F.try_variant_get(v, "$", "double")
    return (
        F.when(is_number(v), epoch_instant(secs))
        .when(is_string(v) & text.rlike(_NUMBER_TEXT), epoch_instant(text.try_cast("double")))
        .when(is_string(v), instant_text(text))
    )


def uuid_text(text: Column) -> Column:
    """Canonical lower-case UUID for hyphenated or 32-digit text; null when not a UUID."""
    t = F.lower(text)
    simple = F.regexp_replace(t, "-", "")
    canonical = F.regexp_replace(simple, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.when(t.rlike(_UUID_HYPHENATED) | t.rlike(_UUID_SIMPLE), canonical)


def derived_uuid(*parts: Column) -> Column:
    """A deterministic UUID-shaped id from the md5 of the given values (replays give the same id)."""
    h = F.md5(F.concat_ws("\u001f", *[p.cast("string") for p in parts]))
    return F.regexp_replace(h, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def unknown_keys(obj: Column, allowed) -> Column:
    """Keys of ``obj`` outside ``allowed`` (empty array when none)."""
    return F.array_except(F.map_keys(obj), F.array(*[F.lit(k) for k in allowed]))


def optional_ok(obj: Column, key: str, check: Column) -> Column:
    """True when ``key`` is absent, or present and passes ``check`` (explicit null included in check)."""
    return ~has_key(obj, key) | F.coalesce(check, F.lit(False))


def required_ok(obj: Column, key: str, check: Column) -> Column:
    return has_key(obj, key) & F.coalesce(check, F.lit(False))


def stripped_string(v: Column) -> Column:
    return strip_text(string_value(v))


def nullable(v: Column, check: Column) -> Column:
    """``check`` or an explicit JSON null (for Optional fields)."""
    return is_json_null(v) | F.coalesce(check, F.lit(False))
