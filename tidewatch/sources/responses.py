"""Landed HTTP responses: success filter, JSON item explosion and failure listing.

A response row carries ``response_id, cycle_id, feed, request_key,
fetched_at, http_status, body``.  Decoding is a narrow (shuffle-free) stage:
each body is parsed once, JSON arrays are exploded into items, and a body
that is not an array becomes a single item at position 0 so that it can be
quarantined whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.variant import as_array, as_object, parse_document

RESPONSE_COLUMNS = ["response_id", "cycle_id", "feed", "request_key", "fetched_at", "http_status", "body"]


def successful(responses: DataFrame, *feeds: str) -> DataFrame:
    """Responses of the given feeds with an HTTP status in 200..299."""
    ok = responses.where(F.col("http_status").between(200, 299))
    return ok.where(F.col("feed").isin(*feeds)) if feeds else ok


def json_items(responses: DataFrame) -> DataFrame:
    """One row per element of each JSON-array body (``item_pos`` from 1).

    A body that is not a JSON array (an object, truncated text, empty text)
    gives one row with ``item_pos`` 0 and a null ``item``; an empty array
    gives no rows.
    """
    parsed = responses.withColumn("_arr", as_array(parse_document(F.col("body"))))
    entries = F.when(
        F.col("_arr").isNotNull(),
        F.transform(F.col("_arr"), lambda x, i: F.struct((i + 1).alias("pos"), x.alias("item"))),
    ).otherwise(F.array(F.struct(F.lit(0).alias("pos"), F.lit(None).cast("variant").alias("item"))))
    return parsed.select(*[c for c in responses.columns], F.explode(entries).alias("_e")).select(
        *responses.columns, F.col("_e.pos").cast("int").alias("item_pos"), F.col("_e.item").alias("item")
    )


def is_well_formed_json(body: Column) -> Column:
    return parse_document(body).isNotNull()


# What may stand before the root element: a byte-order mark, a declaration, comments, and a document type with its own declarations.
_XML_COMMENT = r"<!--(?:[^-]|-[^-])*-->"
_XML_OPENING = rf"^\uFEFF?\s*(?:<\?xml[^>]*\?>)?(?:\s|{_XML_COMMENT})*(?:<!DOCTYPE[^>\[]*(?:\[[^\]]*\]\s*)?>)?\s*"


def parse_xml(body: Column, root: str, fields: str) -> Column:
    """Parse a text that is one XML document and nothing else.

    The parser stops after the first root element, so the document is read as a
    part of another one that closes with a mark. Gives a struct with ``well_formed``
    and ``root``, the typed root element (null when it has another name).
    """
    inner = F.regexp_replace(body, _XML_OPENING, "")
    whole = F.concat(F.lit("<document>"), inner, F.lit("<_end>1</_end></document>"))
    x = F.from_xml(whole, f"{root} array<struct<{fields}>>, _end string, _VALUE string, _corrupt_record string")
    parsed = F.coalesce(
        inner.startswith("<") & (x["_end"] == "1") & x["_VALUE"].isNull() & x["_corrupt_record"].isNull(), F.lit(False)
    )
    # With a single element of the expected name, the text is that element if it both starts and ends with it.
    alone = inner.rlike(rf"^<{root}[\s>/]") & inner.rlike(rf"(</{root}\s*>|^<{root}[^<>]*/>)(\s|{_XML_COMMENT})*$")
    # Other documents are rare. Read without a schema, they show all their elements.
    other = F.when(parsed & (F.coalesce(F.size(x[root]), F.lit(0)) != 1), F.concat(F.lit("<all>"), whole, F.lit("</all>")))
    elements = as_object(F.from_xml(other, "document variant, _corrupt_record string")["document"])
    single = (F.size(elements) == 2) & F.forall(F.map_values(elements), lambda e: as_array(e).isNull())
    well_formed = F.coalesce(parsed & F.when(F.size(x[root]) == 1, alone).otherwise(single), F.lit(False))
    return F.struct(well_formed.alias("well_formed"), F.when(well_formed, F.get(x[root], F.lit(0))).alias("root"))


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses that yield nothing: failed HTTP status, or a body malformed for its feed
    (XML for rss, JSON for the rest).  A well-formed object where an array is
    expected is not a failure here; item decoding rejects it."""
    ok_status = F.col("http_status").between(200, 299)
    well_formed = F.when(F.col("feed") == "rss", parse_xml(F.col("body"), "rss", "channel:string")["well_formed"]).otherwise(
        is_well_formed_json(F.col("body"))
    )
    reason = F.when(~ok_status, F.lit("http_status")).when(~F.coalesce(well_formed, F.lit(False)), F.lit("unparseable"))
    return responses.select("response_id", "cycle_id", "feed", "request_key", "http_status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
