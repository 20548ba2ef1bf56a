"""Prompt context for risk briefs: incident, weather and news lines, and the prompt row.

Lines are built with native string functions.  Numbers are rounded with
floor(x * 10^d + 0.5) / 10^d before being printed with d decimals, and a
missing value prints as ``None``.
"""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.catalog import DEFAULT_AS_OF
from tidewatch.functions.payloads import vessel_list_json
from tidewatch.functions.scoring import round_half_up
from tidewatch.functions.variant import derived_uuid
from tidewatch.operators.latest import latest_news, latest_weather, top_active_incidents

NO_ACTIVE_INCIDENTS = "No active cable incidents currently in the system."
NO_WEATHER = "- WEATHER: no marine samples available"
NO_NEWS = "- NEWS: no matching headlines"
SECTIONS = ("incidents", "weather", "news")

# Instruction text wrapped around the context lines of a brief prompt.
DEFAULT_TEMPLATE = (
    "You are a network risk analyst. Using only the signals below, write a JSON risk brief on how "
    "the listed undersea cable faults, marine weather and news put cloud regions at risk.\n"
    "=== SIGNALS ===\n{context}\n=== END OF SIGNALS ===\n"
    "Return one JSON object with related_incident_ids, headline (at most 140 characters), "
    "executive_summary (at most 1200 characters), risk_level (low, medium, high or critical), "
    "affected_zones, affected_cloud_providers, estimated_impacted_traffic_pct (0-100), "
    "confidence_score (0-1) and 1 to 6 recommended_actions, each with action, priority and rationale."
)


def text_or_none(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def fixed(x: Column, digits: int) -> Column:
    """Round half up to ``digits`` and print exactly that many decimals (``None`` when null)."""
    return text_or_none(F.format_string(f"%.{digits}f", round_half_up(x.cast("double"), digits)))


def bool_text(b: Column) -> Column:
    return F.when(b.isNull(), F.lit("None")).when(b, F.lit("True")).otherwise(F.lit("False"))


def utc_time_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00`` in UTC whatever the session time zone."""
    wall = F.to_utc_timestamp(ts, F.current_timezone())
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNull(), F.lit("None")).otherwise(
        F.concat(F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), frac, F.lit("+00:00"))
    )


@functools.lru_cache(maxsize=1)
def incident_line() -> Column:
    """One prompt line for an incident row (see the module docstring for number rules).

    Built once per process: the expression depends only on column names.
    """
    c = F.col
    days = c("estimated_repair_days")
    eta = F.when(days.isNull(), F.lit("unknown")).otherwise(F.concat(days.cast("string"), F.lit("d")))
    return F.concat(
        F.lit("- ["), text_or_none(c("zone")), F.lit("] "), text_or_none(c("cable_id")),
        F.lit(" | type="), text_or_none(c("fault_type")), F.lit(" | status="), text_or_none(c("status")),
        F.lit(" | location=("), fixed(c("lat"), 2), F.lit(", "), fixed(c("lon"), 2), F.lit(")"),
        F.lit(" | detected="), utc_time_text(c("detected_at")),
        F.lit(" | repair_eta="), eta,
        F.lit(" | vessels="), vessel_list_json(c("vessel_correlations")),
    )


ENTRY = "array<struct<rank:int,line:string,incident_id:string>>"


def _section(entries: DataFrame, placeholder: str) -> DataFrame:
    """One row with the section's ``entries`` (rank, line, incident_id) in order, or a placeholder when there are none.

    A global aggregate gives a row for no input too, so the lines are computed once.
    Sections are bounded: newest-N lists, and one line per weather zone.
    """
    found = F.sort_array(F.collect_list(F.struct("rank", "line", "incident_id"))).cast(ENTRY)
    none = F.array(F.struct(F.lit(1).alias("rank"), F.lit(placeholder).alias("line"), F.lit(None).alias("incident_id"))).cast(ENTRY)
    return entries.agg(found.alias("entries")).select(F.when(F.size("entries") > 0, F.col("entries")).otherwise(none).alias("entries"))


def _incident_section(incidents: DataFrame, n: int) -> DataFrame:
    top = top_active_incidents(incidents, n)
    return _section(top.select("rank", incident_line().alias("line"), "incident_id"), NO_ACTIVE_INCIDENTS)


def incident_context(spark: SparkSession, incidents: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest active incidents as ranked text lines, or the no-incident sentence."""
    return _incident_section(incidents, n).select(F.inline("entries")).select("rank", "line")


@functools.lru_cache(maxsize=1)
def _weather_line() -> Column:
    return F.concat(
        F.lit("- WEATHER ["), text_or_none(F.col("zone")), F.lit("] wave="), fixed(F.col("wave_height_m"), 1),
        F.lit("m gust="), fixed(F.col("wind_gust_kmh"), 0), F.lit("km/h fault_prob="),
        fixed(F.col("weather_fault_probability"), 2), F.lit(" repair_delayed="), bool_text(F.col("repair_vessel_delayed")),
    )


def _weather_section(weather: DataFrame) -> DataFrame:
    """The latest reading of each zone, most likely faults first."""
    order = F.struct(F.col("weather_fault_probability").isNull(), -F.col("weather_fault_probability"), F.col("zone"))
    lines = latest_weather(weather).select(order.alias("order"), _weather_line().alias("line"))
    sorted_lines = lines.agg(F.sort_array(F.collect_list(F.struct("order", "line"))).alias("l"))
    ranked = sorted_lines.select(F.posexplode("l").alias("pos", "l"))
    return _section(ranked.select((F.col("pos") + 1).alias("rank"), "l.line", F.lit(None).alias("incident_id")), NO_WEATHER)


def _news_section(news: DataFrame, n: int) -> DataFrame:
    line = F.concat(
        F.lit("- NEWS ["), text_or_none(F.col("zone")), F.lit("/"), text_or_none(F.col("severity")), F.lit("] "),
        text_or_none(F.col("title")), F.lit(" ("), text_or_none(F.col("source")), F.lit(")"),
    )
    return _section(latest_news(news, n).select("rank", line.alias("line"), F.lit(None).alias("incident_id")), NO_NEWS)


def _sections(incidents: DataFrame, weather: DataFrame, news: DataFrame, n_incidents: int, n_news: int) -> DataFrame:
    """(section, rank, line, incident_id), each table read once."""
    parts = (_incident_section(incidents, n_incidents), _weather_section(weather), _news_section(news, n_news))
    named = [p.select(F.lit(name).alias("section"), F.inline("entries")) for name, p in zip(SECTIONS, parts, strict=True)]
    return named[0].unionByName(named[1]).unionByName(named[2])


def signal_context(spark: SparkSession, incidents: DataFrame, weather: DataFrame, news: DataFrame,
                   n_incidents: int = 20, n_news: int = 12) -> DataFrame:
    """Incident, weather and news lines as (section, rank, line)."""
    return _sections(incidents, weather, news, n_incidents, n_news).select("section", "rank", "line")


def brief_request(spark: SparkSession, incidents: DataFrame, weather: DataFrame, news: DataFrame,
                  as_of: datetime = DEFAULT_AS_OF, template: str = DEFAULT_TEMPLATE, n: int = 20) -> DataFrame:
    """One prompt row when any incident is active, else no rows.

    The template's ``{context}`` is replaced by the context lines joined by
    newlines.  Ids and lines are gathered in a single aggregation over a
    bounded number of rows (at most ``n`` incidents, 12 headlines, one line
    per weather zone).
    """
    if "{context}" not in template:
        raise ValueError("template must contain {context}")
    prefix, suffix = template.split("{context}", 1)
    order = F.create_map(*[x for i, s in enumerate(SECTIONS) for x in (F.lit(s), F.lit(i))])
    lines = _sections(incidents, weather, news, n, 12)
    entry = F.struct(F.try_element_at(order, F.col("section")).alias("s"), "rank", "line", "incident_id")
    gathered = lines.agg(F.sort_array(F.collect_list(entry)).alias("_lines")).withColumn(
        "_ids", F.filter("_lines", lambda e: e["incident_id"].isNotNull())
    ).where(F.size("_ids") > 0)
    ids_col = F.transform(F.col("_ids"), lambda e: e["incident_id"])
    lines_col = F.transform(F.col("_lines"), lambda e: e["line"])
    return gathered.select(
        derived_uuid(F.lit("brief-request"), F.lit(as_of).cast("timestamp"), F.array_join(ids_col, ",")).alias("request_id"),
        ids_col.alias("related_incident_ids"),
        lines_col.alias("context_lines"),
        F.concat(F.lit(prefix), F.array_join(lines_col, "\n"), F.lit(suffix)).alias("prompt"),
    )
