"""Feed jobs: decode landed responses, quarantine rejects, gate, and update the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import store
from tidewatch.catalog import DEFAULT_AS_OF, Tables
from tidewatch.functions.dates import utc_month
from tidewatch.operators import quality, scoring
from tidewatch.plans.scores import refresh_cable_scores
from tidewatch.plans.snapshots import refresh_snapshots
from tidewatch.session import new_run_dir
from tidewatch.sources import incidents, latency, responses, rss, vessels, weather
from tidewatch.stored import FEED_ORDER, JobTables, append_quarantine

QUARANTINE_COLUMNS = ["response_id", "item_pos", "feed", "payload", "reason", "quarantined_at"]


def reject_rows(decoded: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Quarantine rows for the invalid items of a decoded feed (position 0 is a whole body)."""
    return decoded.where(~F.col("valid")).select(
        "response_id", "item_pos", "feed", "payload",
        F.array_join(F.col("errors"), ";").alias("reason"),
        F.lit(as_of).cast("timestamp").alias("quarantined_at"),
    )


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).feed_responses


# Scans ---------------------------------------------------------------------

def scan_incident_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident items of the landed responses, marked valid or rejected."""
    return incidents.scan_incident_feed(_responses(spark, tables_dir))


def scan_vessel_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessel records of the landed responses, valid or rejected."""
    return vessels.scan_vessel_feed(_responses(spark, tables_dir))


def scan_latency_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe samples of the landed responses, with the provider filled from the request."""
    return latency.scan_latency_feed(_responses(spark, tables_dir))


def scan_rss_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines of the landed RSS responses, tagged and scored."""
    return rss.scan_rss_feed(_responses(spark, tables_dir))


def failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that failed or cannot be parsed."""
    return responses.failed_responses(_responses(spark, tables_dir))


def incident_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid incident items as flat incident columns."""
    return incidents.flatten_incidents(incidents.decode_incident_items(_responses(spark, tables_dir)))


def latency_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid probe items as typed latency columns."""
    return latency.project_latency(latency.decode_latency_items(_responses(spark, tables_dir)))


def news_link_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One headline per link across all watch-list queries, the earliest found winning."""
    return rss.news_link_dedup(rss.scan_rss_feed(_responses(spark, tables_dir)))


def feed_rejects(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Quarantine rows for every rejected incident, vessel and probe item and undecodable body."""
    parts = [incidents.decode_incident_items(raw), vessels.decode_vessel_items(raw), latency.decode_latency_items(raw)]
    out = reject_rows(parts[0], as_of)
    for p in parts[1:]:
        out = out.unionByName(reject_rows(p, as_of))
    return out


def quarantine_feed_rejects(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build the quarantine rows of all item feeds, append them to the reject store, return them."""
    return append_quarantine(spark, feed_rejects(_responses(spark, tables_dir), as_of)).select(*QUARANTINE_COLUMNS)


# Ingest jobs ---------------------------------------------------------------

def incident_batch_winners(spark: SparkSession, raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Validate, quarantine and gate one batch of incident responses; one winning row per incident id.

    The decoded batch is persisted once because it feeds both the quarantine
    and the upsert.  The gate collects one row per rule.  Within the batch the
    latest (fetched_at, response_id, item position) wins per incident id;
    those three columns follow the stored incident columns.
    """
    decoded = store.write(incidents.decode_incident_items(raw), new_run_dir(spark, "incident_batches"))
    append_quarantine(spark, reject_rows(decoded, as_of))
    valid = decoded.where(F.col("valid"))
    quality.require_gate(quality.incident_gate(valid), "incident")
    return store.latest_per_key(valid, "incident_id", FEED_ORDER).select(
        *[F.col(c) for c in incidents.FLAT_COLUMNS], "vessel_correlations", "raw_source_payload",
        F.lit(as_of).cast("timestamp").alias("ingested_at"), *FEED_ORDER,
    )


def apply_incident_batch(spark: SparkSession, raw: DataFrame, state: DataFrame,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Validate, quarantine, gate and upsert one batch of incident responses; return the new state."""
    batch = incident_batch_winners(spark, raw, as_of).select(*state.columns)
    return store.replace_by_key(state, batch, "incident_id")


def incident_feed_ingest(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         layout: str = "log", stored: bool = False) -> DataFrame:
    """Apply all landed incident responses to the stored incidents, then rebuild cells and scores.

    ``layout="log"`` writes only the batch's winners, next to the incident table,
    and works from the merged state; ``layout="rewrite"`` writes the whole new state.
    With ``stored`` the run starts from what earlier such runs left.
    """
    t = JobTables(spark, tables_dir, stored)
    if layout not in ("log", "rewrite"):
        raise ValueError(f"unknown layout: {layout}")
    before = t.cable_incidents
    batch = store.write(incident_batch_winners(spark, t.feed_responses, as_of), new_run_dir(spark, "incident_winners"))
    if layout == "log":
        new_state = t.update("cable_incidents", batch)
    else:
        new_state = t.save("cable_incidents", store.replace_by_key(before, batch.select(*before.columns), "incident_id"))
    refresh_snapshots(t, before, batch, new_state, as_of)
    return new_state


def latency_batch_winners(spark: SparkSession, raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Validate, quarantine and gate one batch of probe responses; one winning row per metric id.

    The winner per id is the latest (fetched_at, response_id, item position);
    those three columns are kept after the stored latency columns so that a
    log of batches can be merged later in the same order.
    """
    decoded = store.write(latency.decode_latency_items(raw), new_run_dir(spark, "latency_batches"))
    append_quarantine(spark, reject_rows(decoded, as_of))
    valid = decoded.where(F.col("valid"))
    quality.require_gate(quality.latency_gate(valid), "latency")
    return store.latest_per_key(valid, "metric_id", FEED_ORDER).select(*latency.PROJECTED_COLUMNS, *FEED_ORDER)


def apply_latency_batch(spark: SparkSession, raw: DataFrame, state: DataFrame,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Validate, quarantine, gate and upsert one batch of probe responses; return the new state."""
    batch = latency_batch_winners(spark, raw, as_of).select(*latency.PROJECTED_COLUMNS)
    return store.replace_by_key(state, batch, "metric_id")


def latency_feed_ingest(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        layout: str = "log", stored: bool = False) -> DataFrame:
    """Apply all landed probe responses to the latency store and return its new state.

    ``layout="log"`` writes only the batch's winners, next to the latency table, and
    returns the merged state, so a run costs O(batch) in writes. ``layout="rewrite"``
    writes the whole new state, partitioned by the samples' UTC month (the layout
    retention pruning prunes on). With ``stored`` the run starts from what earlier
    such runs left.
    """
    t = JobTables(spark, tables_dir, stored)
    if layout == "log":
        return t.update("latency_samples", latency_batch_winners(spark, t.feed_responses, as_of), latency.PROJECTED_COLUMNS)
    if layout != "rewrite":
        raise ValueError(f"unknown layout: {layout}")
    new_state = apply_latency_batch(spark, t.feed_responses, t.latency_samples.select(*latency.PROJECTED_COLUMNS), as_of)
    written = t.save("latency_samples", new_state.withColumn("sample_month", utc_month(F.col("sampled_at"))),
                     partition_by=["sample_month"])
    return written.select(*latency.PROJECTED_COLUMNS)


def new_weather_samples(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Scored samples of the batch whose sample id is not stored yet, with their rule ``errors``."""
    samples = weather.weather_sample_errors(weather.weather_samples_from_responses(raw))
    return store.insert_new(stored, samples, ["sample_id"]).select(*samples.columns)


def rule_rejects(checked: DataFrame, feed: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Quarantine rows for weather samples or headlines that break their rules."""
    return checked.where(F.size("errors") > 0).select(
        F.lit(as_of).cast("timestamp").alias("quarantined_at"), F.lit(feed).alias("feed"),
        F.array_join("errors", ";").alias("reason"), F.col("raw_payload").alias("payload"),
    )


def weather_feed_ingest(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        stored: bool = False) -> DataFrame:
    """Append one scored sample per zone and cycle to the weather store, then rescore cables.

    The scored batch is written once before the stored ids are checked, so
    counting its keys does not re-run the pairing.
    """
    t = JobTables(spark, tables_dir, stored)
    scored = store.write(weather.weather_sample_errors(weather.weather_samples_from_responses(t.feed_responses)),
                         new_run_dir(spark, "weather_batches"))
    append_quarantine(spark, rule_rejects(scored, "weather", as_of))
    valid = scored.where(F.size("errors") == 0).drop("errors")
    before = t.weather_samples
    added = store.write(store.insert_new(before, valid, ["sample_id"]).select(*valid.columns), new_run_dir(spark, "new_weather"))
    all_weather = before.unionByName(t.save("weather_samples", weather.as_stored_weather(added), replaces=False))
    refresh_cable_scores(spark, scoring.cable_risk_scores(t.cable_systems, t.cable_incidents, all_weather,
                                                          t.news_signals, as_of), stored)
    return added


def new_headlines(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """First headline per link of the batch, minus links or ids already stored."""
    fresh = rss.as_stored_news(rss.first_per_link(rss.parse_rss_items(raw)))
    return store.insert_new(stored, fresh, ["link", "news_id"]).select(*fresh.columns)


def news_feed_ingest(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     stored: bool = False) -> DataFrame:
    """Insert new scored headlines into the news store, list failed responses, then rescore cables.

    The first headline per link is written once before the stored links and
    ids are checked, so the RSS bodies are parsed a single time.
    """
    t = JobTables(spark, tables_dir, stored)
    checked = store.write(rss.news_errors(rss.first_per_link(rss.parse_rss_items(t.feed_responses))),
                          new_run_dir(spark, "news_batches"))
    append_quarantine(spark, rule_rejects(checked, "rss", as_of))
    fresh = rss.as_stored_news(checked.where(F.size("errors") == 0))
    before = t.news_signals
    added = t.save("news_signals", store.insert_new(before, fresh, ["link", "news_id"]).select(*fresh.columns), replaces=False)
    store.write(responses.failed_responses(t.feed_responses.where(F.col("feed") == "rss")),
                new_run_dir(spark, "failed_responses"))
    all_news = before.unionByName(added.select(*before.columns))
    refresh_cable_scores(spark, scoring.cable_risk_scores(t.cable_systems, t.cable_incidents, t.weather_samples,
                                                          all_news, as_of), stored)
    return added
