"""Catch up on a backlog of polling cycles, and account for every store after each of them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch import store
from tidewatch.catalog import DEFAULT_AS_OF
from tidewatch.operators import quality
from tidewatch.plans.feeds import reject_rows, rule_rejects
from tidewatch.session import new_run_dir
from tidewatch.sources import incidents, latency, rss, weather
from tidewatch.stored import FEED_ORDER, JobTables, append_quarantine


def run_counts(items: DataFrame, stored: DataFrame, key: str, replaces: bool) -> DataFrame:
    """What each run did to one store, as if the runs had followed each other.

    ``items`` has the ``cycle_id`` and key of every accepted item, repeats included. A key
    is new in the first run that brings it, unless the store had it before. With
    ``replaces``, the other runs replace its row; the first of them also drops the
    key's repeated rows. ``growth`` is the change in the number of stored rows.
    """
    per_run = items.groupBy("cycle_id", key).agg(F.count("*").alias("accepted"))
    first = per_run.groupBy(key).agg(F.min("cycle_id").alias("first"))
    held = stored.join(first, key, "left_semi").groupBy(key).agg(F.count("*").alias("held"))
    known = per_run.join(first.join(held, key, "left"), key)
    is_first, is_new = F.col("cycle_id") == F.col("first"), F.col("held").isNull()
    inserted = F.count_if(is_first & is_new)
    dropped = F.sum(F.when(is_first & ~is_new, F.col("held") - 1).otherwise(0)) if replaces else F.lit(0)
    return known.groupBy("cycle_id").agg(
        F.sum("accepted").alias("accepted"), inserted.alias("inserted"),
        (F.count_if(~is_first | ~is_new) if replaces else F.lit(0)).cast("bigint").alias("replaced"), (inserted - dropped).alias("growth"),
    )


def _update_by_key(t: JobTables, table: str, decoded: DataFrame, columns: list, gate: DataFrame, as_of: datetime) -> DataFrame:
    """Quarantine the rejects of all cycles, log each cycle's winners, and count what each did."""
    key = "incident_id" if table == "cable_incidents" else "metric_id"
    valid = decoded.where("valid")
    quality.require_gate(gate, table)
    append_quarantine(t.spark, reject_rows(decoded, as_of))
    counts = store.write(run_counts(valid.select("cycle_id", key), getattr(t, table), key, replaces=True), new_run_dir(t.spark, "run_counts"))
    t.update(table, store.latest_per_key(valid, ["cycle_id", key], FEED_ORDER).select(*columns, *FEED_ORDER, "cycle_id"))
    return counts


def store_run_ledger(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, stored: bool = False) -> DataFrame:
    """Ingest all landed responses in the order of their cycles, and return one row per cycle and store.

    Each cycle counts as one run that starts from the stores its predecessor left. All runs
    are worked out together: every response is decoded once, and whether a key was there
    before a run follows from the first run that brought it. So a long backlog costs
    no more passes than a short one. The stores' logs keep each run's own updates, by
    ``cycle_id``, and later runs find them there; logging a run again changes no store. With
    ``stored`` the first run starts from what earlier such jobs left, and leaves its stores to them.
    """
    t = JobTables(spark, tables_dir, stored)
    raw = t.feed_responses
    sizes = {name: getattr(t, table).count() for name, table in STORES.items()}
    written = lambda df, name: store.write(df, new_run_dir(spark, name))

    faults = written(incidents.decode_incident_items(raw), "incident_batches")
    stamped = [*incidents.FLAT_COLUMNS, "vessel_correlations", "raw_source_payload", F.lit(as_of).cast("timestamp").alias("ingested_at")]
    probes = written(latency.decode_latency_items(raw), "latency_batches")
    samples = written(weather.weather_sample_errors(weather.weather_samples_from_responses(raw)), "weather_batches")
    checked = written(rss.news_errors(rss.parse_rss_items(raw)), "news_batches")
    counts = {
        "incidents": _update_by_key(t, "cable_incidents", faults, stamped, quality.incident_gate(faults.where("valid")), as_of),
        "latency": _update_by_key(t, "latency_samples", probes, latency.PROJECTED_COLUMNS, quality.latency_gate(probes.where("valid")), as_of),
    }

    append_quarantine(spark, rule_rejects(samples, "weather", as_of))
    sound = samples.where(F.size("errors") == 0).drop("errors")
    counts["weather"] = written(run_counts(sound.select("cycle_id", "sample_id"), t.weather_samples, "sample_id", replaces=False), "run_counts")
    t.save("weather_samples", weather.as_stored_weather(store.insert_new(t.weather_samples, sound, ["sample_id"])), replaces=False)

    append_quarantine(spark, rule_rejects(checked, "rss", as_of))
    headlines = checked.where(F.size("errors") == 0)
    counts["news"] = written(run_counts(headlines.select("cycle_id", "link"), t.news_signals, "link", replaces=False), "run_counts")
    fresh = rss.as_stored_news(rss.first_per_link(headlines))
    t.save("news_signals", store.insert_new(t.news_signals, fresh, ["link", "news_id"]).select(*fresh.columns), replaces=False)

    runs = raw.select("cycle_id").distinct()
    parts = [runs.join(c, "cycle_id", "left").withColumns({"store": F.lit(name), "before": F.lit(sizes[name])}) for name, c in counts.items()]
    ledger = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    so_far = Window.partitionBy("store").orderBy("cycle_id")  # one short row per run
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return ledger.select(
        "cycle_id", "store", *(zero(c).alias(c) for c in ("accepted", "inserted", "replaced")),
        (F.col("before") + F.sum(zero("growth")).over(so_far)).cast("bigint").alias("stored_rows"),
    )


STORES = {"incidents": "cable_incidents", "latency": "latency_samples", "weather": "weather_samples", "news": "news_signals"}
