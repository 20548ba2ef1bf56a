"""Ingest and signal cycles as Structured Streaming jobs over landed response files.

Both read a folder of landed ``feed_responses`` Parquet files with the file
source, whose checkpoint records which files were consumed, so a stop and a
restart neither skips nor repeats a file.  Each micro-batch is handled in
``foreachBatch`` with the same decoders as the batch jobs, and everything it
writes goes to folders named by its batch id (overwritten on replay).

Winners never depend on arrival order: incident and probe updates keep their
(fetched_at, response_id, item position) and the merge takes the greatest;
headlines keep the smallest (cycle, watch position, entry position); weather
samples of a (cycle, zone) are recomputed from every response of that pair
seen so far.  No watermark is used: a late row still counts toward the
all-time maxima of the scores.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import store
from tidewatch.catalog import DEFAULT_AS_OF, SCHEMAS, column_names
from tidewatch.operators import cells, quality, scoring
from tidewatch.plans.feeds import reject_rows
from tidewatch.session import new_run_dir
from tidewatch.sources import incidents, latency, rss, weather
from tidewatch.stored import FEED_ORDER
from tidewatch.streaming.keyed_log import KeyedLog

INCIDENT_COLUMNS = column_names("cable_incidents")
LATENCY_COLUMNS = column_names("latency_samples")


def _stream(spark: SparkSession, landing_dir: str, feeds: list[str], max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["feed_responses"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir).where(F.col("feed").isin(*feeds))


def zone_extremes(spark: SparkSession, weather_samples: DataFrame, news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the cable scores need of all stored weather and news, written once: a few rows per zone.

    Scores take maxima per zone, so these rows can stand for the whole tables in
    every micro-batch.
    """
    worst = weather_samples.groupBy("zone").agg(
        F.max("weather_fault_probability").alias("weather_fault_probability"), F.bool_or("repair_vessel_delayed").alias("repair_vessel_delayed")
    )
    return (store.write(worst, new_run_dir(spark, "zone_weather_extremes")),
            store.write(news.select("zone", "severity").distinct(), new_run_dir(spark, "zone_news_severities")))


class IngestCycle:
    """Incident and probe responses -> incident state, latency store, quarantine, cells, scores."""

    def __init__(self, spark: SparkSession, out_dir: str, base_incidents: DataFrame, base_latency: DataFrame,
                 cables: DataFrame, weather_samples: DataFrame, news: DataFrame, as_of: datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.base_incidents = base_incidents
        self.base_latency = base_latency
        self.cables = cables
        self.weather, self.news = zone_extremes(spark, weather_samples, news)
        self.as_of = as_of
        self.incident_log = KeyedLog(spark, f"{self.out}/incident_updates", "incident_id", FEED_ORDER)
        self.latency_log = KeyedLog(spark, f"{self.out}/latency_updates", "metric_id", FEED_ORDER)

    def incidents(self) -> DataFrame:
        """Current incident state: base rows replaced by the winning streamed updates."""
        return self.incident_log.merged(self.base_incidents, INCIDENT_COLUMNS)

    def latency(self) -> DataFrame:
        """Current latency store (a multiset: base repeats are kept unless updated)."""
        return self.latency_log.merged(self.base_latency, LATENCY_COLUMNS)

    def cells(self, state: DataFrame | None = None) -> DataFrame:
        """Risk cells of the current incident state, or of ``state`` (what each micro-batch writes)."""
        return cells.risk_cells(self.incidents() if state is None else state, as_of=self.as_of)

    def scores(self, state: DataFrame | None = None) -> DataFrame:
        """Cable scores of the current incident state, or of ``state`` (what each micro-batch writes)."""
        return scoring.cable_risk_scores(self.cables, self.incidents() if state is None else state, self.weather, self.news, self.as_of)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        as_of_col = F.lit(self.as_of).cast("timestamp")
        inc = store.write(incidents.decode_incident_items(batch), f"{self.out}/decoded_incidents/batch_id={batch_id}")
        lat = store.write(latency.decode_latency_items(batch), f"{self.out}/decoded_latency/batch_id={batch_id}")
        rejects = reject_rows(inc, self.as_of).unionByName(reject_rows(lat, self.as_of))
        rejects.select("quarantined_at", "feed", "reason", "payload").write.mode("overwrite").parquet(
            f"{self.out}/quarantine/batch_id={batch_id}")
        good_inc, good_lat = inc.where("valid"), lat.where("valid")
        quality.require_gate(quality.incident_gate(good_inc), "incident")
        quality.require_gate(quality.latency_gate(good_lat), "latency")
        self.incident_log.write_batch(batch_id, store.latest_per_key(good_inc, "incident_id", FEED_ORDER).select(
            *INCIDENT_COLUMNS[:-1], as_of_col.alias("ingested_at"), *FEED_ORDER))
        self.latency_log.write_batch(batch_id, store.latest_per_key(good_lat, "metric_id", FEED_ORDER).select(
            *LATENCY_COLUMNS, *FEED_ORDER))
        state = store.write(self.incidents().drop("vessel_correlations", "raw_source_payload"), f"{self.out}/incident_state/batch_id={batch_id}")
        self.cells(state).write.mode("overwrite").parquet(f"{self.out}/risk_cells/batch_id={batch_id}")
        self.scores(state).write.mode("overwrite").parquet(f"{self.out}/cable_risk_scores/batch_id={batch_id}")

    def run(self, landing_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
        """Consume every landed file not consumed yet, then stop (``availableNow``)."""
        query = (
            _stream(self.spark, landing_dir, ["incidents", "latency"], max_files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


class SignalCycle:
    """Forecast, marine and RSS responses -> weather store, news store, cable scores.

    Raw weather responses are kept per batch, in order of their cycles, in a few
    large files; a micro-batch recomputes only the (cycle, zone) samples it
    touched, from every response of those pairs seen so far, so a late
    duplicate changes exactly what the batch job would.
    """

    def __init__(self, spark: SparkSession, out_dir: str, cables: DataFrame, incidents_df: DataFrame,
                 base_weather: DataFrame, base_news: DataFrame, as_of: datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.cables, self.incidents_df = cables, incidents_df
        self.base_weather, self.base_news = base_weather, base_news
        self.worst_weather, self.worst_news = zone_extremes(spark, base_weather, base_news)
        self.as_of = as_of
        self.news_log = KeyedLog(spark, f"{self.out}/news_candidates", "link",
                                 ["cycle_id", "watch_pos", "entry_pos", "response_id"], latest_wins=False)
        self.weather_log = KeyedLog(spark, f"{self.out}/weather_samples", "sample_id", ["_batch"])

    def added_weather(self) -> DataFrame:
        """Current samples from landed forecast/marine pairs, minus ids already in the base store."""
        samples = self.weather_log.updates()
        if samples is None:
            return self.spark.createDataFrame([], SCHEMAS["weather_samples"])
        fresh = samples.join(self.base_weather.select("sample_id").distinct(), "sample_id", "left_anti")
        return weather.as_stored_weather(fresh)

    def added_news(self) -> DataFrame:
        """First headline per link over all landed RSS, minus links or ids already stored."""
        cand = self.news_log.updates()
        if cand is None:
            return self.spark.createDataFrame([], SCHEMAS["news_signals"])
        checked = rss.news_errors(cand)
        fresh = rss.as_stored_news(checked.where(F.size("errors") == 0))
        return store.insert_new(self.base_news, fresh, ["link", "news_id"]).select(*self.base_news.columns)

    def scores(self) -> DataFrame:
        all_weather = self.worst_weather.unionByName(self.added_weather().select(*self.worst_weather.columns))
        all_news = self.worst_news.unionByName(self.added_news().select(*self.worst_news.columns))
        return scoring.cable_risk_scores(self.cables, self.incidents_df, all_weather, all_news, self.as_of)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raw_path = f"{self.out}/weather_responses"
        kinds = store.write(batch.where(F.col("feed").isin("forecast", "marine")).sortWithinPartitions("cycle_id"), f"{raw_path}/batch_id={batch_id}")
        touched = kinds.select("cycle_id", "request_key").distinct()
        first, last = kinds.agg(F.min("cycle_id"), F.max("cycle_id")).first()
        if first is not None:
            seen = self.spark.read.parquet(raw_path).drop("batch_id").where(F.col("cycle_id").between(first, last))
            pairs = seen.join(touched, ["cycle_id", "request_key"], "left_semi")
            samples = (weather.weather_sample_errors(weather.weather_samples_from_responses(pairs))
                       .where(F.size("errors") == 0).drop("errors").withColumn("_batch", F.lit(batch_id)))
            self.weather_log.write_batch(batch_id, samples)
        items = rss.parse_rss_items(batch.where(F.col("feed") == "rss"))
        self.news_log.write_batch(batch_id, rss.first_per_link(items))
        self.scores().write.mode("overwrite").parquet(f"{self.out}/cable_risk_scores/batch_id={batch_id}")

    def run(self, landing_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
        query = (
            _stream(self.spark, landing_dir, ["forecast", "marine", "rss"], max_files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
