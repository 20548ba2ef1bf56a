"""Marine weather: pair a zone's forecast and marine responses of one cycle into a sample.

Only successful responses whose body is a JSON object count.  A sample
exists for (cycle, zone) when both kinds are present; when a kind repeats the
lowest response id is used.  Wind, gusts and rain come from the forecast's
``current`` block, wave height from the marine one; missing or null values
(or a null block) are 0 before scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import variant as V
from tidewatch.functions.scoring import repair_vessel_delayed, weather_fault_probability
from tidewatch.sources.responses import successful


def _first_of(feed: str):
    pick = F.struct("response_id", "fetched_at", "body")
    return F.min_by(F.when(F.col("feed") == feed, pick), F.when(F.col("feed") == feed, F.col("response_id")))


def weather_samples_from_responses(responses: DataFrame) -> DataFrame:
    """One scored weather sample per (cycle_id, zone) with both responses present."""
    objects = successful(responses, "forecast", "marine").where(
        V.as_object(V.parse_document(F.col("body"))).isNotNull()
    )
    pairs = objects.groupBy("cycle_id", "request_key").agg(
        _first_of("forecast").alias("f"), _first_of("marine").alias("m")
    ).where(F.col("f").isNotNull() & F.col("m").isNotNull())
    fobj = V.as_object(F.parse_json(F.col("f.body")))
    mobj = V.as_object(F.parse_json(F.col("m.body")))
    fcur, mcur = V.as_object(fobj["current"]), V.as_object(mobj["current"])

    def measure(block, key):
        return F.coalesce(V.number_value(block[key]), F.lit(0.0))

    wind, gust = measure(fcur, "wind_speed_10m"), measure(fcur, "wind_gusts_10m")
    rain, wave = measure(fcur, "precipitation"), measure(mcur, "wave_height")
    raw = F.concat(
        F.lit('{"forecast": '), F.coalesce(F.to_json(fobj["current"]), F.lit("null")),
        F.lit(', "marine": '), F.coalesce(F.to_json(mobj["current"]), F.lit("null")), F.lit("}"),
    )
    return pairs.select(
        "cycle_id",
        F.col("request_key").alias("zone"),
        V.derived_uuid(F.lit("weather"), F.col("cycle_id"), F.col("request_key")).alias("sample_id"),
        V.number_value(fobj["latitude"]).alias("sample_lat"),
        V.number_value(fobj["longitude"]).alias("sample_lon"),
        F.col("f.fetched_at").alias("sampled_at"),
        wind.alias("wind_speed_kmh"),
        gust.alias("wind_gust_kmh"),
        wave.alias("wave_height_m"),
        rain.alias("precipitation_mm"),
        weather_fault_probability(wind, gust, wave, rain).alias("weather_fault_probability"),
        repair_vessel_delayed(wave, gust).alias("repair_vessel_delayed"),
        raw.alias("raw_payload"),
    )


def weather_sample_errors(samples: DataFrame) -> DataFrame:
    """Add ``errors`` (rule codes; empty when valid) to computed weather samples.

    A stored sample needs a zone, a position in range, a time, measurements
    that are not negative and a probability in [0, 1].
    """
    def bad_range(c, lo, hi=None):
        cond = F.col(c).isNull() | F.isnan(c) | (F.col(c) < lo)
        return cond | (F.col(c) > hi) if hi is not None else cond

    rules = [
        ("zone", F.col("zone").isNull()),
        ("sample_lat", bad_range("sample_lat", -90.0, 90.0)),
        ("sample_lon", bad_range("sample_lon", -180.0, 180.0)),
        ("sampled_at", F.col("sampled_at").isNull()),
        ("wind_speed_kmh", bad_range("wind_speed_kmh", 0.0)),
        ("wind_gust_kmh", bad_range("wind_gust_kmh", 0.0)),
        ("wave_height_m", bad_range("wave_height_m", 0.0)),
        ("precipitation_mm", bad_range("precipitation_mm", 0.0)),
        ("weather_fault_probability", bad_range("weather_fault_probability", 0.0, 1.0)),
    ]
    errors = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(code)) for code, cond in rules]))
    return samples.withColumn("errors", errors)


def as_stored_weather(samples: DataFrame) -> DataFrame:
    """Samples in the stored weather table layout (no cable assignment)."""
    return samples.select(
        "sample_id", F.lit(None).cast("string").alias("cable_id"), "zone", "sample_lat", "sample_lon",
        "sampled_at", "wind_speed_kmh", "wind_gust_kmh", "wave_height_m", "precipitation_mm",
        "weather_fault_probability", "repair_vessel_delayed", "raw_payload",
    )
