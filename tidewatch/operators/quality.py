"""Batch gates and recomputation checks over stored rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.catalog import DEFAULT_AS_OF, FAULT_TYPES, PROVIDERS, STATUSES
from tidewatch.functions.scoring import latency_delta_pct, repair_vessel_delayed, weather_fault_probability
from tidewatch.functions.text import headline_severity, matched_keywords


def _not_in(col: Column, values) -> Column:
    return ~F.coalesce(col.isin(*values), F.lit(False))


def _outside(col: Column, lo: float | None, hi: float | None) -> Column:
    """Null, NaN, or outside [lo, hi] (either bound may be open)."""
    bad = col.isNull() | F.isnan(col)
    if lo is not None:
        bad = bad | (col < lo)
    if hi is not None:
        bad = bad | (col > hi)
    return F.coalesce(bad, F.lit(True))


def incident_rules() -> dict[str, Column]:
    """Incident batch rules: name -> condition that marks an offending row."""
    return {
        "cable_id_present": F.col("cable_id").isNull(),
        "fault_type_valid": _not_in(F.col("fault_type"), FAULT_TYPES),
        "status_valid": _not_in(F.col("status"), STATUSES),
        "lat_range": _outside(F.col("lat").cast("double"), -90.0, 90.0),
        "lon_range": _outside(F.col("lon").cast("double"), -180.0, 180.0),
        "repair_days_range": F.col("estimated_repair_days").isNotNull()
        & ((F.col("estimated_repair_days") < 0) | (F.col("estimated_repair_days") > 365)),
    }


def latency_rules() -> dict[str, Column]:
    """Latency batch rules: name -> condition that marks an offending row."""
    return {
        "provider_valid": _not_in(F.col("provider"), PROVIDERS),
        "origin_present": F.col("origin_region").isNull(),
        "destination_present": F.col("destination_region").isNull(),
        "latency_range": _outside(F.col("latency_ms").cast("double"), 0.0, None),
        "baseline_range": _outside(F.col("baseline_latency_ms").cast("double"), 0.0, None),
        "loss_range": _outside(F.col("packet_loss_pct").cast("double"), 0.0, 100.0),
        "anomaly_range": _outside(F.col("anomaly_score").cast("double"), 0.0, 1.0),
    }


def gate(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count the rows breaking each rule in a single pass; the batch passes when all are 0.

    Output: one row per rule with ``violations`` and the shared ``batch_passes``.
    """
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations"))
        for name in rules
    ])).alias("r")
    total = sum((F.col(name) for name in rules), F.lit(0))
    return counts.select(pairs, (total == 0).alias("batch_passes")).select("r.rule", "r.violations", "batch_passes")


def incident_gate(incidents: DataFrame) -> DataFrame:
    return gate(incidents, incident_rules())


def latency_gate(latency: DataFrame) -> DataFrame:
    return gate(latency, latency_rules())


class GateFailed(ValueError):
    """Raised when a batch gate finds any violation; the whole batch is refused."""


def require_gate(result: DataFrame, what: str) -> None:
    """Collect the (few) gate rows and raise when any rule was broken."""
    bad = [(r["rule"], r["violations"]) for r in result.collect() if r["violations"]]
    if bad:
        raise GateFailed(f"{what} batch refused: " + ", ".join(f"{k}={v}" for k, v in bad))


def weather_signal_recompute(weather: DataFrame) -> DataFrame:
    """Recompute each stored sample's probability and delay flag and compare with what is stored."""
    one = weather.dropDuplicates(["sample_id"])
    p = weather_fault_probability(F.col("wind_speed_kmh"), F.col("wind_gust_kmh"),
                                  F.col("wave_height_m"), F.col("precipitation_mm"))
    d = repair_vessel_delayed(F.col("wave_height_m"), F.col("wind_gust_kmh"))
    return one.select(
        "sample_id", p.alias("computed_probability"), d.alias("computed_delayed"),
        (p.eqNullSafe(F.col("weather_fault_probability")) & d.eqNullSafe(F.col("repair_vessel_delayed")))
        .alias("agrees"),
    )


def headline_severity_check(news: DataFrame) -> DataFrame:
    """Severity re-derived from each stored title, never below the stored baseline."""
    return news.select("news_id", headline_severity(F.col("title"), F.col("severity")).alias("severity"))


def headline_keywords(news: DataFrame) -> DataFrame:
    """Watched keywords found in each stored title, in list order."""
    return news.select("news_id", matched_keywords(F.col("title")).alias("keywords"))


def latency_deltas(latency: DataFrame) -> DataFrame:
    """Percent change of each probe against its baseline."""
    return latency.select(
        "metric_id", "sampled_at",
        latency_delta_pct(F.col("latency_ms"), F.col("baseline_latency_ms")).alias("latency_delta_pct"),
    )


def latency_region_degradation(latency: DataFrame, regions: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                               window_days: int = 90, threshold_pct: float = 20.0) -> DataFrame:
    """Per origin region and provider, how degraded its probes were over the last ``window_days``.

    Exact repeated rows count once.  ``degraded_probes`` are those whose
    latency exceeds the baseline by more than ``threshold_pct`` percent (a
    zero baseline counts as no change).  The window filter reaches the
    Parquet scan; the duplicate removal and the per-region aggregation are
    the only shuffles, and the aggregation is partial before its shuffle, so
    a busy origin region does not sit in one task.  The region id is the
    matching cloud region's (null for origins that match no region).
    """
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(days=F.lit(window_days))
    recent = latency.where((F.col("sampled_at") >= start) & (F.col("sampled_at") <= end)).dropDuplicates()
    delta = latency_delta_pct(F.col("latency_ms"), F.col("baseline_latency_ms"))
    agg = recent.groupBy("origin_region", "provider").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(delta > F.lit(float(threshold_pct))).alias("degraded_probes"),
        F.avg(delta).alias("mean_delta_pct"),
        F.max("anomaly_score").alias("max_anomaly_score"),
    )
    names = regions.select("region_id", "provider", F.col("region_code").alias("origin_region"))
    return agg.join(names, on=["origin_region", "provider"], how="left").select(
        "origin_region", "provider", "region_id", "probes", "degraded_probes",
        (F.col("degraded_probes") / F.col("probes")).alias("degraded_share"),
        "mean_delta_pct", "max_anomaly_score",
    )
