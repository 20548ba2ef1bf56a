"""Scores, weights and rounding as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.catalog import RISK_LEVELS

# Weight of an incident status in the cable score: cut 1.0, under_repair 0.7,
# degraded 0.4, any other status 0.
STATUS_SCORE_WEIGHTS = {"cut": 1.0, "under_repair": 0.7, "degraded": 0.4}

# Weight of a headline severity in the zone news score.
SEVERITY_WEIGHTS = {"critical": 1.0, "high": 0.75, "medium": 0.45, "low": 0.15}

# Composite score weights; they sum to 1.2 on purpose and the sum is capped at 1.
COMPOSITE_WEIGHTS = {"incident": 0.5, "weather": 0.3, "news": 0.4}


def _lookup(col: Column, table: dict, default) -> Column:
    expr = None
    for key, value in table.items():
        expr = (F.when(col == key, F.lit(value)) if expr is None else expr.when(col == key, F.lit(value)))
    return expr.otherwise(F.lit(default))


def status_weight(status: Column) -> Column:
    return _lookup(status, STATUS_SCORE_WEIGHTS, 0.0).cast("double")


def severity_weight(severity: Column) -> Column:
    return _lookup(severity, SEVERITY_WEIGHTS, 0.0).cast("double")


def severity_rank(severity: Column) -> Column:
    """1 for low .. 4 for critical, null for any other text."""
    return _lookup(severity, {lvl: i + 1 for i, lvl in enumerate(RISK_LEVELS)}, None).cast("int")


def severity_label(rank: Column) -> Column:
    """Inverse of ``severity_rank``; null (or any other number) gives null."""
    return _lookup(rank, {i + 1: lvl for i, lvl in enumerate(RISK_LEVELS)}, None).cast("string")


def clip_unit(x: Column) -> Column:
    """Clamp to [0, 1].  Nulls must be replaced before: ``least`` skips them."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))


def round_half_up(x: Column, digits: int) -> Column:
    """floor(x * 10^d + 0.5) / 10^d, the rounding used for stored probabilities and printed values."""
    scale = float(10 ** digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def weather_fault_probability(wind_kmh: Column, gust_kmh: Column, wave_m: Column, rain_mm: Column) -> Column:
    """Fault probability from marine weather, rounded to 3 decimals.

    0.30 * clip(wave / 4) + 0.30 * clip(gust / 80) + 0.20 * clip(wind / 60)
    + 0.20 when rain exceeds 5 mm; terms are added in that order.  Missing
    measurements count as 0.
    """
    wind = F.coalesce(wind_kmh.cast("double"), F.lit(0.0))
    gust = F.coalesce(gust_kmh.cast("double"), F.lit(0.0))
    wave = F.coalesce(wave_m.cast("double"), F.lit(0.0))
    rain = F.coalesce(rain_mm.cast("double"), F.lit(0.0))
    p = (
        F.lit(0.30) * clip_unit(wave / F.lit(4.0))
        + F.lit(0.30) * clip_unit(gust / F.lit(80.0))
        + F.lit(0.20) * clip_unit(wind / F.lit(60.0))
        + F.when(rain > F.lit(5.0), F.lit(0.20)).otherwise(F.lit(0.0))
    )
    return round_half_up(clip_unit(p), 3)


def repair_vessel_delayed(wave_m: Column, gust_kmh: Column) -> Column:
    """Repair ships cannot work: waves above 2.5 m or gusts above 60 km/h (both strict)."""
    wave = F.coalesce(wave_m.cast("double"), F.lit(0.0))
    gust = F.coalesce(gust_kmh.cast("double"), F.lit(0.0))
    return (wave > F.lit(2.5)) | (gust > F.lit(60.0))


def composite_score(incident: Column, weather: Column, news: Column) -> Column:
    w = COMPOSITE_WEIGHTS
    return F.least(
        F.lit(1.0),
        F.lit(w["incident"]) * incident + F.lit(w["weather"]) * weather + F.lit(w["news"]) * news,
    )


def latency_delta_pct(latency_ms: Column, baseline_ms: Column) -> Column:
    """Percent change of latency against its baseline; 0 when the baseline is 0."""
    return F.when(baseline_ms == F.lit(0.0), F.lit(0.0)).otherwise(
        (latency_ms - baseline_ms) / baseline_ms * F.lit(100.0)
    )
