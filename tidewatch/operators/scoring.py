"""Per-cable composite risk: incident, zone weather and zone news scores fused.

Each signal is aggregated before any join (map-side partial aggregation
absorbs hot cables and zones), and the zone sides are tiny after
aggregation, so adaptive execution turns their joins into broadcasts once it
has measured them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.catalog import DEFAULT_AS_OF
from tidewatch.operators.ranking import rank_rows
from tidewatch.functions.scoring import (
    composite_score,
    severity_label,
    severity_rank,
    severity_weight,
    status_weight,
)


def incident_score(incidents: DataFrame) -> DataFrame:
    """Largest status weight per cable over all its incidents, in any zone."""
    return incidents.groupBy("cable_id").agg(
        F.max(status_weight(F.col("status"))).alias("incident_score")
    )


def zone_weather_score(weather: DataFrame) -> DataFrame:
    """All-time largest fault probability per zone text, and whether any sample delayed repairs."""
    return weather.groupBy("zone").agg(
        F.max("weather_fault_probability").cast("double").alias("weather_score"),
        F.coalesce(F.bool_or("repair_vessel_delayed"), F.lit(False)).alias("repair_delayed"),
    )


def zone_news_score(news: DataFrame) -> DataFrame:
    """Largest severity weight per zone text and the label of the highest known severity."""
    return news.groupBy("zone").agg(
        F.max(severity_weight(F.col("severity"))).alias("news_score"),
        severity_label(F.max(severity_rank(F.col("severity")))).alias("max_news_severity"),
    )


def cable_risk_scores(cables: DataFrame, incidents: DataFrame, weather: DataFrame,
                      news: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One composite risk row per listed cable.

    Incidents count by cable id whatever their zone; weather and news count by
    the cable's own zone, matched exactly.  Missing signals score 0.
    """
    inc = incident_score(incidents)
    wz = zone_weather_score(weather)
    nz = zone_news_score(news)
    base = cables.select("cable_id", "zone")
    joined = (
        base.join(inc, on="cable_id", how="left")
        .join(wz, on="zone", how="left")
        .join(nz, on="zone", how="left")
    )
    i = F.coalesce(F.col("incident_score"), F.lit(0.0))
    w = F.coalesce(F.col("weather_score"), F.lit(0.0))
    n = F.coalesce(F.col("news_score"), F.lit(0.0))
    return joined.select(
        "cable_id",
        "zone",
        i.alias("incident_score"),
        w.alias("weather_score"),
        n.alias("news_score"),
        composite_score(i, w, n).alias("composite_score"),
        F.col("max_news_severity"),
        F.coalesce(F.col("repair_delayed"), F.lit(False)).alias("repair_delayed"),
        F.lit(as_of).cast("timestamp").alias("computed_at"),
    )


def rank_cable_scores(scores: DataFrame) -> DataFrame:
    """Scores worst first (composite descending, then cable id), ranked 1..N without ties."""
    return rank_rows(scores, [F.desc("composite_score"), F.asc("cable_id")])


SCORE_COLUMNS = ("incident_score", "weather_score", "news_score", "composite_score")


def score_range_violations(scores: DataFrame) -> DataFrame:
    """One row per (cable, score) that is null, NaN or outside [0, 1]; empty when all are sound."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("score_name"), F.col(name).cast("double").alias("score_value"))
        for name in SCORE_COLUMNS
    ])).alias("p")
    v = F.col("p.score_value")
    bad = v.isNull() | F.isnan(v) | (v < 0) | (v > 1)
    return scores.select("cable_id", pairs).where(bad).select("cable_id", "p.score_name", "p.score_value")
