"""Map layers as tables: heat points, region markers and cable arcs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.geo import quadratic_arc
from tidewatch.operators.latest import is_active

# Heat weight of an incident status on the map.
HEAT_WEIGHTS = {"cut": 1.0, "under_repair": 0.8, "degraded": 0.5, "active": 0.2, "planned": 0.1}
HEAT_DEFAULT = 0.3


def incident_heat_points(incidents: DataFrame) -> DataFrame:
    """Active incidents with heat weight, marker radius (9 when cut, else 6) and a label."""
    weights = F.create_map(*[x for k, v in HEAT_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    return incidents.where(is_active(F.col("status"))).select(
        "incident_id", "lat", "lon",
        F.coalesce(F.try_element_at(weights, F.col("status")), F.lit(HEAT_DEFAULT)).alias("heat_weight"),
        F.when(F.col("status") == "cut", F.lit(9)).otherwise(F.lit(6)).alias("marker_radius"),
        F.concat_ws("=", "cable_id", "status").alias("label"),
    )


def region_markers(region_anomaly: DataFrame) -> DataFrame:
    """Regions sized by their latest anomaly: radius 6 + 12 * score."""
    return region_anomaly.select(
        "region_id", "provider", "lat", "lon", "anomaly_score",
        (F.lit(6.0) + F.lit(12.0) * F.col("anomaly_score")).alias("marker_radius"),
    )


def cable_arcs(endpoints: DataFrame) -> DataFrame:
    """A 49-point curved arc ``[lat, lon]`` between each cable's two ends."""
    return endpoints.select(
        "cable_id", "status",
        quadratic_arc(F.col("source_lon"), F.col("source_lat"), F.col("target_lon"), F.col("target_lat")).alias("arc"),
    )
