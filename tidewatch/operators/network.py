"""Cable network shape: routes, endpoints, and the zone-to-region anomaly join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.joins import broadcast_if_small
from tidewatch.operators.latest import cable_latest_status


def cable_route_points(cables: DataFrame) -> DataFrame:
    """One row per route point, numbered from 0 in stored order."""
    return cables.select("cable_id", F.posexplode("route").alias("point_index", "p")).select(
        "cable_id", F.col("point_index").cast("int"), F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")
    )


def cable_endpoints(cables: DataFrame, stations: DataFrame, incidents: DataFrame) -> DataFrame:
    """Source and target landing station of each listed cable that has any.

    Ends are the smallest and largest landing id compared as strings; the
    station table is reduced to one row per cable before the join.
    """
    pt = F.struct("landing_id", "lat", "lon")
    ends = stations.groupBy("cable_id").agg(
        F.min_by(pt, F.col("landing_id")).alias("s"), F.max_by(pt, F.col("landing_id")).alias("t")
    )
    status = cable_latest_status(cables, incidents)
    return (
        cables.select("cable_id", "cable_name")
        .join(ends, on="cable_id", how="inner")
        .join(status.select("cable_id", "status"), on="cable_id", how="left")
        .select(
            "cable_id", "cable_name",
            F.col("s.landing_id").alias("source_landing_id"), F.col("s.lat").alias("source_lat"),
            F.col("s.lon").alias("source_lon"),
            F.col("t.landing_id").alias("target_landing_id"), F.col("t.lat").alias("target_lat"),
            F.col("t.lon").alias("target_lon"),
            "status",
        )
    )


def enrich_zone_anomaly(incidents: DataFrame, latency: DataFrame,
                        incident_key: str = "zone", latency_key: str = "origin_region") -> DataFrame:
    """Each incident with the anomaly scores of probes whose origin equals its zone.

    One row per matching probe (no averaging); an incident with no match gets
    one row with score 0 and a null metric id.  Written as an inner join plus
    an anti join rather than a left outer join: one origin region can hold a
    large share of all probes, and adaptive execution can split a skewed
    partition on either side of an inner join but not on the non-preserved
    side of an outer join.  When the incident side is small (counted) it is
    broadcast and the probes are streamed without a shuffle.
    """
    probes = latency.select(F.col(latency_key).alias("_k"), "metric_id", "anomaly_score")
    inc = incidents.select("incident_id", "cable_id", "zone", F.col(incident_key).alias("_k"))
    matched = probes.join(broadcast_if_small(inc), on="_k", how="inner")
    probe_keys = probes.select("_k").distinct()
    unmatched = inc.join(probe_keys, on="_k", how="left_anti").select(
        "incident_id", "cable_id", "zone", F.lit(None).cast("string").alias("metric_id"),
        F.lit(0.0).alias("anomaly_score"),
    )
    return matched.select(
        "incident_id", "cable_id", "zone", "metric_id", F.coalesce(F.col("anomaly_score"), F.lit(0.0)).alias("anomaly_score")
    ).unionByName(unmatched)
