"""Radius joins on the sphere without pairing every row with every row.

Both sides become unit vectors and are bucketed in cubes whose edge is the
chord of the search radius.  Two points within the radius differ by at most
one cube along each axis, so one side is expanded to its 27 neighbouring
cubes and the pair search becomes an ordinary equi-join on the cube key,
followed by the exact haversine filter.  No special case is needed at the
antimeridian or the poles.  The vessel join uses larger blocks, of space and
time, and repeats the positions instead of the incidents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, unit_vector
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.operators.latest import is_active

_NEIGHBOURS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
BLOCK_CUBES = 4  # side of a block of the vessel join, in search radii
BLOCK_SPANS = 2  # and its duration, in lookback times


def _cube_edge(radius_km: float | None) -> float:
    # A hair above the chord so that float rounding never pushes a pair two cubes apart.
    chord = chord_for_km(math.pi * EARTH_RADIUS_KM if radius_km is None else radius_km)
    return max(chord, 1e-9) * (1.0 + 1e-9)


def _cube(lat: Column, lon: Column, edge: float) -> list[Column]:
    return [F.floor(c / F.lit(edge)).cast("bigint") for c in unit_vector(lat, lon)]


def with_cube(df: DataFrame, lat: str, lon: str, edge: float) -> DataFrame:
    cx, cy, cz = _cube(F.col(lat), F.col(lon), edge)
    return df.withColumn("_cx", cx).withColumn("_cy", cy).withColumn("_cz", cz)


def with_neighbour_cubes(df: DataFrame, lat: str, lon: str, edge: float) -> DataFrame:
    """Each row repeated for the 27 cubes around its own."""
    cx, cy, cz = _cube(F.col(lat), F.col(lon), edge)
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                        for a, b, c in _NEIGHBOURS])
    return (
        df.withColumn("_o", F.explode(offsets))
        .withColumn("_cx", cx + F.col("_o.a")).withColumn("_cy", cy + F.col("_o.b"))
        .withColumn("_cz", cz + F.col("_o.c")).drop("_o")
    )


def incident_region_pairs(incidents: DataFrame, regions: DataFrame, radius_km: float | None = 2000.0) -> DataFrame:
    """Every (incident, region) pair within ``radius_km`` great-circle kilometres.

    Incidents of any status take part.  ``radius_km=None`` pairs everything.
    The region side is the one expanded to neighbouring cubes; the incident
    side is read once and, while the expanded region side stays under the
    counted broadcast bound, never shuffled.
    """
    edge = _cube_edge(radius_km)
    inc = with_cube(
        incidents.select("incident_id", "cable_id", "status", "detected_at",
                         F.col("lat").alias("incident_lat"), F.col("lon").alias("incident_lon")),
        "incident_lat", "incident_lon", edge,
    )
    reg = with_neighbour_cubes(
        regions.select("region_id", "provider", "display_name",
                       F.col("lat").alias("region_lat"), F.col("lon").alias("region_lon")),
        "region_lat", "region_lon", edge,
    )
    dist = haversine_km(F.col("incident_lat"), F.col("incident_lon"), F.col("region_lat"), F.col("region_lon"))
    pairs = inc.join(broadcast_if_small(reg), on=["_cx", "_cy", "_cz"], how="inner").withColumn("distance_km", dist)
    if radius_km is not None:
        pairs = pairs.where(F.col("distance_km") <= F.lit(float(radius_km)))
    return pairs.select("incident_id", "cable_id", "status", "incident_lat", "incident_lon", "region_id",
                        "provider", "display_name", "region_lat", "region_lon", "distance_km", "detected_at")


def incident_region_proximity(incidents: DataFrame, regions: DataFrame, radius_km: float | None = 2000.0) -> DataFrame:
    """Incident-region pairs within the radius with their distance (unordered)."""
    return incident_region_pairs(incidents, regions, radius_km).drop("detected_at")


def vessels_near_faults(incidents: DataFrame, positions: DataFrame, radius_km: float = 50.0,
                        lookback_hours: float = 72.0, keep: Sequence[str] = (), reports: bool = False) -> DataFrame:
    """Vessels seen within ``radius_km`` of each fault in the ``lookback_hours`` before detection.

    One row per (incident, MMSI) with the closest distance; name and flag are
    any non-null value of that MMSI among the matching positions and the
    shadow-fleet flag is true if any position says so.  Positions whose MMSI
    is not exactly 9 characters are ignored.  ``keep`` names columns of the
    incident to add.  ``reports`` adds the vessels that the incident itself
    reports, with their smallest ``reported_km`` and ``reported_flag``; those
    not seen near it have no ``distance_to_fault_km``.

    Incidents lie in one block of space and time each; positions are repeated
    for the few blocks they reach into.  So all matches of an incident arise in
    one task and are summed up there: busy seas have far more matches than
    positions, and matches are never shuffled.
    """
    edge = _cube_edge(radius_km)
    span_us = int(lookback_hours * 3600 * 1_000_000)
    axes = ["_cx", "_cy", "_cz"]

    def block(value: Column, side: float) -> Column:
        return F.floor(value / F.lit(side)).cast("bigint")

    # An incident without a place or time meets no position, but has a block for its own reports.
    placed = incidents.withColumn("_tb", F.coalesce(block(F.unix_micros("detected_at"), span_us * BLOCK_SPANS), F.lit(0)))
    for name, v in zip(axes, unit_vector(F.col("lat"), F.col("lon")), strict=True):
        placed = placed.withColumn(name, F.coalesce(block(v, edge * BLOCK_CUBES), F.lit(0)))
    inc = placed.select("incident_id", F.col("lat").alias("_ilat"), F.col("lon").alias("_ilon"), F.col("detected_at").alias("_det"),
                        *[F.col(c).alias(f"_keep_{c}") for c in keep], *axes, "_tb")
    pos = positions.where(F.length("mmsi") == 9).select(
        "mmsi", "vessel_name", "flag_state", "is_flagged_shadow_fleet", "lat", "lon", "observed_at"
    )
    for name, v in zip(axes, unit_vector(F.col("lat"), F.col("lon")), strict=True):
        reached = F.array(*[block(v + step, edge * BLOCK_CUBES) for step in (-edge, edge)])
        pos = pos.withColumn(name, F.explode(F.array_distinct(reached)))
    seen_us = F.unix_micros("observed_at")
    pos = pos.withColumn("_tb", F.explode(F.array_distinct(F.array(*[block(seen_us + step, span_us * BLOCK_SPANS) for step in (0, span_us)]))))
    dist = haversine_km(F.col("_ilat"), F.col("_ilon"), F.col("lat"), F.col("lon"))
    start = F.col("_det") - F.make_dt_interval(secs=F.lit(float(lookback_hours) * 3600.0))
    apart = F.abs(F.col("_ilat") - F.col("lat"))
    met = (
        F.col("observed_at").between(start, F.col("_det"))
        & (apart <= F.lit(math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-6))  # spares most pairs the exact distance
        & (dist <= F.lit(float(radius_km)))
    )
    extra = []
    if reports:  # they lie in the incident's block, so they meet its matches there
        said = placed.select(*axes, "_tb", F.col("incident_id").alias("_by"), F.explode("vessel_correlations").alias("_v")).select(
            *axes, "_tb", "_by", F.col("_v.mmsi").alias("mmsi"), F.col("_v.distance_to_fault_km").alias("reported_km"),
            F.coalesce("_v.is_flagged_shadow_fleet", F.lit(False)).alias("reported_flag"),
        )
        pos = pos.unionByName(said, allowMissingColumns=True)
        met = met | (F.col("reported_flag").isNotNull() & F.col("_by").eqNullSafe(F.col("incident_id")))
        dist = F.when(F.col("reported_flag").isNull(), dist)
        extra = [F.min("reported_km").alias("reported_km"), F.bool_or("reported_flag").alias("reported_flag")]
    near = inc.hint("merge").join(pos, on=[*axes, "_tb"], how="inner").where(met).withColumn("_d", dist)
    # Without an id, what is reported and what is seen cannot be told to belong together.
    near = near.withColumn("_alone", F.col("incident_id").isNull() & F.col("reported_flag").isNotNull()) if reports else near
    pair = ["incident_id", "mmsi", *["_alone"] * reports]

    def closest(rows: DataFrame, keys: Sequence[str], distance: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *extra,
            F.max("vessel_name").alias("vessel_name"),
            F.max("flag_state").alias("flag_state"),
            F.min(distance).alias("distance_to_fault_km"),
            F.coalesce(F.bool_or("is_flagged_shadow_fleet"), F.lit(False)).alias("is_flagged_shadow_fleet"),
        )

    kept = [f"_keep_{c}" for c in keep]
    found = closest(near, [*axes, "_tb", *kept, *pair], "_d").withColumnsRenamed(dict(zip(kept, keep, strict=True)))
    if not incidents.groupBy("incident_id").count().where("count > 1").isEmpty():  # then matches of one id may lie in several blocks
        found = closest(found, pair, "distance_to_fault_km")
        if keep:
            found = found.join(incidents.select("incident_id", *keep), "incident_id")
    return found.select("incident_id", "mmsi", "vessel_name", "flag_state", "distance_to_fault_km", "is_flagged_shadow_fleet", *keep,
                        *["reported_km", "reported_flag"] * reports)


def shadow_fleet_near_faults(incidents: DataFrame, near: DataFrame) -> DataFrame:
    """Active faults with flagged shadow-fleet vessels nearby: how many, how close, which."""
    active = incidents.where(is_active(F.col("status"))).select("incident_id", "cable_id")
    flagged = near.where(F.col("is_flagged_shadow_fleet"))
    return flagged.join(active, on="incident_id", how="inner").groupBy("incident_id", "cable_id").agg(
        F.countDistinct("mmsi").alias("flagged_vessel_count"),
        F.min("distance_to_fault_km").alias("nearest_flagged_km"),
        F.sort_array(F.collect_set("mmsi")).alias("flagged_mmsis"),
    )


def flagged_vessels_near_active_faults(incidents: DataFrame, positions: DataFrame, radius_km: float = 50.0,
                                       lookback_hours: float = 72.0) -> DataFrame:
    """Shadow-fleet report with both join inputs narrowed first, with the same result.

    Only active incidents can appear, and only vessels flagged in at least
    one position can be flagged near a fault, so the radius join runs on
    active incidents and on every position of those vessels (their closest
    distance and flag still come from all matching positions).  The flagged
    MMSI list is a distinct set, counted before it is broadcast.
    """
    active = incidents.where(is_active(F.col("status")))
    flagged = positions.where(F.coalesce(F.col("is_flagged_shadow_fleet"), F.lit(False))).select("mmsi").distinct()
    candidates = positions.join(broadcast_if_small(flagged), on="mmsi", how="left_semi")
    near = vessels_near_faults(active, candidates, radius_km, lookback_hours)
    return shadow_fleet_near_faults(active, near)


def region_risk_exposure(pairs: DataFrame, scores: DataFrame, region_anomaly: DataFrame) -> DataFrame:
    """Regions near active faults, with the worst score of the affected cables and their anomaly.

    ``pairs`` are incident-region pairs, each one once; only active incidents
    count.  They are summed up per region and cable before the score table is joined.
    """
    active = pairs.where(is_active(F.col("status"))).groupBy("region_id", "provider", "cable_id").agg(
        F.count(F.lit(1)).alias("incidents"), F.min("distance_km").alias("distance_km")
    )
    scored = active.join(scores.select("cable_id", "composite_score"), on="cable_id", how="left")
    agg = scored.groupBy("region_id", "provider").agg(
        F.sum("incidents").alias("active_incident_count"),
        F.min("distance_km").alias("nearest_km"),
        F.sort_array(F.collect_set("cable_id")).alias("exposed_cable_ids"),
        F.coalesce(F.max("composite_score"), F.lit(0.0)).alias("max_composite_score"),
    )
    anomaly = region_anomaly.select("region_id", "anomaly_score")
    return agg.join(anomaly, on="region_id", how="left").select(
        "region_id", "provider", "active_incident_count", "nearest_km", "exposed_cable_ids",
        "max_composite_score", F.coalesce(F.col("anomaly_score"), F.lit(0.0)).alias("anomaly_score"),
    )


def provider_exposure_summary(exposure: DataFrame, regions: DataFrame) -> DataFrame:
    """Per provider: exposed regions, all its regions, the worst cable score, exposed ids."""
    total = regions.groupBy("provider").agg(F.count(F.lit(1)).alias("total_regions"))
    exposed = exposure.groupBy("provider").agg(
        F.count(F.lit(1)).alias("exposed_regions"),
        F.max("max_composite_score").alias("max_composite_score"),
        F.sort_array(F.collect_list("region_id")).alias("exposed_region_ids"),
    )
    return exposed.join(total, on="provider", how="left").select(
        "provider", "exposed_regions",
        F.coalesce(F.col("total_regions"), F.lit(0)).cast("bigint").alias("total_regions"),
        "max_composite_score", "exposed_region_ids",
    )


def reported_vessel_check(incidents: DataFrame, near: DataFrame) -> DataFrame:
    """Reported vessel correlations checked against vessels seen near each fault.

    One row per (incident, MMSI) that the incident reports or that the
    position table shows near the fault: ``reported`` and ``seen`` flags, the
    reported and the measured distance, and whether the two agree on the
    shadow-fleet flag.  If ``near`` was made with ``reports``, it has both sides
    already.  Otherwise they meet in a full outer join on (incident, MMSI); the
    reported list is exploded first so both sides are keyed the same way.
    """
    if "reported_flag" in near.columns:
        reported, seen = F.col("reported_flag").isNotNull(), F.col("distance_to_fault_km").isNotNull()
        return near.select(
            "incident_id", "mmsi", reported.alias("reported"), seen.alias("seen"), "reported_km", F.col("distance_to_fault_km").alias("seen_km"),
            F.when(reported & seen, F.col("reported_flag") == F.col("is_flagged_shadow_fleet")).alias("shadow_flag_agrees"),
        )
    reported = incidents.select("incident_id", F.explode("vessel_correlations").alias("v")).groupBy(
        "incident_id", F.col("v.mmsi").alias("mmsi")
    ).agg(
        F.min("v.distance_to_fault_km").alias("reported_km"),
        F.coalesce(F.bool_or("v.is_flagged_shadow_fleet"), F.lit(False)).alias("_rflag"),
        F.lit(True).alias("_r"),
    )
    seen = near.select("incident_id", "mmsi", F.col("distance_to_fault_km").alias("seen_km"),
                       F.col("is_flagged_shadow_fleet").alias("_sflag"), F.lit(True).alias("_s"))
    both = reported.join(seen, on=["incident_id", "mmsi"], how="full_outer")
    return both.select(
        "incident_id", "mmsi",
        F.col("_r").isNotNull().alias("reported"),
        F.col("_s").isNotNull().alias("seen"),
        "reported_km", "seen_km",
        F.when(F.col("_r").isNotNull() & F.col("_s").isNotNull(),
               F.col("_rflag") == F.col("_sflag")).alias("shadow_flag_agrees"),
    )
