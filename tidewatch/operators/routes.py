"""Distance from incidents to their cable's route, on the sphere.

A route is a list of (lon, lat) points joined by great-circle segments.  For
each segment the distance from a point is the cross-track distance when the
point's projection falls between the segment's ends, else the distance to
the nearer end; the route distance is the smallest over all segments.
Everything is vector arithmetic on unit vectors inside higher-order array
functions, so routes crossing the antimeridian need no special case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.geo import EARTH_RADIUS_KM, unit_vector


def _vec(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    return unit_vector(lat, lon)


def _dot(a, b) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _cross(a, b):
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def _angle(a, b) -> Column:
    """Angle between two unit vectors, stable for small angles (atan2 of |a x b| and a . b)."""
    c = _cross(a, b)
    return F.atan2(F.sqrt(_dot(c, c)), _dot(a, b))


def segment_distance_km(p, a, b) -> Column:
    """Great-circle distance from point ``p`` to the arc from ``a`` to ``b`` (unit vectors)."""
    n = _cross(a, b)
    n_len = F.sqrt(_dot(n, n))
    to_end = F.least(_angle(p, a), _angle(p, b))
    # Signed distance of p from the great circle through a and b, as an angle.
    cross_track = F.asin(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), _dot(p, n) / n_len)))
    # p projects inside the arc when it lies on the inner side of both end planes.
    inside = (_dot(_cross(a, p), n) >= 0) & (_dot(_cross(p, b), n) >= 0)
    angle = F.when((n_len > F.lit(1e-12)) & inside, F.abs(cross_track)).otherwise(to_end)
    return angle * F.lit(EARTH_RADIUS_KM)


def route_distance_km(lat: Column, lon: Column, route: Column) -> Column:
    """Smallest distance from a point to a route (array of struct<lon, lat>); null for an empty route."""
    p = _vec(lat, lon)

    def point(i):
        return _vec(route[i]["lat"], route[i]["lon"])

    def step(acc, i):
        return F.least(acc, segment_distance_km(p, point(i), point(i + 1)))

    n = F.size(route)
    single = F.when(n == 1, _angle(p, point(F.lit(0))) * F.lit(EARTH_RADIUS_KM))
    many = F.aggregate(F.sequence(F.lit(0), n - 2), F.lit(float("inf")), step)
    return F.when(n >= 2, many).otherwise(single)


def incident_route_distance(incidents: DataFrame, cables: DataFrame) -> DataFrame:
    """Each incident with its distance to its cable's route and whether the zones agree.

    Incidents on unlisted cables keep a row with ``listed`` false and null
    distance.  Routes are wide, so Spark decides by their measured size how to
    join them; adaptive execution can split the partition of a hot cable.
    """
    routes = cables.select("cable_id", F.col("zone").alias("cable_zone"), "route", F.lit(True).alias("_listed"))
    joined = incidents.select("incident_id", "cable_id", "zone", "lat", "lon").join(
        routes, on="cable_id", how="left")
    return joined.select(
        "incident_id", "cable_id", "zone", "cable_zone",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        F.when(F.col("_listed"), F.col("zone") == F.col("cable_zone")).alias("zone_matches"),
        route_distance_km(F.col("lat"), F.col("lon"), F.col("route")).alias("route_distance_km"),
    )
