"""Spherical geometry as native column expressions (degrees in, kilometres out)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6,371 km.

    Longitudes need no wrapping: the sine of half the difference is the same
    for 359.8 and -0.2 degrees.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude and longitude in degrees."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_km(radius_km: float) -> float:
    """Straight-line distance on the unit sphere between points ``radius_km`` apart."""
    angle = min(radius_km / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def quadratic_arc(a_lon: Column, a_lat: Column, b_lon: Column, b_lat: Column,
                  bow: float = 0.18, steps: int = 48) -> Column:
    """Points ``[lat, lon]`` of a quadratic curve from A to B bowed northwards.

    The control point is the midpoint raised by ``bow`` times the straight
    distance in degrees; there is no wrapping at the antimeridian.
    """
    dlon, dlat = b_lon - a_lon, b_lat - a_lat
    c_lon = (a_lon + b_lon) / 2
    c_lat = (a_lat + b_lat) / 2 + F.lit(bow) * F.sqrt(dlon * dlon + dlat * dlat)

    def point(i):
        t = i.cast("double") / F.lit(float(steps))
        u = F.lit(1.0) - t
        lat = u * u * a_lat + F.lit(2.0) * u * t * c_lat + t * t * b_lat
        lon = u * u * a_lon + F.lit(2.0) * u * t * c_lon + t * t * b_lon
        return F.array(lat, lon)

    return F.transform(F.sequence(F.lit(0), F.lit(steps)), point)


_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_LINESTRING = rf"(?i)^\s*LINESTRING\s*\(\s*({_NUMBER}\s+{_NUMBER}(?:\s*,\s*{_NUMBER}\s+{_NUMBER})*)\s*\)\s*$"
_POINT = rf"(?i)^\s*POINT\s*\(\s*({_NUMBER})\s+({_NUMBER})\s*\)\s*$"


def route_from_wkt(wkt: Column) -> Column:
    """``LINESTRING(lon lat, ...)`` text as ``array<struct<lon, lat>>``; null when not a line string."""
    body = F.regexp_extract(wkt, _LINESTRING, 1)
    pairs = F.split(body, r"\s*,\s*")
    points = F.transform(pairs, lambda p: F.struct(
        F.split(F.trim(p), r"\s+")[0].cast("double").alias("lon"),
        F.split(F.trim(p), r"\s+")[1].cast("double").alias("lat"),
    ))
    return F.when(F.length(body) > 0, points)


def point_from_wkt(wkt: Column) -> Column:
    """``POINT(lon lat)`` text as ``struct<lon, lat>``; null when not a point."""
    ok = wkt.rlike(_POINT)
    return F.when(ok, F.struct(F.regexp_extract(wkt, _POINT, 1).cast("double").alias("lon"),
                               F.regexp_extract(wkt, _POINT, 2).cast("double").alias("lat")))


def route_to_wkt(route: Column) -> Column:
    """``array<struct<lon, lat>>`` as ``LINESTRING(lon lat, ...)`` text."""
    parts = F.transform(route, lambda p: F.concat_ws(" ", p["lon"].cast("string"), p["lat"].cast("string")))
    return F.concat(F.lit("LINESTRING("), F.array_join(parts, ", "), F.lit(")"))
