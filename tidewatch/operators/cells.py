"""Hexagonal risk cells.

The cell function is native Spark arithmetic: points go through the
equal-area cylindrical projection, then onto a pointy-top hexagonal grid in
axial coordinates with cube rounding.  Cells at resolution 3 cover about
12,400 km^2 and each finer level is seven times smaller.  Ids have the form
``<resolution>:<q>:<r>``; they are not H3 ids.  Cells that straddle the
antimeridian are cut there.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.catalog import DEFAULT_AS_OF, RISK_LEVELS
from tidewatch.functions.geo import EARTH_RADIUS_KM
from tidewatch.functions.scoring import severity_label

# Area of one cell at resolution 3 (km^2); each level divides it by 7.
CELL_AREA_RES3_KM2 = 12_400.0

# Risk level of an incident status inside a cell.
STATUS_LEVELS = {"cut": "critical", "under_repair": "high", "degraded": "medium"}


def hex_size_km(resolution: int) -> float:
    area = CELL_AREA_RES3_KM2 * 7.0 ** (3 - resolution)
    return math.sqrt(2.0 * area / (3.0 * math.sqrt(3.0)))


def hex_cell(lat: Column, lon: Column, resolution: int = 3) -> Column:
    """Cell id of a point as ``<resolution>:<q>:<r>``."""
    size = hex_size_km(resolution)
    x = F.radians(lon) * F.lit(EARTH_RADIUS_KM)
    y = F.sin(F.radians(lat)) * F.lit(EARTH_RADIUS_KM)
    q = (F.lit(math.sqrt(3.0) / 3.0) * x - F.lit(1.0 / 3.0) * y) / F.lit(size)
    r = (F.lit(2.0 / 3.0) * y) / F.lit(size)
    s = -q - r
    rq, rr, rs = F.round(q, 0), F.round(r, 0), F.round(s, 0)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    q_off = (dq > dr) & (dq > ds)
    fq = F.when(q_off, -rr - rs).otherwise(rq)
    fr = F.when(q_off, rr).when(dr > ds, -rq - rs).otherwise(rr)
    return F.format_string("%d:%d:%d", F.lit(resolution), fq.cast("bigint"), fr.cast("bigint"))


def _level_rank(status: Column) -> Column:
    expr = None
    for st, level in STATUS_LEVELS.items():
        rank = F.lit(RISK_LEVELS.index(level) + 1)
        expr = F.when(status == st, rank) if expr is None else expr.when(status == st, rank)
    return expr.otherwise(F.lit(1))


def risk_cells(incidents: DataFrame, resolution: int = 3, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Incidents of any status binned into cells: count, worst level, distinct cables.

    The cell anomaly score is fixed at 0: probes carry no position to place
    them in a cell.
    """
    binned = incidents.select(hex_cell(F.col("lat"), F.col("lon"), resolution).alias("cell_id"),
                              "cable_id", _level_rank(F.col("status")).alias("_rank"))
    return binned.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.max("_rank").alias("_max"),
        F.sort_array(F.collect_set("cable_id")).alias("affected_cable_ids"),
    ).select(
        "cell_id", F.lit(resolution).cast("tinyint").alias("resolution"), "incident_count",
        severity_label(F.col("_max")).alias("max_risk_level"),
        F.lit(0.0).alias("avg_anomaly_score"), "affected_cable_ids",
        F.lit(as_of).cast("timestamp").alias("computed_at"),
    )


def risk_cells_view(cells_table: DataFrame) -> DataFrame:
    """The columns a map reads from the cell table: cell, count, anomaly and worst level."""
    return cells_table.select("cell_id", "incident_count", "avg_anomaly_score", "max_risk_level")
