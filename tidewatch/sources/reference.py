"""Reference seed files: cloud regions, cable systems and landing stations.

Seeds are read with their fixed schema, never inferred.  JSON and Parquet
seeds carry the route as a list of points; CSV seeds carry it as WKT text in
a ``route_wkt`` column, converted here.  Defaults of the stored tables are
applied: a missing tier is ``standard`` and a missing hyperscaler flag is
false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.catalog import SCHEMAS, column_names
from tidewatch.functions.geo import route_from_wkt

REFERENCE_TABLES = ("cloud_regions", "cable_systems", "landing_stations")


def _csv_schema(name: str) -> str:
    if name == "cable_systems":
        return SCHEMAS[name].replace("route array<struct<lon:double,lat:double>>", "route_wkt string")
    return SCHEMAS[name]


def read_reference(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one reference table from ``path`` in ``fmt`` (parquet, json or csv with a header)."""
    if name not in REFERENCE_TABLES:
        raise ValueError(f"not a reference table: {name}")
    if fmt == "csv":
        df = spark.read.schema(_csv_schema(name)).option("header", "true").option("mode", "PERMISSIVE").csv(path)
        if name == "cable_systems":
            df = df.withColumn("route", route_from_wkt(F.col("route_wkt"))).drop("route_wkt")
    elif fmt in ("json", "parquet"):
        df = spark.read.schema(SCHEMAS[name]).format(fmt).load(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")
    if name == "cloud_regions":
        df = df.withColumn("tier", F.coalesce(F.col("tier"), F.lit("standard")))
    if name == "cable_systems":
        df = df.withColumn("hyperscaler_owned", F.coalesce(F.col("hyperscaler_owned"), F.lit(False)))
    return df.select(*column_names(name))
