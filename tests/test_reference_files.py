import json

from pyspark.sql import functions as F

from tidewatch.functions.geo import point_from_wkt, route_from_wkt, route_to_wkt
from tidewatch.sources.reference import read_reference


def test_wkt_round_trip(spark):
    df = spark.createDataFrame([("LINESTRING(43.5 12.6, 32.5 30.0, -179.5 -0.25)",), ("linestring ( 1 2 , 3 4 )",),
                                ("POINT(1 2)",), ("LINESTRING()",), (None,)], "w string")
    rows = df.select(route_from_wkt(F.col("w")).alias("r"), point_from_wkt(F.col("w")).alias("p")).collect()
    assert [tuple(p) for p in rows[0]["r"]] == [(43.5, 12.6), (32.5, 30.0), (-179.5, -0.25)]
    assert [tuple(p) for p in rows[1]["r"]] == [(1.0, 2.0), (3.0, 4.0)]
    assert rows[2]["r"] is None and tuple(rows[2]["p"]) == (1.0, 2.0)
    assert rows[3]["r"] is None and rows[4]["r"] is None
    back = df.limit(1).select(route_from_wkt(F.col("w")).alias("r")).select(
        route_from_wkt(route_to_wkt(F.col("r"))).alias("again"), F.col("r")).first()
    assert back["again"] == back["r"]


def test_read_reference_seeds(spark, scratch_dir):
    csv_path = f"{scratch_dir}/cables.csv"
    with open(csv_path, "w") as f:
        f.write("cable_id,cable_name,owner_consortium,rfs_year,capacity_tbps,length_km,route_wkt,zone,"
                "hyperscaler_owned,metadata,updated_at\n")
        f.write('reef-nine,Reef Nine,,2011,36,4100,"LINESTRING(43.5 12.6, 32.5 30.0)",red_sea_bab_el_mandeb,,,'
                "2026-01-01T00:00:00Z\n")
    cables = read_reference(spark, "cable_systems", csv_path, "csv").collect()
    assert len(cables) == 1 and cables[0]["hyperscaler_owned"] is False
    assert [tuple(p) for p in cables[0]["route"]] == [(43.5, 12.6), (32.5, 30.0)]
    json_path = f"{scratch_dir}/regions.json"
    with open(json_path, "w") as f:
        f.write(json.dumps({"region_id": "aws:x", "provider": "aws", "region_code": "x", "lat": 1.0, "lon": 2.0}) + "\n")
    regions = read_reference(spark, "cloud_regions", json_path, "json").collect()
    assert regions[0]["tier"] == "standard" and regions[0]["display_name"] is None
