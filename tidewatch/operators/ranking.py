"""Ranking of whole tables without funnelling them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import store
from tidewatch.session import new_run_dir

ROWS_BITS = 33  # monotonically_increasing_id: the row's place within its partition; the bits above are the partition


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1..N position in ``order`` (ties must be broken by ``order`` itself).

    A window without PARTITION BY would pull every row into one task. Instead the
    sorted rows are written once with an id that holds their partition and their
    place in it. Partition sizes and ranks both come from the written rows, so they
    always agree. The table of offsets has one row per partition.
    """
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id())
    written = store.write(placed, new_run_dir(df.sparkSession, "ranked_rows"))
    part = F.shiftright("_at", ROWS_BITS)
    sizes = written.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.col("_at").bitwiseAND((1 << ROWS_BITS) - 1)
    return written.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + place + 1).cast("int").alias(name), *df.columns
    )
