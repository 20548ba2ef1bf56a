"""Published score and cell tables, rebuilt only where a batch of incidents changed something."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch import store
from tidewatch.catalog import DEFAULT_AS_OF
from tidewatch.operators import cells, scoring
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.plans.geo import refresh_risk_cells
from tidewatch.plans.scores import refresh_cable_scores
from tidewatch.session import new_run_dir
from tidewatch.stored import JobTables, current_parts

SIGNAL_COLUMNS = ["incident_id", "cable_id", "status", "lat", "lon"]


def _part(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return rows.join(broadcast_if_small(keys), keys.columns, how).select(*rows.columns)


def changed_scores(previous: DataFrame, cables: DataFrame, incidents: DataFrame, touched: DataFrame, weather: DataFrame, news: DataFrame,
                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The score table after incidents of the ``touched`` cables changed; equal to a full rebuild.

    Weather and news must be those of ``previous``. Cables that are new or changed
    their zone are scored anew, and those no longer listed leave the table.
    """
    listed = cables.select("cable_id", "zone")
    same = previous.join(listed.withColumnRenamed("zone", "_zone"), "cable_id").where(F.col("zone").eqNullSafe(F.col("_zone"))).select(*previous.columns)
    kept = store.write(_part(same, touched, "left_anti"), new_run_dir(previous.sparkSession, "kept_scores"))
    anew = cables.join(kept.select("cable_id"), "cable_id", "left_anti")
    fresh = scoring.cable_risk_scores(anew, _part(incidents, anew.select("cable_id"), "left_semi"), weather, news, as_of)
    return kept.withColumn("computed_at", F.lit(as_of).cast("timestamp")).unionByName(fresh)


def changed_cells(previous: DataFrame, incidents: DataFrame, touched: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The cell table after incidents in the ``touched`` cells changed; equal to a full rebuild."""
    placed = incidents.withColumn("cell_id", cells.hex_cell(F.col("lat"), F.col("lon")))
    fresh = cells.risk_cells(_part(placed, touched, "left_semi"), as_of=as_of)
    return _part(previous, touched, "left_anti").withColumn("computed_at", F.lit(as_of).cast("timestamp")).unionByName(fresh)


def refresh_snapshots(t: JobTables, before: DataFrame, batch: DataFrame, state: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> None:
    """Bring the score and cell tables up to ``state``, which is ``before`` with the rows of ``batch`` in place.

    When runs build on each other and an earlier one has published both tables, only the
    cables and cells are rebuilt that an incident of the batch is in, or was in before.
    """
    spark = t.spark
    state = store.write(state.select(*SIGNAL_COLUMNS), new_run_dir(spark, "incident_signals"))  # merged once for both tables
    if not (t.stored and current_parts(spark, "cable_risk_scores") and current_parts(spark, "risk_cells")):
        refresh_risk_cells(spark, state, as_of=as_of, stored=t.stored)
        refresh_cable_scores(spark, scoring.cable_risk_scores(t.cable_systems, state, t.weather_samples, t.news_signals, as_of), t.stored)
        return
    replaced = _part(before.select(*SIGNAL_COLUMNS), batch.select("incident_id"), "left_semi")
    moved = store.write(replaced.unionByName(batch.select(*SIGNAL_COLUMNS)), new_run_dir(spark, "changed_incidents"))
    touched_cells = moved.select(cells.hex_cell(F.col("lat"), F.col("lon")).alias("cell_id")).distinct()
    t.save("risk_cells", changed_cells(t.risk_cells, state, touched_cells, as_of))
    t.save("cable_risk_scores", changed_scores(t.cable_risk_scores, t.cable_systems, state, moved.select("cable_id").distinct(),
                                               t.weather_samples, t.news_signals, as_of))
