"""Assessments that put several tables side by side: paths at risk, brief grounding, vessel records, risk over time."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.dates import utc_date, utc_month
from tidewatch.functions.scoring import composite_score, latency_delta_pct, severity_weight, status_weight
from tidewatch.operators.latest import is_active

ROUTE = ["provider", "origin_region", "destination_region"]
BRIEF_LEVELS = {"low": 1, "medium": 2, "high": 3, "critical": 4}
EVIDENCE_LEVELS = {"cut": "critical", "under_repair": "high", "degraded": "medium"}  # any other status is low


def _rank(level: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in BRIEF_LEVELS.items() for x in pair]), level)


def brief_grounding(briefs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each brief against the incidents it cites.

    Cited ids match whatever their case. Incidents detected by the time of the brief
    are its evidence. Lists are sorted, distinct and never null.
    """
    cited = briefs.select("brief_id", "generated_at", F.explode(F.array_distinct(
        F.transform(F.filter("related_incident_ids", lambda i: i.isNotNull()), F.lower))).alias("id"))
    known = incidents.select(F.lower("incident_id").alias("id"), F.col("zone").alias("z"), "status", "detected_at", F.lit(True).alias("known"))
    seen = F.col("detected_at") <= F.col("generated_at")
    level = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for p in EVIDENCE_LEVELS.items() for x in p]), F.col("status")), F.lit("low"))
    facts = cited.join(known, "id", "left").groupBy("brief_id").agg(
        F.collect_set(F.when(F.col("known").isNull(), F.col("id"))).alias("unknown"),
        F.collect_set(F.when(F.col("detected_at") > F.col("generated_at"), F.col("id"))).alias("later"),
        F.collect_set(F.when(seen, F.col("z"))).alias("zones"),
        F.collect_set(F.when(seen & is_active(F.col("status")), F.col("z"))).alias("faulty"),
        F.max(F.when(seen, _rank(level))).alias("worst"),
    )
    joined = briefs.select("brief_id", "risk_level", "affected_zones").join(facts, "brief_id", "left")
    listed = lambda c: F.array_sort(F.coalesce(c, F.array().cast("array<string>")))
    named = F.array_distinct(F.filter(F.coalesce("affected_zones", F.array().cast("array<string>")), lambda z: z.isNotNull()))
    worst = F.element_at(F.array(*[F.lit(x) for x in BRIEF_LEVELS]), F.col("worst"))
    return joined.select(
        "brief_id", listed(F.col("unknown")).alias("unknown_ids"), listed(F.col("later")).alias("later_ids"),
        listed(F.array_except(named, listed(F.col("zones")))).alias("unsupported_zones"),
        listed(F.array_except(listed(F.col("faulty")), named)).alias("missed_zones"),
        F.when(F.col("worst").isNotNull(), worst).alias("evidence_level"),
        F.coalesce(_rank(F.col("risk_level")) < F.col("worst"), F.lit(False)).alias("understated"),
    )


def region_path_risk(regions: DataFrame, traces: DataFrame, statuses: DataFrame, scores: DataFrame) -> DataFrame:
    """Cloud regions with the share of their current paths that cross a faulty cable.

    The current path of a route is its newest trace. ``statuses`` has the latest
    status of each listed cable; cables that are not listed are not faulty.
    """
    current = traces.groupBy(*ROUTE).agg(F.max_by("cable_ids", F.struct("traced_at", "trace_id")).alias("cable_ids"))
    faulty = statuses.where(is_active(F.col("status"))).select("cable_id").join(scores.select("cable_id", "composite_score"), "cable_id", "left")
    crossed = current.select(*ROUTE, F.explode(F.array_distinct("cable_ids")).alias("cable_id")).join(faulty, "cable_id")
    origin = ["provider", "origin_region"]
    routes = current.groupBy(*origin).agg(F.count("*").alias("routes"))
    broken = crossed.groupBy(*origin).agg(
        F.countDistinct("destination_region").alias("broken_routes"), F.array_sort(F.collect_set("cable_id")).alias("faulty_cable_ids"),
        F.max("composite_score").alias("max_composite_score"),
    )
    named = regions.select("region_id", "provider", F.col("region_code").alias("origin_region"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return named.join(routes, origin, "left").join(broken, origin, "left").select(
        "region_id", "provider", count("routes").alias("routes"), count("broken_routes").alias("broken_routes"),
        F.coalesce(F.col("broken_routes") / F.col("routes"), F.lit(0.0)).alias("broken_share"),
        F.coalesce("faulty_cable_ids", F.array().cast("array<string>")).alias("faulty_cable_ids"),
        F.coalesce("max_composite_score", F.lit(0.0)).alias("max_composite_score"),
    )


def vessel_fault_record(near: DataFrame, positions: DataFrame) -> DataFrame:
    """Vessels seen near faults, weighed against the days on which each was seen anywhere.

    ``near`` has a row per incident and vessel, with the incident's ``cable_id`` and ``detected_at``.
    """
    faults = near.groupBy("mmsi").agg(
        F.count("*").alias("faults"), F.countDistinct("cable_id").alias("cables"), F.min("distance_to_fault_km").alias("closest_km"),
        F.min("detected_at").alias("first_fault_at"), F.max("detected_at").alias("last_fault_at"),
    )
    days = positions.groupBy("mmsi", utc_date(F.col("observed_at")).alias("day")).agg(
        F.max("flag_state").alias("flag_state"), F.bool_or("is_flagged_shadow_fleet").alias("flagged")
    )
    seen = days.groupBy("mmsi").agg(
        F.count("*").alias("days_seen"), F.max("flag_state").alias("flag_state"), F.coalesce(F.bool_or("flagged"), F.lit(False)).alias("is_flagged_shadow_fleet")
    )
    return faults.join(seen, "mmsi").select(
        "mmsi", "flag_state", "is_flagged_shadow_fleet", "faults", "cables", "closest_km", "first_fault_at", "last_fault_at", "days_seen",
        (F.col("faults") / F.col("days_seen")).alias("faults_per_day"),
    )


def cable_risk_by_month(
    cables: DataFrame, incidents: DataFrame, weather: DataFrame, news: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """The composite score of every cable in every month, from that month's signals alone, and its change."""
    month = lambda c: utc_month(F.col(c)).alias("month")
    faults = incidents.groupBy("cable_id", month("detected_at")).agg(F.max(status_weight(F.col("status"))).alias("i"))
    storms = weather.groupBy("zone", month("sampled_at")).agg(F.max("weather_fault_probability").cast("double").alias("w"))
    headlines = news.groupBy("zone", month("published_at")).agg(F.max(severity_weight(F.col("severity"))).alias("n"))
    months = F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))).alias("month")
    score = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    scored = (
        cables.select("cable_id", "zone", months).join(faults, ["cable_id", "month"], "left")
        .join(storms, ["zone", "month"], "left").join(headlines, ["zone", "month"], "left")
        .select("cable_id", "month", score("i").alias("incident_score"), score("w").alias("weather_score"), score("n").alias("news_score"),
                composite_score(score("i"), score("w"), score("n")).alias("composite_score"))
    )
    change = F.col("composite_score") - F.lag("composite_score").over(Window.partitionBy("cable_id").orderBy("month"))
    return scored.withColumn("change", F.when(F.abs(change) < 1e-9, F.lit(0.0)).otherwise(change))


def crossed_cables(probes: DataFrame, traces: DataFrame) -> DataFrame:
    """Probes with ``cable_ids``: the newest trace of their route that is not later than the probe.

    An as-of join. Probes and traces of a route meet per UTC month; each month also
    gets the last trace before it. So a busy route is spread over its months, and
    only one row per route and month is ever ordered across months.
    """
    key = [*ROUTE, "month"]
    entry = F.struct("traced_at", "trace_id", "cable_ids")
    dated = traces.select(*ROUTE, utc_month(F.col("traced_at")).alias("month"), entry.alias("trace"))
    ends = dated.groupBy(*key).agg(F.max_by("trace", F.struct("trace.traced_at", "trace.trace_id")).alias("trace"))
    asked = probes.withColumn("month", utc_month(F.col("sampled_at")))
    months = asked.select(*key).distinct().join(ends, key, "full")
    earlier = Window.partitionBy(*ROUTE).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select(*key, F.last("trace", ignorenulls=True).over(earlier).alias("trace")).where("trace IS NOT NULL")
    row = F.struct(*probes.columns)
    at = lambda t: t.select(*key, F.col("trace.traced_at").alias("at"), F.lit(0).alias("kind"), F.col("trace.trace_id").alias("n"), "trace",
                            F.lit(None).cast(probes.select(row.alias("p")).schema["p"].dataType).alias("probe"))
    wanted = asked.select(*key, F.col("sampled_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("n"),
                          F.lit(None).cast(carried.schema["trace"].dataType).alias("trace"), row.alias("probe"))
    so_far = Window.partitionBy(*key).orderBy("at", "kind", "n").rowsBetween(Window.unboundedPreceding, 0)
    both = at(dated).unionByName(at(carried)).unionByName(wanted)
    met = both.withColumn("last", F.last("trace", ignorenulls=True).over(so_far)).where("kind = 1 AND last IS NOT NULL")
    return met.select("probe.*", F.col("last.cable_ids").alias("cable_ids"))


def cable_path_anomaly(cables: DataFrame, latency: DataFrame, traces: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Latency anomaly of every cable from the recent probes that crossed it; exact repeats of a probe count once."""
    recent = latency.where(F.col("sampled_at").between(F.lit(as_of - timedelta(days=days)), F.lit(as_of))).distinct()
    crossed = crossed_cables(recent, traces).withColumn("cable_id", F.explode(F.array_distinct("cable_ids")))
    delta = latency_delta_pct(F.col("latency_ms"), F.col("baseline_latency_ms"))
    measured = crossed.groupBy("cable_id").agg(
        F.count("*").alias("probes"), F.countDistinct("provider", "origin_region").alias("origin_regions"),
        F.avg("anomaly_score").alias("mean_anomaly"), F.max("anomaly_score").alias("max_anomaly"), F.avg(delta).alias("mean_delta_pct"),
    )
    kinds = {"probes": "bigint", "origin_regions": "bigint"}
    return cables.select("cable_id").join(measured, "cable_id", "left").select(
        "cable_id", *(F.coalesce(F.col(c), F.lit(0)).cast(kinds.get(c, "double")).alias(c) for c in measured.columns[1:])
    )


def with_cell_anomaly(cells: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Risk cells with the mean anomaly of their affected cables, 0 where none was measured."""
    measured = anomalies.where("probes > 0").select("cable_id", "mean_anomaly")
    means = cells.select("cell_id", F.explode("affected_cable_ids").alias("cable_id")).join(measured, "cable_id").groupBy("cell_id").agg(
        F.avg("mean_anomaly").alias("_mean")
    )
    return cells.join(means, "cell_id", "left").withColumn("avg_anomaly_score", F.coalesce("_mean", F.lit(0.0))).select(*cells.columns)
