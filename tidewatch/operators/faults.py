"""Incidents seen as physical faults: reports of the same one merged, and each held against measured latency."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import store
from tidewatch.functions.dates import utc_month
from tidewatch.functions.geo import chord_for_km, haversine_km, unit_vector
from tidewatch.functions.scoring import latency_delta_pct
from tidewatch.operators.assessments import ROUTE
from tidewatch.operators.latest import is_active
from tidewatch.operators.links import linked_groups
from tidewatch.session import new_run_dir

DAY_MICROS = 86_400_000_000
REACH = 2  # linked incidents lie at most this many small cubes apart along each axis
BLOCK = {"t": 4, "x": 8, "y": 8, "z": 8}  # small cells per side of the blocks in which they meet


def merged_reports(incidents: DataFrame, radius_km: float = 50.0, days: int = 14) -> DataFrame:
    """The fault each incident report belongs to.

    Two reports are linked if they name the same cable, lie within ``radius_km`` and were
    detected at most ``days`` apart; a fault is everything connected by such links.

    Reports of one cable are put into cells so small that all reports in a cell are
    linked with each other. So only cells have to be linked: their number follows from
    the length of the cable and the time covered, not from how often a fault is
    reported. Cells close to each other are held together by their first and last report.
    Only for pairs of larger cells that this leaves apart is every report compared.
    """
    chord = chord_for_km(radius_km)
    edge = max(chord, 1e-9) / sqrt(3) * (1 - 1e-9)
    cube = [F.floor(c / F.lit(edge)).cast("long").alias(n) for c, n in zip(unit_vector(F.col("lat"), F.col("lon")), "xyz", strict=True)]
    place = F.struct(F.floor(F.unix_micros("detected_at") / F.lit(max(days, 1e-9) * DAY_MICROS)).cast("long").alias("t"), *cube)
    point = F.struct("detected_at", "incident_id", "lat", "lon")
    reports = incidents.select("incident_id", "cable_id", "lat", "lon", "detected_at", "status", "reported_by", place.alias("cell"))
    cells = store.write(
        reports.groupBy("cable_id", "cell").agg(
            F.min("incident_id").alias("node"), F.count("*").alias("size"), F.array(F.min(point), F.max(point)).alias("ends")
        ),
        new_run_dir(incidents.sparkSession, "fault_cells"),
    )

    def linked(a: Column, b: Column) -> Column:
        apart = F.abs(F.unix_micros(a["detected_at"]) - F.unix_micros(b["detected_at"]))
        return (apart <= days * DAY_MICROS) & (haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]) <= radius_km)

    near = _close_cells(cells).withColumn("linked", F.exists("a_ends", lambda a: F.exists("b_ends", lambda b: linked(a, b))))
    near = store.write(near.drop("a_ends", "b_ends"), new_run_dir(incidents.sparkSession, "fault_cell_pairs"))
    sure = near.where("linked").select("a", "b")
    open_pairs = near.where("NOT linked AND (a_size > 2 OR b_size > 2)")
    if not open_pairs.isEmpty():
        groups = linked_groups(sure)
        of = lambda c: groups.select(F.col("node").alias(c), F.col("group").alias(f"{c}_group"))
        apart = open_pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").where(
            F.coalesce("a_group", "a") != F.coalesce("b_group", "b")
        )
        members = lambda c: reports.select("cable_id", F.col("cell").alias(f"{c}_cell"), F.struct("detected_at", "lat", "lon").alias(f"{c}_report"))
        met = apart.join(members("a"), ["cable_id", "a_cell"]).join(members("b"), ["cable_id", "b_cell"])
        sure = sure.unionByName(met.where(linked(F.col("a_report"), F.col("b_report"))).select("a", "b").distinct())
    named = cells.join(linked_groups(sure), "node", "left").select("cable_id", "cell", F.coalesce("group", "node").alias("fault_id"))
    placed = reports.join(named, ["cable_id", "cell"])
    faults = placed.groupBy("fault_id").agg(
        F.count("*").alias("reports"), F.countDistinct("reported_by").alias("reporters"), F.min("detected_at").alias("first_detected_at"),
        F.max_by("status", F.struct("detected_at", "incident_id")).alias("latest_status"),
    )
    return placed.select("incident_id", "fault_id").join(faults, "fault_id").select("incident_id", *faults.columns)


def _close_cells(cells: DataFrame) -> DataFrame:
    """Pairs of cells of one cable that may hold linked reports, each pair once.

    One side is repeated for every block it reaches into. That side is many times larger
    than its files suggest, so the join is told not to send either side to every executor.
    """
    reach = {"t": 1, "x": REACH, "y": REACH, "z": REACH}
    block = lambda n, step=0: F.floor((F.col(f"cell.{n}") + step) / BLOCK[n]).cast("long")
    side = lambda c: [F.col("node").alias(c), F.col("size").alias(f"{c}_size"), F.col("ends").alias(f"{c}_ends"), F.col("cell").alias(f"{c}_cell")]
    one = cells.select("cable_id", *side("a"), *[block(n).alias(n) for n in BLOCK])
    other = cells
    for n in BLOCK:
        other = other.withColumn(n, F.explode(F.array_distinct(F.array(block(n, -reach[n]), block(n, reach[n])))))
    other = other.select("cable_id", *side("b"), *BLOCK)
    within = F.lit(True)
    for n in BLOCK:
        within = within & (F.abs(F.col(f"a_cell.{n}") - F.col(f"b_cell.{n}")) <= reach[n])
    return one.hint("merge").join(other, ["cable_id", *BLOCK]).where("a_cell < b_cell").where(within).drop(*BLOCK)


def cable_routes_over_time(traces: DataFrame) -> DataFrame:
    """For each trace and each cable it crossed, from when until when it was the newest trace of its route.

    Traces follow each other within a month; the last one of a month ends with the first
    one of the next month that has any. So a busy route is spread over its months.
    """
    dated = traces.select(*ROUTE, "trace_id", "traced_at", "cable_ids", utc_month(F.col("traced_at")).alias("month"))
    months = dated.groupBy(*ROUTE, "month").agg(F.min("traced_at").alias("first"))
    following = F.lead("first").over(Window.partitionBy(*ROUTE).orderBy("month"))
    next_month = months.select(*ROUTE, "month", following.alias("next"))
    in_month = F.lead("traced_at").over(Window.partitionBy(*ROUTE, "month").orderBy("traced_at", "trace_id"))
    spans = dated.withColumn("until", in_month).join(next_month, [*ROUTE, "month"])
    return spans.select(*ROUTE, F.explode(F.array_distinct("cable_ids")).alias("cable_id"), F.col("traced_at").alias("since"),
                        F.coalesce("until", "next").alias("until"))


def routes_at_detection(faults: DataFrame, traces: DataFrame, bucket_days: int = 30) -> DataFrame:
    """The routes that crossed each fault's cable when it was detected, by the newest trace of each route."""
    bucket = lambda c: F.floor(F.unix_micros(c) / F.lit(bucket_days * DAY_MICROS)).cast("long")
    last = faults.agg(F.max("detected_at").alias("latest"))
    spans = cable_routes_over_time(traces).crossJoin(F.broadcast(last)).where("since <= latest")  # one row
    end = F.least(F.coalesce("until", "latest"), F.col("latest"))
    spread = spans.withColumn("bucket", F.explode(F.sequence(bucket("since"), bucket(end))))
    asked = faults.select("incident_id", "cable_id", "detected_at", bucket("detected_at").alias("bucket"))
    met = asked.join(spread, ["cable_id", "bucket"]).where("detected_at >= since AND (until IS NULL OR detected_at < until)")
    return met.select("incident_id", "detected_at", *ROUTE)


def probes_around(routes: DataFrame, probes: DataFrame, days: int) -> DataFrame:
    """Number and summed change of the probes on the ``routes`` of each fault, within ``days`` before and after its detection.

    Time is cut into periods of ``days``. Each side of a fault then is the end of one period
    and the start of the next, cut at the same place. So every period of a route is summed up
    on its own, in order, with the faults that cut it, and each probe is shuffled once.
    Changes are summed as decimals, so that the difference of two totals is exact.
    """
    span = days * DAY_MICROS
    key, marked = [*ROUTE, "period"], ["incident_id", "step"]
    at = F.unix_micros("detected_at") + F.col("step") * span
    marks = routes.withColumn("step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).select(*ROUTE, *marked, at.alias("at"))
    rows = probes.withColumn("at", F.unix_micros("sampled_at")).drop("sampled_at").unionByName(marks, allowMissingColumns=True)
    rows = rows.withColumn("period", F.col("at") - F.pmod("at", F.lit(span))).repartition(*key)
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))  # exact repeats of a probe count once
    delta = latency_delta_pct(F.col("latency_ms"), F.col("baseline_latency_ms")).cast("decimal(28,12)")
    is_probe = F.col("step").isNull()
    rows = rows.select(*key, *marked, "at", "copies", is_probe.cast("int").alias("n"), F.when(is_probe, delta).otherwise(0).alias("delta"))
    period = Window.partitionBy(*key)
    so_far = period.orderBy("at", "n").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(c).over(w).alias(f"{c}_{name}") for c in ("n", "delta") for w, name in ((so_far, "start"), (period, "all"))]
    cut = rows.select(*marked, "copies", *sums).where("step IS NOT NULL AND n_all > 0")

    def side(c: str, first: int) -> Column:
        start, end = F.col(f"{c}_start"), F.col(f"{c}_all") - F.col(f"{c}_start")
        part = F.when(F.col("step") == first, end).when(F.col("step") == first + 1, start)
        kinds = ("long", "long") if c == "n" else ("decimal(28,12)", "decimal(9,0)")  # their product keeps all twelve places
        return F.sum(part.cast(kinds[0]) * F.col("copies").cast(kinds[1]))

    return cut.groupBy("incident_id").agg(*(side(c, first).alias(f"{c}_{name}") for c in ("n", "delta") for first, name in ((-1, "before"), (0, "after"))))


def latency_confirmation(incidents: DataFrame, traces: DataFrame, latency: DataFrame, days: int = 7) -> DataFrame:
    """For every active fault, the latency of the routes that used its cable, before and after its detection.

    Exact repeats of a probe count once. Each side lasts ``days``; the instant of
    detection belongs to the side after it.
    """
    faults = incidents.where(is_active(F.col("status"))).select("incident_id", "cable_id", "detected_at")
    # A busy cable's faults have many routes each, so these carry a short number instead of the id.
    numbers = faults.select("incident_id").distinct().withColumn("number", F.monotonically_increasing_id())
    numbers = store.write(numbers, new_run_dir(incidents.sparkSession, "fault_numbers"))
    numbered = faults.join(numbers, "incident_id").select(F.col("number").alias("incident_id"), "cable_id", "detected_at")
    routes = store.write(routes_at_detection(numbered, traces), new_run_dir(incidents.sparkSession, "fault_routes"))
    used = routes.groupBy("incident_id").agg(F.count("*").alias("routes"))
    measured = used.join(probes_around(routes, latency, days), "incident_id", "left").withColumnRenamed("incident_id", "number")
    measured = measured.join(numbers, "number").drop("number")
    mean = lambda side: F.when(F.col(f"n_{side}") > 0, F.col(f"delta_{side}").cast("double") / F.col(f"n_{side}")).alias(f"delta_{side}")
    count = lambda c, name: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(name)
    found = faults.join(measured, "incident_id", "left").select(
        "incident_id", "cable_id", count("routes", "routes"), count("n_before", "probes_before"), count("n_after", "probes_after"),
        mean("before"), mean("after"),
    )
    return found.withColumn("shift_pct", F.col("delta_after") - F.col("delta_before"))
