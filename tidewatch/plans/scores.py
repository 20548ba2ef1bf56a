"""Jobs that score cables and check the scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewatch.catalog import DEFAULT_AS_OF, Tables
from tidewatch.operators import scoring
from tidewatch.stored import JobTables, publish_counted


def _scores(t: Tables, as_of: datetime) -> DataFrame:
    return scoring.cable_risk_scores(
        t.cable_systems, t.cable_incidents, t.weather_samples, t.news_signals, as_of=as_of
    )


def refresh_cable_scores(spark: SparkSession, scores: DataFrame, stored: bool = False) -> tuple[DataFrame, int]:
    """Rebuild the cable score table from ``scores``; return the written table and its row count.

    With ``stored``, later runs that build on each other find it as ``cable_risk_scores``.
    """
    return publish_counted(spark, "cable_risk_scores", scores, stored)


def cable_risk_refresh(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, stored: bool = False) -> DataFrame:
    """Fuse incidents, zone weather and zone news into one composite score per listed cable,
    rebuild the score table, and return it."""
    written, _ = refresh_cable_scores(spark, _scores(JobTables(spark, tables_dir, stored), as_of), stored)
    return written


def incident_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest status weight per cable id found among the incidents."""
    return scoring.incident_score(Tables(spark, tables_dir).cable_incidents)


def zone_weather_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time worst weather probability per zone and whether repairs were ever delayed."""
    return scoring.zone_weather_score(Tables(spark, tables_dir).weather_samples)


def zone_news_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest headline severity weight per zone with its label."""
    return scoring.zone_news_score(Tables(spark, tables_dir).news_signals)


def ranked_cable_scores(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """All cable scores, worst first, with their rank."""
    return scoring.rank_cable_scores(_scores(Tables(spark, tables_dir), as_of))


def score_range_check(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every (cable, score) outside the unit interval; empty on sound inputs."""
    return scoring.score_range_violations(_scores(Tables(spark, tables_dir), as_of))


# Reference SQL (DuckDB, tables registered under their names) stating what the
# jobs above return; the tests compare the jobs with it.

_STATUS_WEIGHT = ("CASE status WHEN 'cut' THEN 1.0 WHEN 'under_repair' THEN 0.7 "
                  "WHEN 'degraded' THEN 0.4 ELSE 0.0 END")
_NEWS_WEIGHT = ("CASE severity WHEN 'critical' THEN 1.0 WHEN 'high' THEN 0.75 WHEN 'medium' THEN 0.45 "
                "WHEN 'low' THEN 0.15 ELSE 0.0 END")
_NEWS_RANK = "CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 WHEN 'critical' THEN 4 END"
_RANK_LABEL = "CASE {r} WHEN 1 THEN 'low' WHEN 2 THEN 'medium' WHEN 3 THEN 'high' WHEN 4 THEN 'critical' END"

INCIDENT_SCORE_SQL = f"""
SELECT cable_id, CAST(MAX({_STATUS_WEIGHT}) AS DOUBLE) AS incident_score
FROM cable_incidents GROUP BY cable_id
"""

ZONE_WEATHER_SCORE_SQL = """
SELECT zone, CAST(MAX(weather_fault_probability) AS DOUBLE) AS weather_score,
       COALESCE(BOOL_OR(repair_vessel_delayed), false) AS repair_delayed
FROM weather_samples GROUP BY zone
"""

ZONE_NEWS_SCORE_SQL = f"""
SELECT zone, CAST(MAX({_NEWS_WEIGHT}) AS DOUBLE) AS news_score,
       {_RANK_LABEL.format(r=f"MAX({_NEWS_RANK})")} AS max_news_severity
FROM news_signals GROUP BY zone
"""

CABLE_RISK_SCORES_SQL = f"""
WITH inc AS (SELECT cable_id, CAST(MAX({_STATUS_WEIGHT}) AS DOUBLE) AS s FROM cable_incidents GROUP BY cable_id),
wz AS (SELECT zone, CAST(MAX(weather_fault_probability) AS DOUBLE) AS s, BOOL_OR(repair_vessel_delayed) AS d
       FROM weather_samples GROUP BY zone),
nz AS (SELECT zone, CAST(MAX({_NEWS_WEIGHT}) AS DOUBLE) AS s, MAX({_NEWS_RANK}) AS r FROM news_signals GROUP BY zone)
SELECT c.cable_id, c.zone,
       COALESCE(inc.s, 0.0) AS incident_score, COALESCE(wz.s, 0.0) AS weather_score, COALESCE(nz.s, 0.0) AS news_score,
       LEAST(CAST(1.0 AS DOUBLE), CAST(0.5 AS DOUBLE) * COALESCE(inc.s, 0.0) + CAST(0.3 AS DOUBLE) * COALESCE(wz.s, 0.0)
             + CAST(0.4 AS DOUBLE) * COALESCE(nz.s, 0.0)) AS composite_score,
       {_RANK_LABEL.format(r="nz.r")} AS max_news_severity,
       COALESCE(wz.d, false) AS repair_delayed,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS computed_at
FROM cable_systems c LEFT JOIN inc ON inc.cable_id = c.cable_id
LEFT JOIN wz ON wz.zone = c.zone LEFT JOIN nz ON nz.zone = c.zone
"""

RANKED_CABLE_SCORES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY composite_score DESC, cable_id) AS INTEGER) AS rank, *
FROM ({CABLE_RISK_SCORES_SQL}) s
"""

SCORE_RANGE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT cable_id, '{n}' AS score_name, {n} AS score_value FROM ({CABLE_RISK_SCORES_SQL}) s "
    f"WHERE {n} IS NULL OR isnan({n}) OR {n} < 0 OR {n} > 1"
    for n in ("incident_score", "weather_score", "news_score", "composite_score")
)
