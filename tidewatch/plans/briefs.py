"""Brief jobs: build prompts from the current signals, call a model, ingest and audit replies."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import store
from tidewatch.catalog import DEFAULT_AS_OF, Tables
from tidewatch.operators import briefs, context
from tidewatch.session import new_run_dir
from tidewatch.stored import JobTables, append_quarantine


def incident_context(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The newest active incidents as ranked prompt lines."""
    return context.incident_context(spark, Tables(spark, tables_dir).cable_incidents, n)


def signal_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident, weather and news prompt lines by section."""
    t = Tables(spark, tables_dir)
    return context.signal_context(spark, t.cable_incidents, t.weather_samples, t.news_signals)


def brief_request_build(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        template: str = context.DEFAULT_TEMPLATE) -> DataFrame:
    """Write the brief prompt row (none when nothing is active) and return the written table."""
    t = Tables(spark, tables_dir)
    prompts = context.brief_request(spark, t.cable_incidents, t.weather_samples, t.news_signals, as_of, template)
    return store.write(prompts, new_run_dir(spark, "brief_requests"))


REPLY_COLUMNS = ["request_id", "model", "received_at", "response_text"]
REPLY_SCHEMA = "request_id string, model string, received_at timestamp, response_text string"


def generate_briefs(prompts: DataFrame, make_client: Callable[[], Callable[[str], str]], model: str) -> DataFrame:
    """Send each prompt to a hosted model and land the replies as model responses.

    ``make_client`` runs once per task on the executors and returns a function
    from prompt text to reply text (an HTTP client for the hosted model, with
    its own retries).  Prompts are sent in Arrow batches; a failed call lands
    an empty reply, which reply validation then rejects.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_client()
        for batch in batches:
            texts = []
            for prompt in batch["prompt"]:
                try:
                    texts.append(client(prompt) or "")
                except Exception:
                    texts.append("")
            yield pd.DataFrame({
                "request_id": batch["request_id"], "model": model,
                "received_at": pd.Timestamp.now(tz="UTC"), "response_text": texts,
            })

    return prompts.select("request_id", "prompt").mapInPandas(call, REPLY_SCHEMA)


Call = Callable[[DataFrame, int], DataFrame]


def answered_prompts(prompts: DataFrame, call: Call, attempts: int = 6) -> DataFrame:
    """Call a model on every prompt until it gives a usable brief, at most ``attempts`` times.

    ``call`` gets the prompts still open and the number of the attempt, and returns the
    replies: ``request_id``, ``model``, ``received_at`` and ``response_text`` (null when a call
    failed; no row when it went unanswered). Each round's replies are written before the next
    one starts, so a lost executor never repeats earlier calls.

    Returns one row per prompt: its usable reply, or else the last one there was, with
    ``attempts`` (the calls made), ``usable`` and ``errors`` (why the reply can't be used).
    """
    spark = prompts.sparkSession
    pending, done = prompts, []
    for attempt in range(1, attempts + 1):
        replies = briefs.decode_replies(call(pending, attempt)).select(*REPLY_COLUMNS, "valid", "errors", F.lit(attempt).alias("attempt"))
        done.append(store.write(replies, new_run_dir(spark, "model_calls")))
        pending = pending.join(done[-1].where("valid"), "request_id", "left_anti")
        if pending.isEmpty():
            break
    replies = functools.reduce(DataFrame.unionByName, done)
    best = store.latest_per_key(replies, "request_id", ["valid", "attempt", "received_at", "response_text"])
    made = F.when(F.col("valid"), F.col("attempt")).otherwise(F.lit(len(done)))
    return prompts.select("request_id", "created_at").join(best, "request_id", "left").select(
        "request_id", "created_at", *REPLY_COLUMNS[1:], made.cast("int").alias("attempts"), F.coalesce("valid", F.lit(False)).alias("usable"),
        F.coalesce("errors", F.array(F.lit("no_answer"))).alias("errors"),
    )


def brief_generation(spark: SparkSession, tables_dir: str, attempts: int = 6, stored: bool = False) -> DataFrame:
    """Get a brief for every waiting prompt, and land the usable replies as model responses.

    The answers come from ``model_exchanges``, a record of what the hosted model says to
    each call. ``answered_prompts`` takes a live client in the same place (see ``model_calls``).
    """
    t = JobTables(spark, tables_dir, stored)
    exchanges = t.model_exchanges.select(
        "request_id", "attempt", "model", F.col("answered_at").alias("received_at"),
        F.when(F.col("http_status").between(200, 299), F.col("response_text")).alias("response_text"),
    )
    recorded = lambda pending, attempt: pending.select("request_id").join(exchanges.where(F.col("attempt") == attempt), "request_id").select(*REPLY_COLUMNS)
    answered = store.write(answered_prompts(t.brief_prompts, recorded, attempts), new_run_dir(spark, "answered_prompts"))
    t.save("model_responses", answered.where("usable").select(*REPLY_COLUMNS), replaces=False)
    return answered


def model_calls(make_client: Callable[[], Callable[[str], str]], model: str) -> Call:
    """Calls to a live model for ``answered_prompts``; see ``generate_briefs`` for the client."""
    return lambda pending, attempt: generate_briefs(pending, make_client, model)


def ingest_replies(spark: SparkSession, replies: DataFrame, stored_briefs: DataFrame,
                   as_of: datetime = DEFAULT_AS_OF, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate replies, quarantine rejected ones, and upsert accepted briefs by brief id.

    Returns (accepted briefs with their request id, new brief table). When several
    replies carry one brief id, the latest is stored.
    """
    decoded = store.write(briefs.decode_replies(replies), new_run_dir(spark, "brief_replies"))
    append_quarantine(spark, briefs.rejected_replies(decoded, F.lit(as_of).cast("timestamp")))
    accepted = briefs.accepted_briefs(decoded)
    latest = store.latest_per_key(accepted, "brief_id", ["generated_at", "request_id"])
    new_state = store.replace_by_key(stored_briefs, latest.select(*briefs.BRIEF_COLUMNS), "brief_id")
    written = store.write(new_state, path or new_run_dir(spark, "risk_briefs"))
    return accepted, written


def brief_response_ingest(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          stored: bool = False) -> DataFrame:
    """Accept valid model replies as stored briefs (model id stamped), quarantine the rest."""
    t, path = JobTables(spark, tables_dir, stored), new_run_dir(spark, "risk_briefs")
    accepted, written = ingest_replies(spark, t.model_responses, t.risk_briefs, as_of, path)
    t.keep("risk_briefs", path, written)
    return accepted.select("request_id", *briefs.BRIEF_COLUMNS)


def latest_brief_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest brief's raw reply, stamped with the stored model id."""
    return briefs.latest_brief_audit(Tables(spark, tables_dir).risk_briefs)


def brief_actions(spark: SparkSession, tables_dir: str, brief_id: str | None = None) -> DataFrame:
    """Recommended actions of every brief (or one), in order, with defaults."""
    return briefs.brief_actions(Tables(spark, tables_dir).risk_briefs, brief_id)


# Reference SQL (DuckDB, tables registered under their names) stating what the
# action listing returns; the tests compare the job with it.

BRIEF_ACTIONS_SQL = """
SELECT brief_id, CAST(p.i AS INTEGER) AS position,
       COALESCE(recommended_actions[p.i].action, 'N/A') AS action,
       COALESCE(recommended_actions[p.i].priority, 'medium') AS priority,
       COALESCE(recommended_actions[p.i].rationale, '') AS rationale
FROM risk_briefs, LATERAL generate_series(1, len(recommended_actions)) AS p(i)
"""
