"""Turn a table of raw documents into a training mix.

Five stages run one after the other, each over everything its predecessor kept:
low-quality documents go, lines that many documents share are removed, one
document of every group of near duplicates stays, documents that hold benchmark
items go, and the rest is mixed to target weights by source. ``tables_dir`` also
holds ``labels`` and ``benchmark``. Every stage writes its result before the next
one reads it, so a lost executor never costs more than the current stage.

Null and empty texts, rows without an id and empty tables pass through all stages.
Columns of any other name are carried along as they are; only ``copies`` is the mix's own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.decontaminate import drop_leaked
from tidewatch.llm.frames import read_table, saved
from tidewatch.llm.line_dedup import drop_repeated_lines
from tidewatch.llm.mixing import mixed_documents
from tidewatch.llm.near_dedup import near_duplicates
from tidewatch.llm.quality import score_quality
from tidewatch.operators.joins import broadcast_if_small

LEAST_QUALITY = 0.3


def with_own_columns(documents: DataFrame, names: set[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` makes of the documents, in their columns; those named like columns it adds are out of its way meanwhile."""
    aside = {c: f"given {c}" for c in documents.columns if c.lower() in names}
    back = {given: c for c, given in aside.items()}
    made = stage(documents.withColumnsRenamed(aside))
    return made.select(*(F.col(f"`{aside.get(c, c)}`").alias(back.get(aside.get(c), c)) for c in documents.columns))


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose probability of good quality is at least ``LEAST_QUALITY``."""
    labels = read_table(spark, tables_dir, "labels")
    return with_own_columns(documents, {"quality_score"}, lambda d: score_quality(d, labels).where(F.col("quality_score") >= LEAST_QUALITY))


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines found in ten or more of them; ``n_chars`` follows the text."""
    cleaned = with_own_columns(documents, {"n_lines", "n_dropped"}, drop_repeated_lines)
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned.select(documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, and all that have no near duplicate.

    Repeated rows, and rows without an id that repeat a text, leave one row, too.
    """
    copies = saved(near_duplicates(documents).where("NOT kept").select("doc_id").distinct(), "near-duplicates")
    rest = documents.join(broadcast_if_small(copies), "doc_id", "left_anti").select(documents.columns)
    return one_of_each_text(rest)


def one_of_each_text(documents: DataFrame) -> DataFrame:
    """One row of those with equal texts, the one with the smallest id; texts without a word are equal only under one id.

    Only rows that share their text with another one are shuffled.
    """
    text = F.when(F.col("text").rlike(r"[^ \t-\r]"), F.xxhash64("text")).otherwise(F.xxhash64("doc_id", F.lit("no words")))
    shared = saved(documents.select(text.alias("of_text")).groupBy("of_text").count().where("count > 1").select("of_text"), "shared-texts")
    if shared.isEmpty():
        return documents
    same = F.col("of_text") == text
    among = documents.join(broadcast_if_small(shared), same)
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.to_json(row))
    one = among.groupBy("of_text").agg(F.min_by(row, order).alias("row")).select("row.*")
    return documents.join(broadcast_if_small(shared), same, "left_anti").unionByName(one)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return drop_leaked(documents, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, with ``copies``: how often each one enters it. Documents outside the mix are left out."""
    return mixed_documents(documents)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, tables_dir), f"corpus-{name}")
    return documents
