"""Bounded samples of labelled documents for training classifiers, and the held-out part that training never sees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the id's checksum puts the document into ``part`` of ``parts``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, held_out: tuple[int, int], per_class: int, max_bytes: int
) -> tuple[DataFrame, float]:
    """At most ``per_class`` documents with label 0 and as many with label 1, outside the held-out part.

    ``held_out`` is (parts, part). Documents are picked by a hash of their id, so
    reruns agree; texts over ``max_bytes`` are left out of the sample, which keeps
    it within 2 * per_class * max_bytes. Returns ``text`` and ``label``, and the share
    of label 1 among all labelled rows that may be learned from.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~in_part(F.col("doc_id"), *held_out) & F.col("doc_id").isNotNull())
    usable = usable.select("doc_id", F.col(label).cast("int").alias("label"))
    share = usable.agg(F.avg("label")).first()[0]
    order = [F.xxhash64("doc_id", F.lit(label)), F.col("doc_id")]
    picked = usable.where("label = 0").orderBy(*order).limit(per_class).unionByName(
        usable.where("label = 1").orderBy(*order).limit(per_class)
    )
    texts = documents.select("doc_id", "text").where(F.octet_length("text") <= max_bytes)
    return texts.join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text"), 0.5 if share is None else share
