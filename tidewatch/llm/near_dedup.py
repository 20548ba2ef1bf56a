"""Near-duplicate documents by MinHash bands, Bayesian pruning and exact checks.

1. Every document becomes a set of word shingles. Documents with equal sets form
   one class; only its smallest id goes on.
2. Each class gets MinHash values, cut into bands. Classes that agree on a band
   are candidates of one bucket.
3. Inside a bucket, sketches (one byte per MinHash value) are compared batch by
   batch. After each batch a pair is given up when the posterior probability of
   reaching the threshold falls below ``miss``. What survives is tied together.
4. The full shingle sets of tied classes are compared, and links at or above the
   threshold make the components.

Buckets and groups of any size are split into blocks, and every pair of blocks
meets in some task, so no task holds more than two blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.frames import read_table, saved
from tidewatch.llm.graphs import connected_components, search_groups
from tidewatch.llm.keyfilter import key_filter, may_contain
from tidewatch.llm.words import mixed, shingles, word_hashes

BANDS, BAND_ROWS = 24, 6
HASHES = BANDS * BAND_ROWS
BATCH = 16
MULTIPLIERS = (mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
BLOCK_SKETCHES = 4096
BLOCK_SHINGLES = 2_000_000


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """(n, HASHES) smallest values of each non-empty set under every hash function."""
    out = np.empty((len(sets), HASHES), np.uint32)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sets):  # blocks that stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + 60_000)))
        values = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = ends[first:last] - sizes[first:last] - (ends[first] - sizes[first])
        for i, by in enumerate(MULTIPLIERS):
            out[first:last, i] = np.minimum.reduceat(values * by, starts)
        first = last
    return out


@lru_cache(maxsize=4)
def needed_matches(threshold: float, miss: float) -> list[int]:
    """Fewest equal values after each batch for which similarity >= threshold keeps probability ``miss``.

    The posterior starts from a uniform prior and is summed over a fine grid.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    out = []
    for seen in range(BATCH, HASHES + 1, BATCH):
        for equal in range(seen + 1):
            log = equal * np.log(grid) + (seen - equal) * np.log(1 - grid)
            weight = np.exp(log - log.max())
            if weight[grid >= threshold].sum() >= miss * weight.sum():
                break
        out.append(equal)
    return out


def surviving(sketches: np.ndarray, one: int, others: np.ndarray, need: list[int]) -> np.ndarray:
    """Those of ``others`` whose sketches stay plausible partners of ``one`` through all batches."""
    equal = np.zeros(len(others), np.int64)
    for step, least in enumerate(need):
        part = slice(step * BATCH, (step + 1) * BATCH)
        equal += (sketches[others, part] == sketches[one, part]).sum(axis=1)
        stay = equal >= least
        others, equal = others[stay], equal[stay]
        if not len(others):
            break
    return others


def in_blocks(members: DataFrame, key: Column, blocks: Column, salt: Column, slices: int) -> DataFrame:
    """Deal members to tasks so that any two members of a key meet.

    ``cell`` names the pair of blocks, ``slice`` the task, and ``half`` tells in a
    cell of two blocks which of them a member is from (0 in a cell of one block).
    """
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (
        members.withColumn("_blocks", blocks.cast("int")).withColumn("_own", F.pmod(salt, F.col("_blocks")).cast("int"))
        .withColumn("_other", other)
        .withColumn("cell", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("slice", F.pmod("cell", F.lit(slices)))
        .withColumn("half", F.signum(F.col("_own") - F.col("_other")).cast("int"))
        .drop("_blocks", "_own", "_other")
    )


def _cells(cell: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(cell, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(cell[order])) + 1)


def _ties(ids: np.ndarray, groups: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """Edges from every member to the smallest id of its group."""
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for rows, group in groups:
        least = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids[rows])
        a.append(ids[rows])
        b.append(least[group])
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _sketches(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def document_signatures(documents: DataFrame, width: int) -> DataFrame:
    """Set size, set digest, band keys and sketch of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [(t.as_py() or "").encode() for t in batch.column("text")]
                sets = [shingles(w, width) for w in word_hashes(texts)]
                full = np.flatnonzero([len(s) for s in sets])
                low = minhashes([sets[i] for i in full]) if len(full) else np.empty((0, HASHES), np.uint32)
                keys = np.zeros((len(full), BANDS), np.uint64)
                for i in range(BAND_ROWS):
                    keys = keys * np.uint64(0x9E3779B97F4A7C15) + low[:, i::BAND_ROWS] + np.uint64(1)
                keys = mixed(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)
                bands: list = [None] * len(sets)
                sketch: list = [None] * len(sets)
                for i, own, values in zip(full, keys, low.astype(np.uint8), strict=True):
                    bands[i], sketch[i] = own, values.tobytes()
                digest = np.frombuffer(b"".join(hashlib.md5(s.tobytes(), usedforsecurity=False).digest() for s in sets), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest[::2]),
                     pa.array(digest[1::2]), pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                    names=["doc_id", "n_shingles", "high", "low", "bands", "sketch"],
                )

    schema = "doc_id long, n_shingles long, high long, low long, bands array<long>, sketch binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def candidate_ties(classes: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Edges that tie together classes of a common bucket whose sketches stay plausible."""
    keys = classes.select("id", F.explode("bands").alias("key"))
    buckets = (
        keys.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("content"))
        .where("size > 1").groupBy("size", "content").agg(F.min("key").alias("key"))  # equal buckets once
    )
    members = saved(keys.join(buckets.select("key", "size"), "key"), "bucket-members")
    slices = max(1, -(-members.count() // 50_000))
    dealt = in_blocks(members, F.col("key"), F.ceil(F.col("size") / BLOCK_SKETCHES), F.xxhash64("id"), slices)
    need = needed_matches(threshold, miss)

    def tie(part: pa.Table) -> pa.Table:
        ids, sketches = part.column("id").to_numpy(), _sketches(part.column("sketch"))
        groups = []
        for rows in _cells(part.column("cell").to_numpy()):
            own = sketches[rows]
            groups.append((rows, search_groups(len(rows), lambda i, others: surviving(own, i, others, need))))
        return _ties(ids, groups)

    sketched = dealt.join(classes.select("id", "sketch"), "id").select("slice", "cell", "id", "sketch")
    return sketched.groupBy("slice").applyInArrow(tie, "a long, b long")


def exact_links(documents: DataFrame, groups: DataFrame, width: int, threshold: float, miss: float) -> DataFrame:
    """Edges of the components that links between full shingle sets make inside each group.

    ``groups`` has ``id``, ``component``, ``n_shingles`` and ``sketch`` of the classes to check.
    """
    held = key_filter(groups, F.xxhash64("id"))
    marked = documents.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64(F.col("doc_id").cast("long")).alias("hash"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(held.value, batch.column("hash").to_numpy()))).select(["id", "text"])

    sizes = groups.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    total = groups.agg(F.sum("n_shingles")).first()[0] or 0
    dealt = in_blocks(
        groups.join(sizes, "component"), F.col("component"), F.ceil(F.col("size") / BLOCK_SHINGLES), F.xxhash64("id"),
        max(1, -(-total // BLOCK_SHINGLES)),
    ).select("slice", "cell", "id", "sketch")
    need, percent = needed_matches(threshold, miss), round(100 * threshold)

    def check(part: pa.Table) -> pa.Table:
        ids, sketches = part.column("id").to_numpy(), _sketches(part.column("sketch"))
        sets = [shingles(w, width) for w in word_hashes([t.encode() for t in part.column("text").to_pylist()])]
        groups = []
        for rows in _cells(part.column("cell").to_numpy()):
            own, near = [sets[i] for i in rows], sketches[rows]

            def linked(one: int, others: np.ndarray) -> np.ndarray:
                found = []
                for other in surviving(near, one, others, need):
                    a, b = own[one], own[other]
                    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                    both = int((a[at] == b).sum())
                    if 100 * both >= percent * (len(a) + len(b) - both):
                        found.append(other)
                return np.array(found, np.int64)

            groups.append((rows, search_groups(len(rows), linked)))
        return _ties(ids, groups)

    texts = marked.mapInArrow(keep, "id long, text string")
    return dealt.join(texts, "id").groupBy("slice").applyInArrow(check, "a long, b long")


def near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, miss: float = 1e-5
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included) and
    ``kept`` (whether that is its own id). Texts with fewer words than ``width``
    are one shingle. Texts that are null or hold no words are linked with nothing,
    and neither are rows without an id, whose ``component_id`` is null and which
    are kept. Rows that repeat an id are one document. ``threshold`` counts in
    whole percents.
    """
    signed = saved(document_signatures(documents, width), "document-signatures")
    classes = saved(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("high", "low").agg(
            F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
        ),
        "shingle-classes",
    )
    tied = connected_components(candidate_ties(classes, threshold, miss))
    groups = saved(tied.join(classes, F.col("node") == F.col("id")).select("id", "component", "n_shingles", "sketch"), "candidate-groups")
    parts = connected_components(exact_links(documents, groups, width, threshold, miss))
    named = (
        classes.join(parts, F.col("id") == F.col("node"), "left")
        .select("high", "low", F.coalesce("component", "id").alias("component_id"))
    )
    return (
        signed.select("doc_id", "n_shingles", "high", "low")
        .join(named, ["high", "low"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85% of common three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=3, threshold=0.85)
