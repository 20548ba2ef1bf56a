"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

A vector's code holds the signs of its coordinates under random rotations. The
code, scaled by a stored correction factor, gives an unbiased estimate of the
inner product with another vector, with a known error bound. The same bits, cut
into bands, index the vectors: only those that agree on a band are compared. A pair
whose estimate, plus its bound, stays below the threshold is dropped; the cosine of
the others is computed exactly, in double precision.

The bands grow with the logarithm of the largest label and their number with the
chance of missing a pair at the threshold, so buckets stay small at any size.
Equal vectors are one weighted entry. A pair that shares several bands counts in
the first of them, so links are counted without ever listing pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.frames import read_table, saved
from tidewatch.llm.graphs import connected_components
from tidewatch.llm.near_dedup import in_blocks
from tidewatch.llm.words import mixed

ESTIMATE_BITS = 128
DEVIATIONS = 5.0  # width of the confidence bound, in standard deviations
BLOCK = 2048


@lru_cache(maxsize=8)
def rotations(dims: int, bits: int) -> np.ndarray:
    """(bits, dims): rows of as many random orthogonal matrices as it takes."""
    rng = np.random.default_rng(dims)
    turns = [np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(-(-bits // dims))]
    return np.concatenate(turns)[:bits]


def unit_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors, in double precision, of the usable vectors of each length."""
    column = column.cast(pa.list_(pa.float64()))
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
    for dims in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == dims)
        x = values[offsets[rows][:, None] + np.arange(dims)]
        most = np.abs(x).max(axis=1)
        usable = np.isfinite(x).all(axis=1) & (most > 0)
        x = x[usable] / most[usable, None]
        yield rows[usable], x / np.linalg.norm(x, axis=1, keepdims=True)


def coded(embeddings: DataFrame, band_bits: int, bands: int) -> DataFrame:
    """Unit vector, code, correction factor and band keys of every usable vector."""
    bits = max(ESTIMATE_BITS, band_bits * bands)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, units in unit_rows(batch.column("embedding")):
                turned = units @ rotations(units.shape[1], bits).T
                signs = turned > 0
                factor = np.abs(turned[:, :ESTIMATE_BITS]).sum(axis=1) / ESTIMATE_BITS * math.sqrt(units.shape[1])
                labels = batch.column("label").take(pa.array(rows))
                place = mixed(labels.to_numpy().astype(np.int64).view(np.uint64) + np.uint64(units.shape[1] << 40))
                cut = signs[:, : band_bits * bands].reshape(len(rows), bands, band_bits)
                keys = (cut @ (1 << np.arange(band_bits, dtype=np.int64))).view(np.uint64)
                keys = mixed(mixed(keys + np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) + place[:, None])
                raw = [u.tobytes() for u in units]
                digest = np.frombuffer(b"".join(hashlib.md5(r, usedforsecurity=False).digest() for r in raw), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows)), labels.cast(pa.int64()), pa.array(digest[::2]), pa.array(digest[1::2]),
                     pa.array(raw, pa.binary()), pa.array([c.tobytes() for c in np.packbits(signs, axis=1)], pa.binary()),
                     pa.array(factor), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))],
                    names=["vec_id", "label", "high", "low", "unit", "code", "factor", "keys"],
                )

    schema = "vec_id long, label long, high long, low long, unit binary, code binary, factor double, keys array<long>"
    usable = embeddings.where("label IS NOT NULL AND vec_id IS NOT NULL AND embedding IS NOT NULL")
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").mapInArrow(code, schema)


def pairs_in_cells(cell: np.ndarray, half: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one cell, across its blocks if it has two; ``cell`` is sorted. One row step apart, then two, ..."""
    left, step = np.arange(len(cell)), 0
    while len(left):
        step += 1
        left = left[left + step < len(cell)]
        left = left[cell[left] == cell[left + step]]
        across = (half[left] != half[left + step]) | (half[left] == 0)
        yield left[across], left[across] + step


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row connected with each of ``n`` rows by the links a-b."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_vectors(
    units: np.ndarray, codes: np.ndarray, factors: np.ndarray, one: np.ndarray, other: np.ndarray, threshold: float,
    turned: np.ndarray,
) -> np.ndarray:
    """Which pairs reach the threshold: estimated from codes first, then computed exactly where the bound allows it."""
    signs = np.unpackbits(codes[:, : ESTIMATE_BITS // 8], axis=1).astype(np.float32) * 2 - 1
    scale = math.sqrt(units.shape[1]) / ESTIMATE_BITS
    estimate = np.einsum("ij,ij->i", signs[other], turned[one]) * scale / factors[other]
    bound = DEVIATIONS * np.sqrt(np.maximum(1 / factors[other] ** 2 - 1, 0) / (min(ESTIMATE_BITS, units.shape[1]) - 1 or 1))
    near = np.flatnonzero(estimate + bound >= threshold)
    exact = np.einsum("ij,ij->i", units[one[near]], units[other[near]])
    return near[exact >= threshold]


def vector_links(members: DataFrame, threshold: float, band_bits: int) -> DataFrame:
    """``id``, its number of links found in this task, and the smallest id it is tied to there."""

    def link(part: pa.Table) -> pa.Table:
        part = part.sort_by("cell")
        dims = np.array([len(u) // 8 for u in part.column("unit").to_pylist()])
        ids, links, ties = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for size in np.unique(dims):
            own = part.filter(pa.array(dims == size))
            take = lambda name: own.column(name).to_numpy()
            units = np.frombuffer(b"".join(own.column("unit").to_pylist()), np.float64).reshape(-1, size)
            codes = np.frombuffer(b"".join(own.column("code").to_pylist()), np.uint8).reshape(len(units), -1)
            id_, weight, band, factors = take("id"), take("weight"), take("band"), take("factor")
            turned = (units @ rotations(int(size), ESTIMATE_BITS).T).astype(np.float32)
            count, a, b = np.zeros(len(units), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for one, other in pairs_in_cells(take("cell"), take("half")):
                found = linked_vectors(units, codes, factors, one, other, threshold, turned)
                one, other = one[found], other[found]
                if not len(one):
                    continue
                bits = np.unpackbits(codes[one] ^ codes[other], axis=1)
                bits = bits[:, : bits.shape[1] // band_bits * band_bits].reshape(len(one), -1, band_bits)
                first = (~bits.any(axis=2)).argmax(axis=1) == band[one]
                np.add.at(count, one[first], weight[other[first]])
                np.add.at(count, other[first], weight[one[first]])
                a.append(one)
                b.append(other)
            a, b = np.concatenate(a), np.concatenate(b)
            order = np.argsort(id_, kind="stable")  # so that the smallest row is the smallest id
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            root = id_[order][local_roots(len(units), rank[a], rank[b])][rank]
            tied = np.unique(np.concatenate([a, b]))
            ids.append(id_[tied])
            links.append(count[tied])
            ties.append(root[tied])
        return pa.table({"id": np.concatenate(ids), "links": np.concatenate(links), "tie": np.concatenate(ties)})

    return members.groupBy("slice").applyInArrow(link, "id long, links long, tie long")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93, miss: float = 1e-3) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Returns one row per row of ``embeddings``: ``vec_id``, ``n_links`` (other vectors it
    is linked with), ``component_id`` (smallest id reachable, its own included) and
    ``kept`` (whether that is its own id). A pair exactly at the threshold is missed
    with a probability of at most ``miss``, closer ones far more rarely; no pair below it
    is ever linked. Vectors that are null, zero or hold null or non-finite numbers,
    and vectors without a label or an id, are linked with nothing; vectors of
    different lengths are not compared. Repeated rows are linked with each other.
    """
    labelled = embeddings.where("label IS NOT NULL").groupBy("label").count()
    largest = labelled.agg(F.max("count")).first()[0] or 1
    band_bits = min(40, max(8, math.ceil(math.log2(largest)) + 2))
    bands = math.ceil(math.log(1 / miss) / (1 - math.acos(threshold) / math.pi) ** band_bits)
    vectors = saved(coded(embeddings, band_bits, bands), "vector-codes")
    classes = saved(
        vectors.groupBy("label", "high", "low").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("weight"),
            *(F.first(c).alias(c) for c in ("unit", "code", "factor", "keys")),
        ),
        "vector-classes",
    )
    keys = classes.select(F.struct("label", "high", "low").alias("entry"), F.posexplode("keys").alias("band", "key"))
    buckets = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(keys.join(buckets, "key"), "vector-buckets")
    slices = max(1, -(-members.count() // 20_000))
    dealt = in_blocks(members, F.col("key"), F.ceil(F.col("size") / BLOCK), F.xxhash64("entry"), slices)
    filled = dealt.join(classes.withColumn("entry", F.struct("label", "high", "low")), "entry").select(
        "slice", "cell", "half", "band", "id", "weight", "unit", "code", "factor"
    )
    found = saved(vector_links(filled, threshold, band_bits), "vector-links")
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("tie").alias("b")))
    named = (
        classes.join(counted, "id", "left").join(parts, F.col("id") == F.col("node"), "left").select(
            "label", "high", "low", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = vectors.select("vec_id", "label", "high", "low").join(named, ["label", "high", "low"]).select("vec_id", "n_links", "component_id")
    unusable = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding").where(~_usable())
    alone = unusable.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _usable():
    """Whether a row takes part: an id, a label, and a vector of finite numbers that are not all zero."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))
    sound = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    return F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.93 or more within their label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
