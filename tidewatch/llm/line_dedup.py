"""Drop lines that many documents share, by probing an array index of the repeated lines.

A line is known by its key: the line without surrounding ASCII blanks, with A-Z
in lower case. The keys found in at least ``min_docs`` documents are counted by
Spark and put into shards. Each shard is a minimal perfect hash (levels of bit
arrays in which a key owns the first position no other key wants) that leads
from a key's hash to its slot in two flat arrays: a fingerprint and the number
of documents. Documents then look their lines up in these arrays.

Keys below the threshold can never drop a line, so they get no slot. The index
is sent to the executors only while it holds at most ``max_index_lines`` keys
(about 13 bytes each); beyond that the line hashes are joined by Spark instead,
with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from tidewatch.llm.frames import read_table, saved, with_computed

BLANKS = b" \t\n\r\x0b\x0c"
SHARD_KEYS = 1_000_000
LEVELS = 40

REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS pos
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
repeated AS (
  SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(r.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE r.key IS NULL), '')) AS kept_sha256
FROM keyed k LEFT JOIN repeated r ON k.key = r.key
GROUP BY doc_id
"""


def line_hashes(text: str | None, min_chars: int) -> tuple[list[str], np.ndarray]:
    """The lines of a text and an (n, 2) array of their keys' 128-bit hashes; zeros for keys that are too short."""
    lines = (text or "").split("\n")
    digests = bytearray()
    for line in lines:
        key = line.encode().strip(BLANKS).lower()
        short = not key or (min_chars > 1 and len(key.decode()) < min_chars)
        digests += bytes(16) if short else hashlib.md5(key, usedforsecurity=False).digest()
    return lines, np.frombuffer(bytes(digests), np.int64).reshape(-1, 2)


def _positions(high: np.ndarray, level: int, size: int) -> np.ndarray:
    x = high.view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) % np.uint64(size)


class LineIndex:
    """Minimal perfect hash over the keys of one shard, with their fingerprints and counts by slot."""

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray):
        self.levels, self.fingerprints, self.counts = levels, fingerprints, counts
        self.before = []  # keys in the levels and words before each word
        total = 0
        for words in levels:
            ones = np.bitwise_count(words).astype(np.int64)
            self.before.append(total + np.cumsum(ones) - ones)
            total += int(ones.sum())

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> LineIndex:
        levels, left = [], high
        while len(left):
            if len(levels) == LEVELS:
                raise ValueError("two different lines share the hash that places them")
            size = -(-2 * len(left) // 64) * 64
            at = _positions(left, len(levels), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[at]]
        index = cls(levels, np.zeros(len(high), np.int64), np.zeros(len(high), np.int32))
        slots = index.slots(high)
        index.fingerprints[slots], index.counts[slots] = low, counts
        return index

    def slots(self, high: np.ndarray) -> np.ndarray:
        """Slot of each hash; -1 when no level holds it."""
        out, open_ = np.full(len(high), -1, np.int64), np.arange(len(high))
        for level, (words, before) in enumerate(zip(self.levels, self.before, strict=True)):
            at = _positions(high[open_], level, 64 * len(words))
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            here = (words[word] >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[here]] = (before[word] + lower)[here]
            open_ = open_[~here]
        return out

    def document_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Number of documents with each line; 0 for lines that are not in the index."""
        slots = self.slots(hashes[:, 0])
        found = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1]) if len(self.counts) else slots >= 0
        return np.where(found, self.counts[slots] if len(self.counts) else 0, 0)


def repeated_lines(documents: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """Hash and number of documents of every line key found in at least ``min_docs`` documents."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(line_hashes(t.as_py(), min_chars)[1], axis=0) for t in batch.column(0)]
            keys = np.concatenate([np.empty((0, 2), np.int64), *found])
            keys = keys[keys.any(axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1])], names=["high", "low"])

    keys = documents.select("text").mapInArrow(distinct, "high long, low long")
    return keys.groupBy("high", "low").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs)


def build_shards(repeated: DataFrame, n_shards: int) -> DataFrame:
    """One row per shard with the arrays of its index."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        index = LineIndex.build(part.high.to_numpy(), part.low.to_numpy(), part.docs.to_numpy())
        return pd.DataFrame({
            "shard": [int(part.shard.iloc[0])],
            "levels": [[words.tobytes() for words in index.levels]],
            "fingerprints": [index.fingerprints.tobytes()],
            "counts": [index.counts.tobytes()],
        })

    sharded = repeated.withColumn("shard", F.pmod("low", F.lit(n_shards)))
    return sharded.groupBy("shard").applyInPandas(
        build, "shard long, levels array<binary>, fingerprints binary, counts binary"
    )


def drop_repeated_lines(
    documents: DataFrame, min_docs: int = 10, min_chars: int = 1, max_index_lines: int = 4_000_000
) -> DataFrame:
    """Remove, in every document, all lines whose key occurs in at least ``min_docs`` documents.

    Returns every row with all its columns; ``text`` holds the lines that stay,
    joined by newlines, and ``n_lines`` and ``n_dropped`` are added (columns of
    these names are replaced). A null or empty text is one empty line, which
    stays. Keys shorter than ``min_chars`` code points always stay. Each row
    counts as a document of its own, rows with a repeated or null id too.
    """
    repeated = saved(repeated_lines(documents, min_docs, min_chars), "repeated-lines")
    size = repeated.count()
    fields = [
        StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType()),
    ]
    if size > max_index_lines:
        return _drop_by_join(documents, repeated, min_chars)
    n_shards = max(1, -(-size // SHARD_KEYS))
    rows = build_shards(repeated, n_shards).collect()
    shards = documents.sparkSession.sparkContext.broadcast({
        r.shard: ([bytes(x) for x in r.levels], bytes(r.fingerprints), bytes(r.counts)) for r in rows
    })
    opened: dict[int, LineIndex] = {}

    def probe(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not opened:
            opened.update({
                k: LineIndex([np.frombuffer(x, np.uint64) for x in levels], np.frombuffer(prints, np.int64),
                             np.frombuffer(counts, np.int32))
                for k, (levels, prints, counts) in shards.value.items()
            })
        found = [line_hashes(t.as_py(), min_chars) for t in batch.column("text")]
        hashes = np.concatenate([np.empty((0, 2), np.int64), *(h for _, h in found)])
        drop = np.zeros(len(hashes), bool)
        shard_of = hashes[:, 1] % n_shards
        for shard, index in opened.items():
            here = np.flatnonzero((shard_of == shard) & hashes.any(axis=1))
            drop[here] = index.document_counts(hashes[here]) >= min_docs
        texts, dropped, start = [], [], 0
        for lines, own in found:
            gone = drop[start : start + len(own)]
            texts.append("\n".join(x for x, g in zip(lines, gone, strict=True) if not g))
            dropped.append(int(gone.sum()))
            start += len(own)
        return {
            "text": pa.array(texts, pa.string()),
            "n_lines": pa.array([len(h) for _, h in found], pa.int64()),
            "n_dropped": pa.array(dropped, pa.int64()),
        }

    return with_computed(documents, fields, probe)


def _drop_by_join(documents: DataFrame, repeated: DataFrame, min_chars: int) -> DataFrame:
    """The same removal for an index too large to send around: line hashes meet the repeated ones in a join."""
    rows = saved(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_hashes(t.as_py(), min_chars)[1] for t in batch.column("text")]
            sizes = [len(h) for h in found]
            hashes = np.concatenate([np.empty((0, 2), np.int64), *found])
            place = np.concatenate([np.empty(0, np.int64), *(np.arange(n) for n in sizes)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("_row").to_numpy(), sizes)), pa.array(place),
                 pa.array(hashes[:, 0]), pa.array(hashes[:, 1])],
                names=["_row", "_place", "high", "low"],
            )

    lines = rows.select("_row", "text").mapInArrow(explode, "_row long, _place long, high long, low long")
    gone = lines.join(repeated, ["high", "low"]).groupBy("_row").agg(F.collect_set("_place").alias("_gone"))
    split = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    places = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(split).cast("long") - 1), "_gone")
    kept = F.transform(places, lambda i: F.get(split, i.cast("int")))
    return (
        rows.join(gone, "_row", "left")
        .withColumn("_gone", F.coalesce("_gone", F.array().cast("array<long>")))
        .withColumn("n_lines", F.size(split).cast("long"))
        .withColumn("n_dropped", F.size("_gone").cast("long"))
        .withColumn("text", F.array_join(kept, "\n"))
        .drop("_row", "_gone")
    )


def repeated_line_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeated, and a digest of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
