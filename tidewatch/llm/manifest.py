"""Merkle manifest of a document table: a root for every source, one over all sources, and a witness for each document.

Digests are appended from left to right. A node that waits for siblings is the top
of an open subtree, and the documents below it hold a partial witness: the siblings
met so far on the way up. Whenever a run of siblings is complete, all documents below
it get the siblings of that level, and the run's digest is appended one level up.

Across the cluster, each source is cut into aligned blocks, so that the subtree of a
block is complete whatever comes later. A task appends the digests of one block; the
roots of the blocks are then appended in the same way, and so on until one root is
left. What lies above a block is kept once for the block, not for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.llm.frames import read_table, saved
from tidewatch.llm.labelled import in_part
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.operators.ranking import ROWS_BITS

WIDTH = 16  # siblings in a run
BLOCK_HEIGHT = 2
BLOCK = WIDTH**BLOCK_HEIGHT
PATH = "array<struct<before: string, after: string>>"  # siblings left and right of the own node, level by level
LEAF_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

Step = tuple[str, str]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class OpenSubtrees:
    """A tree that grows by appending digests, with a witness for each of them."""

    def __init__(self, digests: list[str]):
        self.witnesses: list[list[Step]] = []
        self.open: list[list[tuple[str, list[int]]]] = [[]]  # per level: nodes without all their siblings, and the leaves below
        for d in digests:
            self.witnesses.append([])
            self._append(0, d, [len(self.witnesses) - 1])

    def _append(self, level: int, node: str, leaves: list[int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((node, leaves))
        if len(self.open[level]) == WIDTH:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _ in run]
        for i, (_, leaves) in enumerate(run):
            siblings = "".join(nodes[:i]), "".join(nodes[i + 1 :])
            for leaf in leaves:
                self.witnesses[leaf].append(siblings)
        self._append(level + 1, digest("".join(nodes)), [leaf for _, leaves in run for leaf in leaves])

    def close(self, height: int = 0) -> str:
        """Complete the runs that stayed short, and return the one node left, which is at least ``height`` levels up."""
        level = 0
        while level < height or len(self.open[level]) != 1 or any(self.open[level + 1 :]):
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def folded(node: str, path: list[Step]) -> str:
    """The root that ``node`` leads to with the siblings of ``path``."""
    for before, after in path:
        node = digest(before + node + after)
    return node


def row_digest(*fields: Column) -> Column:
    """SHA-256 over each field's length in bytes and its value; a null field counts as ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def in_places(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the position from 0 within the row's ``tree`` by ``order``, and ``size``, the rows of the tree.

    The rows are sorted across the cluster and written once; the places follow from
    how many rows of a tree each sorted part holds, so no tree has to fit a task.
    """
    rows = saved(nodes.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("at", ROWS_BITS)
    held = rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")  # one row per part of the tree
    shift = F.sum("held").over(tree.orderBy("part")) - F.col("held") - F.col("first")
    starts = held.select(F.col("tree").alias("of"), "part", shift.alias("shift"), F.sum("held").over(tree).alias("size"))
    same = F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part"))
    placed = rows.join(broadcast_if_small(starts), same)
    return placed.select(*nodes.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def in_blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block of a tree, with its nodes in ``nodes`` and the root of its subtree in ``top``."""
    items = [c for c in nodes.columns if c not in ("tree", "size", "place")]
    packed = nodes.groupBy("tree", "size", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", *items))).alias("nodes")  # at most BLOCK nodes
    )
    digests = packed.withColumn("digests", F.col("nodes.digest"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = zip(batch.column("digests").to_pylist(), batch.column("size").to_pylist(), strict=True)
            tops = [OpenSubtrees(d).close(BLOCK_HEIGHT if size > BLOCK else 0) for d, size in held]
            yield batch.drop_columns("digests").append_column("top", pa.array(tops, pa.string()))

    return digests.mapInArrow(close, StructType(packed.schema.fields).add("top", "string"))


def with_roots(nodes: DataFrame) -> DataFrame:
    """The blocks of the placed ``nodes``, each with the ``root`` of its tree and the ``path`` from the block up to it."""
    blocks = saved(in_blocks(nodes), "manifest-blocks")
    single = blocks.where(F.col("size") <= BLOCK).withColumns({"path": F.array().cast(PATH), "root": F.col("top")})
    larger = blocks.where(F.col("size") > BLOCK)
    if larger.isEmpty():
        return single
    tops = larger.select(
        "tree", F.col("block").alias("place"), F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), F.col("top").alias("digest")
    )
    above = each_node(with_roots(tops), lambda nodes, found: [(n["place"], path, found["root"]) for n, path in nodes],
                      f"place long, path {PATH}, root string").withColumnRenamed("tree", "of")
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("place"))
    return single.unionByName(larger.join(above, same).select(*single.columns))


def each_node(blocks: DataFrame, rows: Callable[[Iterator[tuple[dict, list[Step]]], dict], list[tuple]], schema: str) -> DataFrame:
    """``tree`` and the columns of ``schema`` for each node: ``rows`` gets the nodes of a block with their whole witness."""
    result = StructType([blocks.schema["tree"], *StructType.fromDDL(schema).fields])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        for batch in batches:
            for found in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                subtrees = OpenSubtrees([n["digest"] for n in found["nodes"]])
                subtrees.close(BLOCK_HEIGHT if found["size"] > BLOCK else 0)
                above = [(step["before"], step["after"]) for step in found["path"]]
                witnesses = ((n, own + above) for n, own in zip(found["nodes"], subtrees.witnesses, strict=True))
                made = [(found["tree"], *row) for row in rows(witnesses, found)]
                types = types or to_arrow(result)
                yield pa.RecordBatch.from_pylist([dict(zip(types.names, row, strict=True)) for row in made], types)

    return blocks.mapInArrow(expand, result)


def to_arrow(schema: StructType) -> pa.Schema:
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    kinds = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}
    return pa.schema([(f.name, kinds.get(f.dataType.simpleString(), pa.list_(step))) for f in schema.fields])


def document_manifest(documents: DataFrame, claimed: Column | None = None) -> DataFrame:
    """The manifest of ``documents``: one row per block of up to 256 documents of one source.

    ``tree`` is the source, ``nodes`` its documents by ``doc_id`` (``place``, ``doc_id``,
    ``digest`` and ``claimed``), ``subroot`` the root of the source, ``root`` that of all
    sources, and ``path`` the siblings from the block up to that root. ``claimed`` is the digest
    that a document is said to have now, to be checked by ``checked_documents``, or null.

    Documents without an id come first within their source, and those without a source
    form one of their own, before all others. Repeated rows are leaves of their own.
    Other columns are ignored, and an empty table has an empty manifest.
    """
    leaf = row_digest(*(F.col(c) for c in LEAF_FIELDS))
    claimed = F.lit(None).cast("string") if claimed is None else claimed
    leaves = documents.select(
        F.col("source").cast("string").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("digest"), claimed.alias("claimed")
    )
    blocks = saved(with_roots(in_places(saved(leaves, "manifest-leaves"), ["doc_id", "digest"])), "manifest-sources")
    sources = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    above = each_node(with_roots(in_places(sources, ["source"])), lambda nodes, found: [(n["source"], path, found["root"]) for n, path in nodes],
                      f"source string, upper {PATH}, whole string")
    joined = blocks.join(broadcast_if_small(above.drop("tree")), F.col("tree").eqNullSafe(F.col("source")))
    return joined.select("tree", "size", "block", "nodes", F.concat("path", "upper").alias("path"), F.col("root").alias("subroot"), F.col("whole").alias("root"))


def document_witnesses(manifest: DataFrame) -> DataFrame:
    """``tree`` (the source), ``doc_id``, ``leaf`` and ``witness``: all siblings from each document up to the root."""
    return each_node(manifest, lambda nodes, found: [(n["doc_id"], n["digest"], path) for n, path in nodes], f"doc_id long, leaf string, witness {PATH}")


def checked_documents(manifest: DataFrame) -> DataFrame:
    """Check each document's claimed digest, or its own where none is claimed, against the root.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the siblings in
    its witness), ``folded_root`` (what the claimed digest leads to) and ``verified`` (whether that is the root).
    """

    def check(nodes: Iterator[tuple[dict, list[Step]]], found: dict) -> list[tuple]:
        rows = []
        for n, path in nodes:
            reached = folded(n["claimed"] or n["digest"], path)
            proof = digest("".join(before + after for before, after in path))
            rows.append((n["doc_id"], n["digest"], found["subroot"], found["root"], proof, reached, reached == found["root"]))
        return rows

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return each_node(manifest, check, schema).drop("tree")


def tamper_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents, checked after the text of every fifth one (by its id's checksum) was lower-cased."""
    documents = read_table(spark, tables_dir, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = row_digest(*(lowered if c == "text" else F.col(c) for c in LEAF_FIELDS))
    return checked_documents(document_manifest(documents, F.when(in_part(F.col("doc_id"), 5, 0), changed)))
