"""Manifests against a plain recursive tree, on made-up rows."""

import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from tidewatch.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, claimed int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = (row[0], row[3], row[2], row[4], text)
    return h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """Root, and for each node its siblings level by level, from the definition."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(place):
            run = p // 16 * 16
            paths[k].append((nodes[run:p], nodes[p + 1 : run + 16]))
            place[k] = p // 16
        nodes = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[3]].append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    own = {}
    for s in order:
        members = sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
        own[s] = members, *tree([leaf(r, r[1]) for r in members])
    root, above = tree([own[s][1] for s in order])
    out = []
    for s, upper in zip(order, above, strict=True):
        members, subroot, paths = own[s]
        for r, path in zip(members, paths, strict=True):
            changed = r[0] is not None and crc32(str(r[0]).encode()) % 5 == 0 and r[1] is not None
            node = leaf(r, re.sub("[A-Z]", lambda m: m[0].lower(), r[1]) if changed else r[1])
            for before, after in path + upper:
                node = h(*before, node, *after)
            proof = h(*(d for before, after in path + upper for d in before + after))
            out.append((r[0], leaf(r, r[1]), subroot, root, proof, node, node == root))
    return out


def made_up(sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            text = None if n % 11 == 0 else "" if n % 13 == 0 else f"Ünit {n} OF É" if n % 2 else f"plain {n}"
            rows.append((n * 7919 % 10007, text, None if n % 5 == 0 else "en", source, None if n % 3 == 0 else n, "r", 1))
    return rows


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {"a": 17, "b": 1}, {"b": 257, None: 3, "é": 256, "": 20, "z": 600}])
def test_equals_the_definition(spark, tmp_path, sizes):
    rows = made_up(sizes)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.tamper_check(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_trees_of_several_block_levels_and_many_sources(spark):
    rows = [(i, f"t{i}", "en", "big", i, "r", 1) for i in range(66_000)] + [(i, "x", "en", f"s{i}", i, "r", 1) for i in range(40)]
    made = manifest.document_manifest(spark.createDataFrame(rows, SCHEMA))
    got = manifest.checked_documents(made)
    assert got.where("verified").count() == len(rows)
    want = {r[0:5] for r in expected(rows)}
    assert {tuple(r)[0:5] for r in got.collect()} == want


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "Same", "en", "a", 4, "r", 1)] * 3 + [(None, "A", "en", "a", 1, "r", 1), (None, None, None, None, None, None, None)]
    got = manifest.checked_documents(manifest.document_manifest(spark.createDataFrame(rows, SCHEMA)))
    want = [(*r[:5], r[3], True) for r in expected(rows)]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert manifest.checked_documents(manifest.document_manifest(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_witness_leads_to_the_root(spark):
    rows = made_up({"a": 300, "b": 2})
    made = manifest.document_manifest(spark.createDataFrame(rows, SCHEMA))
    root = made.first().root
    found = manifest.document_witnesses(made).collect()
    assert len(found) == len(rows)
    assert {manifest.folded(r.leaf, [tuple(s) for s in r.witness]) for r in found} == {root}
    assert manifest.folded(manifest.digest("another text"), [tuple(s) for s in found[0].witness]) != root
