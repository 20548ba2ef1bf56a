"""Line removal against a plain-Python version and DuckDB; the small texts are made up for the tests."""

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from tidewatch.llm import line_dedup

BLANKS = " \t\n\r\x0b\x0c"


def key(line):
    return line.strip(BLANKS).translate({c: c + 32 for c in range(65, 91)})


def plain(rows, min_docs):
    found = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if found[key(x)] < min_docs]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


ROWS = [
    (1, "Share this\nfirst own line\n  SHARE THIS \t\n\nlast"), (2, "share this\nÉcole\nfooter é"), (3, None), (4, ""),
    (5, "SHARE THIS"), (6, "\n\n\n"), (7, "footer É\nSHARE this \nown"), (8, "footer é\r\nécole\n" + "long " * 50_000),
    (9, "footer é\nshare this"), (10, "a\x85b\nfooter é"),
]


@pytest.mark.parametrize("max_index_lines", [1000, 0])
def test_equals_plain_python(spark, max_index_lines):
    docs = spark.createDataFrame([(d, t, "other", 7) for d, t in ROWS], "doc_id long, text string, n_lines string, x int")
    got = line_dedup.drop_repeated_lines(docs, min_docs=3, max_index_lines=max_index_lines)
    assert set(got.columns) == {"doc_id", "text", "x", "n_lines", "n_dropped"}
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == plain(ROWS, 3)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(docs).count() == 0


def test_every_indexed_key_gets_its_own_slot():
    rng = np.random.default_rng(3)
    keys = rng.integers(-2**63, 2**63, (20_000, 2), dtype=np.int64)
    index = line_dedup.LineIndex.build(keys[:, 0], keys[:, 1], np.arange(20_000) + 1)
    assert sorted(index.slots(keys[:, 0])) == list(range(20_000))
    assert (index.document_counts(keys) == np.arange(20_000) + 1).all()
    others = rng.integers(-2**63, 2**63, (20_000, 2), dtype=np.int64)
    assert not index.document_counts(others).any()


def test_digest_equals_sql(spark, data_root):
    tables = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    got = line_dedup.repeated_line_digest(spark, tables).collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(line_dedup.REPEATED_LINES_SQL).fetchall())
    assert any(r.n_dropped for r in got)
    assert all(r.kept_sha256 != hashlib.sha256(b"x").hexdigest() for r in got)
