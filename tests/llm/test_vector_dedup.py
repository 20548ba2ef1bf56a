"""Embedding links against brute force on made-up vectors."""

import numpy as np
import pytest

from tidewatch.llm import vector_dedup
from tests.llm.test_near_dedup import roots


def brute(rows, threshold):
    unit = {}
    for k, (_, v, label) in enumerate(rows):
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            unit[k] = np.array(v, np.float64) / np.linalg.norm(v)
    pairs = [(a, b) for a in unit for b in unit if a < b and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b])
             and unit[a] @ unit[b] >= threshold]
    root = roots([r[0] for r in rows], [(rows[a][0], rows[b][0]) for a, b in pairs])
    links = np.bincount(np.array(pairs, int).ravel(), minlength=len(rows)) if pairs else np.zeros(len(rows), int)
    return {r[0]: (int(links[k]), root[r[0]], root[r[0]] == r[0]) for k, r in enumerate(rows)}


def made_up():
    rng = np.random.default_rng(9)
    rows = []
    for label in (1, 1, 2, -3, None):
        centre = rng.standard_normal(32)
        for spread in (0, 0.05, 0.05, 0.2, 0.3, 0.3, 0.4, 1, 1, 2) * 9:
            rows.append(((centre + spread * rng.standard_normal(32)).astype(np.float32).tolist(), label))
    nan, inf = float("nan"), float("inf")
    rows += [(None, 1), ([], 1), ([0.0] * 32, 1), ([nan] + [1.0] * 31, 1), ([inf] + [1.0] * 31, 1), ([None] + [1.0] * 31, 1),
             ([1.0, 2.0], 1), ([1.0, 2.0], 1), ([2.0, 4.1], 1), ([3.0], 1), ([5.0], 1), ([-5.0], 1), ([1e30] * 32, 2), ([1e-30] * 32, 2)]
    return [(int(i), v, label) for i, (v, label) in zip(rng.permutation(len(rows)) + 50, rows, strict=True)]


@pytest.mark.parametrize("block", [2048, 5])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rows = made_up()
    data = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, n_links string")
    got = vector_dedup.near_duplicate_vectors(data, miss=1e-9).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute(rows, 0.93)


def test_estimates_are_unbiased_within_their_bounds():
    rng = np.random.default_rng(1)
    x = rng.standard_normal((400, 64))
    x[200:] = x[:200] + 0.3 * x[200:]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turned = x @ vector_dedup.rotations(64, vector_dedup.ESTIMATE_BITS).T
    factor = np.abs(turned).sum(axis=1) / vector_dedup.ESTIMATE_BITS * 8
    estimate = (np.sign(turned[200:]) * turned[:200]).sum(axis=1) / vector_dedup.ESTIMATE_BITS * 8 / factor[200:]
    off = estimate - (x[:200] * x[200:]).sum(axis=1)
    assert abs(off.mean()) < 0.01 and np.abs(off).max() < 5 * np.sqrt((1 / factor**2 - 1).max() / 63)


def test_empty_and_repeated_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(4, [1.0, 0.5], 1), (4, [1.0, 0.5], 1), (None, [1.0, 0.5], 1)]
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]))
