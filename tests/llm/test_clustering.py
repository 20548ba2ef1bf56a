"""Clusters against plain Python, on made-up vectors."""

import math
from hashlib import sha256

import numpy as np
import pytest

from tidewatch.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def expected(rows, dims, clusters, rounds):
    kept = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v, *_ in rows
            if v and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x) < 2**17 for x in v)]
    start = sorted(kept, key=lambda r: (sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:clusters]]

    def assign():
        far = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(rounds):
        own = assign()
        for k in range(len(centroids)):
            members = [v for (_, v), (c, _) in zip(kept, own, strict=True) if c == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    own = assign()
    total = [sum(d for c, d in own if c == k) for k in range(len(centroids))]
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, total[c], sum(total), names[c]) for (i, _), (c, d) in zip(kept, own, strict=True)]


def made_up(dims, n, spread):
    rng = np.random.default_rng(dims)
    centres = rng.standard_normal((5, dims))
    rows = [(i, np.float32(centres[i % 5] + spread * rng.standard_normal(dims)).tolist(), 1, "x") for i in range(n)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0] * (dims - 1), [nan] * dims, [inf] * dims, [None] * dims, [1e30] * dims, [-131_000.5] * dims, [0.0] * dims]
    rows += [(n + k, v, None, None) for k, v in enumerate(odd)]
    return rows + rows[:7] + [(None, rows[3][1], 1, "x")] * 2


@pytest.mark.parametrize("dims, n, spread", [(64, 400, 0.3), (3, 300, 1.0), (2, 6, 0.1)])
def test_equals_plain_python(spark, dims, n, spread):
    rows = made_up(dims, n, spread)
    got = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), dims=dims).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows, dims, 8, 10)))


def test_equal_vectors_and_no_vectors(spark):
    rows = [(i, [0.5, -0.25], 1, "x") for i in range(20)]
    got = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA), dims=2).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 2, 8, 10)) and {r.cluster for r in got} == {0}
    assert clustering.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_enclose_distances_and_rule_centroids_out():
    rng = np.random.default_rng(4)
    centres = rng.integers(-1000, 1000, (8, 64))
    x = np.concatenate([c + rng.integers(-150, 150, (100, 64)) for c in centres])
    simplex = clustering.Simplex.over(x[::100])
    a, b = simplex.apexes(x), simplex.apexes(centres)
    exact = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
    base = ((a[:, None, :-1] - b[None, :, :-1]) ** 2).sum(axis=2)
    assert (np.sqrt(base + (a[:, None, -1] - b[None, :, -1]) ** 2) <= exact + 1e-6).all()
    assert (np.sqrt(base + (a[:, None, -1] + b[None, :, -1]) ** 2) >= exact - 1e-6).all()
    possible = clustering.possible_centroids(a, b)
    assert possible[np.arange(len(x)), exact.argmin(axis=1)].all() and possible.sum() < 1.5 * len(x)
