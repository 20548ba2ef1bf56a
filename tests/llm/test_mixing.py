"""Source budgets and exact fits on small made-up inputs."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.llm import mixing


def reshared(sizes, weights, share, most):
    """Targets by repeated resharing of what full sources cannot take."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in names if target[s] < most * sizes[s] - 1e-9]
        if not open_:
            break
        part = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += part * weight[s]
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(target[s], most * sizes[s]) for s in names}
    return target


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 5)), min_size=1, max_size=8), st.integers(0, 300))
def test_exact_fit_is_the_best_sum_below_the_budget(items, budget):
    lengths, free = np.array([a for a, _ in items]), np.array([b for _, b in items])
    sums = {0}
    for length, n in items:
        sums = {s + k * length for s in sums for k in range(n + 1)}
    take = mixing.fit_exactly(lengths, free, budget)
    assert (take <= free).all()
    assert (take * lengths).sum() == max(s for s in sums if s <= budget)


def test_very_long_documents_fill_the_budget():
    rng = random.Random(7)
    lengths = np.array(sorted(rng.sample(range(195_000, 205_000), 10)))
    take = mixing.choose_counts(lengths, np.ones(10, np.int64), 1_250_000)
    assert take.max() == 1 and take.sum() == 6 and (take * lengths).sum() <= 1_250_000
    take = mixing.choose_counts(np.array([200_000, 300_000]), np.array([2, 1]), 400_000)
    assert take.tolist() == [2, 0]


def test_mix(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", None, "é"]), " ".join(["w"] * rng.choice([3, 7, 20, 20, 55])))
            for i in range(900)]
    rows += [(1000, "a", None), (1001, "b", ""), (1002, "empty", ""), (1003, "a", " \t\n"), (5, "b", "w w")]
    docs = spark.createDataFrame([(*r, 1.5, 2) for r in rows], "doc_id long, source string, text string, size double, copies int")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 2
    want = reshared(sizes, (5.0, 2.0, 1.0), 1.5, 2.0)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
