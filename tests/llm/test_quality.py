"""Quality scores: held-out accuracy on texts made up for the test, odd rows, and the network's slopes."""

import random

import numpy as np

from tidewatch.llm import quality


def made_up(n, seed=1):
    rng = random.Random(seed)
    syllables = ["ta", "ren", "mi", "so", "lek", "un", "dor", "ei"]
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(5, 300))]
        good = rng.random() < 0.7
        rows.append((i, " ".join(words) if good else " ".join(w + rng.choice(["$$", "##", "%%"]) for w in words)))
        labels.append((i, int(good), None))
    return rows, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = made_up(700)
    odd = [(None, "ta ren"), (9001, None), (9002, ""), (9003, "ta$$ " * 60_000), (3, rows[3][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows + odd], "doc_id long, text string, quality_score string")
    noisy = spark.createDataFrame([*labels, (None, 1, 0), (9001, 1, 0), (5, None, 1), (6, 7, 1)], "doc_id long, quality int, toxic int")
    got = quality.score_quality(docs, noisy, steps=150).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.quality_score <= 1 for r in got)
    scores = {r.doc_id: r.quality_score for r in got}
    assert scores[9001] == scores[9002] and scores[9003] < 0.3
    held = [r.doc_id for r in docs.where(quality.in_part(docs.doc_id, 5, 0)).collect() if r.doc_id < 700]
    assert len(held) > 80
    assert np.mean([(scores[i] >= 0.3) == (labels[i][1] == 1) for i in held]) > 0.95


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert len({r.quality_score for r in quality.score_quality(docs, none).collect()}) == 1
    assert quality.score_quality(docs.limit(0), none).count() == 0


def test_slopes_match_differences():
    rng = np.random.default_rng(4)
    net = quality.ByteNetwork.fresh(rng)
    net.weights = rng.standard_normal(len(net.weights))
    for name in ("codes", "filters", "bias", "combine", "weights"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    texts = [bytes(rng.integers(32, 120, n).tolist()) for n in (40, 700, 256)]
    labels, costs = np.array([1.0, 0.0, 1.0]), np.array([1.0, 2.0, 0.5])

    def loss():
        p = np.array([net.score(t) for t in texts])
        return -(costs * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / costs.sum()

    slopes = net.gradients([quality.chunked(t) for t in texts], labels, costs)
    for part, slope in zip(net.parts(), slopes, strict=True):
        flat, own = part.reshape(-1), np.asarray(slope).reshape(-1)
        for at in np.argsort(-np.abs(own))[:3]:
            flat[at] += 1e-5
            high = loss()
            flat[at] -= 2e-5
            low = loss()
            flat[at] += 1e-5
            assert abs((high - low) / 2e-5 - own[at]) < 2e-3 * max(1, abs(own[at]))
