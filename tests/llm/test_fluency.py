"""Pseudo-likelihood on texts made up for the test, whose word order follows a rule."""

import random

import numpy as np

from tidewatch.llm import fluency


def ruled(rng, n):
    """Each word is one of two that may follow the one before."""
    word, out = 0, []
    for _ in range(n):
        word = (3 * word + rng.choice([1, 2])) % 50
        out.append(f"w{word}")
    return out


def test_prefers_texts_that_follow_the_rule(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(ruled(rng, rng.randint(50, 400)))) for i in range(400)]
    for i in range(400, 440):  # the same words in random order
        words = ruled(rng, 200)
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "w1"), (904, "w1 w4 " * 50_000), (None, "w1"), (903, "w1")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string")
    got = fluency.score_fluency(docs.repartition(2)).collect()
    assert len(got) == len(rows)
    per_word = {r.doc_id: r.log_likelihood / max(1, r.n_words) for r in got}
    assert per_word[900] == per_word[901] == per_word[902] == 0
    right, wrong = [per_word[i] for i in range(400)], [per_word[i] for i in range(400, 440)]
    assert np.mean(right) > np.mean(wrong) + 1
    assert np.mean(right) > -np.log(50) + 1  # well above the plain frequencies
    assert next(r.n_words for r in got if r.doc_id == 904) == 100_000


def test_gibberish_scores_below_clean_text(spark, monkeypatch):
    """The gibberish is made up for the test: words that hardly occur elsewhere, more than the network has entries for."""
    rng = random.Random(4)
    listed = [f"l{i}" for i in range(4500)] * 5
    rng.shuffle(listed)
    rows = [(i, " ".join(ruled(rng, 300))) for i in range(100)]
    rows += [(100 + i, " ".join(listed[i * 500 : i * 500 + 500])) for i in range(45)]
    junk = [f"XQ{i // 2}ZK" for i in range(20_000)]
    rng.shuffle(junk)
    rows += [(200 + i, " ".join(junk[i * 500 : i * 500 + 500])) for i in range(40)] + [(200, " ".join(junk[:500]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    scores = lambda: {r.doc_id: r.log_likelihood / r.n_words for r in fluency.score_fluency(docs).collect()}
    got = scores()
    assert max(got[i] for i in range(200, 240)) < min(got[i] for i in range(100)) - 1
    monkeypatch.setattr(fluency, "SENT_WORDS", 0)
    again = scores()
    assert all(abs(again[i] - got[i]) < 0.01 for i in got)


def test_probabilities_add_up_and_slopes_match():
    rng = np.random.default_rng(2)
    net = fluency.WindowNetwork.fresh(rng.integers(1, 50, 4096))
    for i, part in enumerate(net.parts()):
        setattr(net, ("around", "bias", "classes", "words")[i], part + 0.1 * rng.standard_normal(part.shape))
    ids = np.array([fluency.PAD] * 2 + [3, 70, 5, 0, 4000] + [fluency.PAD] * 2)
    total = 0.0
    for start in range(0, 4096, 512):
        tried = np.tile(ids, (512, 1))
        tried[:, 4] = np.arange(start, start + 512)
        total += np.exp(net.predict(tried.ravel(), np.arange(512) * len(ids) + 4)[0]).sum()
    assert abs(total - 1) < 1e-6
    at = np.arange(2, 7)
    _, (near, back, (classes, *words)) = net.predict(ids, at, learn=True)
    loss = lambda: -net.predict(ids, at)[0].sum()
    for array, place, slope in (
        (net.classes, (3, 1), classes[3, 1]), (net.words[0], (2, 5), words[0][1][2, 5]),
        (net.around[1], (near[1][2], 7), back[near[1] == near[1][2], 7].sum()), (net.bias, (4,), back[:, 4].sum()),
    ):
        array[place] += 1e-5
        high = loss()
        array[place] -= 2e-5
        assert abs((high - loss()) / 2e-5 - slope) < 1e-4
        array[place] += 1e-5


def test_rare_words_are_told_apart_by_their_surroundings():
    rare = np.array([5, 1024 * 7 + 9], np.uint64)  # hashes of words without an entry of their own
    one, other = fluency.word_ids([rare], np.array([2**60], np.uint64), np.array([fluency.SHARED]))[0][2:4]
    assert one != other and max(one, other) < fluency.SHARED
    frequent = fluency.SHARED + np.arange(4)
    lines = np.array([[fluency.PAD] * 2 + [frequent[0], one, frequent[1]] + [fluency.PAD] * 2, [fluency.PAD] * 2 + [frequent[2], other, frequent[3]] + [fluency.PAD] * 2])
    ids = np.tile(lines.ravel(), 300)
    trainer = fluency.Trainer(fluency.WindowNetwork.fresh(np.bincount(ids[ids != fluency.PAD], minlength=fluency.PAD).astype(float)))
    for _ in range(30):
        trainer.step(ids, np.flatnonzero(ids != fluency.PAD))
    swapped = lines.copy()
    swapped[:, 3] = swapped[::-1, 3]
    right, wrong = (trainer.net.predict(x.ravel(), np.array([3, 10]))[0] for x in (lines, swapped))
    assert (right > wrong + 2).all()


def test_weights_are_averaged_alike_in_one_step_and_in_several(spark):
    rng = np.random.default_rng(1)
    weights = rng.standard_normal((40, 2, 8)).astype(np.float32)
    seen = rng.integers(1, 99, 40)
    rows = [(b, int(seen[k]), bytearray(weights[k, b].tobytes())) for k in range(40) for b in range(2)]
    learned = spark.createDataFrame(rows, "block int, seen long, weights binary")
    want = np.average(weights, axis=0, weights=seen)
    for at_once in (256, 7, 2):
        got = {r.block: np.frombuffer(r.weights, np.float32) for r in fluency.averaged(learned, 40, at_once).collect()}
        assert np.allclose([got[0], got[1]], want, atol=1e-5)


def test_empty_table(spark):
    assert fluency.score_fluency(spark.createDataFrame([], "doc_id long, text string")).count() == 0
