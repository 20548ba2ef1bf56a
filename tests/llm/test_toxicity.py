"""Toxicity scores on texts made up for the test, with invented insults."""

import random

import numpy as np

from tidewatch.llm import toxicity
from tidewatch.llm.labelled import in_part

INSULTS = ["grobnik", "zwurk", "plofmok", "quasvet"]


def made_up(n):
    rng = random.Random(8)
    syllables = ["ta", "ren", "mi", "so", "lek", "un", "dor", "ei"]
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(8, 120))]
        toxic = rng.random() < 0.25
        for _ in range(rng.randint(1, 4) * toxic):
            words.insert(rng.randrange(len(words)), "you " + rng.choice(INSULTS) + rng.choice(["", "!", ","]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = made_up(900)
    odd = [(None, "you zwurk"), (9001, None), (9002, ""), (9003, "ta ren " * 60_000), (3, rows[3][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, toxicity_score int")
    given = spark.createDataFrame([*labels, (None, 1), (9001, 0), (5, None), (6, 9)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, given).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.toxicity_score <= 1 for r in got)
    scores = {r.doc_id: r.toxicity_score for r in got}
    assert scores[9001] == scores[9002] and scores[None] > scores[9003]
    held = [r.doc_id for r in docs.where(in_part(docs.doc_id, 4, 2)).collect() if r.doc_id < 900]
    assert np.mean([(scores[i] >= 0.3) == (labels[i][1] == 1) for i in held]) > 0.95


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r.toxicity_score for r in toxicity.score_toxicity(docs, none).collect()] == [0.5, 0.5]
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0


def test_isotonic_steps_never_fall():
    x, y = np.array([1.0, 2, 3, 4, 5, 5]), np.array([0.0, 1, 0, 1, 0, 1])
    at, value = toxicity.isotonic(x, y, np.ones(6))
    assert np.allclose(np.interp([1, 2, 3, 4, 5], at, value), [0, 0.5, 0.5, 2 / 3, 2 / 3])


def test_disguised_words_count():
    lexicon = toxicity.Lexicon(frozenset(["idiot"]), frozenset())
    assert lexicon.features("an id10t here")[0] > 0 and lexicon.features("an 1d10m here")[0] == 0
