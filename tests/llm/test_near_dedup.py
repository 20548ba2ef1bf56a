"""Near-duplicate groups against brute force on texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from tidewatch.llm import near_dedup
from tidewatch.llm.graphs import connected_components, search_groups
from tidewatch.llm.words import word_hashes


def shingle_set(text, width):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def roots(nodes, pairs):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def brute(rows, width, percent):
    sets = {i: shingle_set(t, width) for i, t in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = roots(sets, pairs)
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def made_up_texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 6)))
    texts = []
    for size in (30, 60, 200, 12, 5):
        base = [word() for _ in range(size)]
        for copy in range(25):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, size // 10])):
                own[rng.randrange(size)] = word()
            texts.append(rng.choice([" ", "\n", " \t "]).join(own).title() if copy % 5 == 0 else " ".join(own))
    texts += ["", None, " \n\t", "one", "ONE ", "two words", "Two\x0bWords", "nb space", "x " * 40_000, "x " * 39_000]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize("blocks", [(4096, 2_000_000), (6, 400)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(near_dedup, "BLOCK_SKETCHES", blocks[0])
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", blocks[1])
    rows = [(i, t) for i, t in made_up_texts()]
    docs = spark.createDataFrame([(i, t, 3, "x") for i, t in rows], "doc_id long, text string, n_shingles int, kept string")
    got = near_dedup.near_duplicates(docs, width=3, threshold=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute(rows, 3, 85)


def test_odd_rows(spark):
    text = "a b c d e f g h"
    rows = [(None, text), (None, text), (4, text), (4, text), (9, text), (7, None)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, 4, None, True)] * 2 + [(4, 4, 4, True)] * 2 + [(9, 4, 4, False), (7, 0, 7, True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)] + [(i, i + 1) for i in range(1000, 1060)]
    pairs = [(a, b) for a, b in pairs if a != b]
    want = roots({n for p in pairs for n in p}, pairs)
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(got) == len(want) and {r.node: r.component for r in got} == want


def test_search_finds_chains():
    near = lambda i, others: others[np.abs(others - i) <= 1]
    assert search_groups(6, near).tolist() == [0] * 6
    assert search_groups(4, lambda i, others: others[:0]).tolist() == [0, 1, 2, 3]


def test_word_hashes_do_not_depend_on_neighbours():
    long = b"word " * 200_000
    a, b, c = word_hashes([b"One two", long, b"\n two ONE\tx\xc2\x85y"])
    assert len(b) == 200_000 and len(set(b.tolist())) == 1
    assert a[0] == c[1] and a[1] == c[0] and len(c) == 3
