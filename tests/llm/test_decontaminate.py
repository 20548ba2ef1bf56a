"""Benchmark items planted in texts made up for the test."""

import random

import pytest

from tidewatch.llm import decontaminate as dc

ITEM = "In the market Anna buys 12 apples and gives 3 apples to Bruno. How many apples does Anna have after 12 days?"
OTHER = "In the market Clara buys 45 apples and gives 7 apples to David. How many apples does Clara have after 45 hours?"
WRONG = "In the market Clara buys 45 apples and gives 7 apples to David. How many apples does Edgar have after 99 hours?"


def filler(rng, n):
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(6)
    long_item = filler(rng, 40)
    docs = [
        (1, filler(rng, 80) + " " + ITEM + " " + filler(rng, 80)), (2, filler(rng, 30) + ".\n" + OTHER),
        (3, filler(rng, 200)), (4, None), (5, ""), (6, ITEM.upper()), (7, "  ".join(ITEM.split())),
        (8, filler(rng, 20) + " " + " ".join(long_item.split()[10:25]) + " " + filler(rng, 9)),
        (9, filler(rng, 20) + " " + " ".join(long_item.split()[10:18]) + " " + filler(rng, 9)),
        (None, ITEM), (11, filler(rng, 60_000) + " " + ITEM), (1, "another row with the same id"), (12, "Anna Bruno " * 50),
    ]
    items = [(100, ITEM), (100, ITEM), (101, long_item), (102, None), (103, "too short"), (None, filler(rng, 15))]
    return (spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item_id string, words int"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_finds_planted_items_and_leaves_clean_documents(tables):
    docs, items = tables
    kept = dc.drop_leaked(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, (r.text or "")[:7]) for r in kept.collect()) == sorted(
        (r.doc_id, (r.text or "")[:7]) for r in docs.collect() if r.doc_id in (3, 4, 5, 9, 12) or "same id" in (r.text or "")
    )
    leaks = dc.benchmark_leaks(docs, items).collect()
    assert {r.item_id for r in leaks} == {100, 101} and len(leaks) == len({(r.text_key, r.item_id) for r in leaks})


def test_placeholders_must_agree():
    words = lambda t: dc.word_hashes([t.encode()], dc.template_words, b".\n")[0]
    width = 5

    def matched(text):
        a, b = (dc.text_windows(words(t), width, []) for t in (text, ITEM))
        rows = lambda w: [(int(h), int(p), [] if i < len(w[0]) - len(w[3]) else w[3][i - len(w[0]) + len(w[3])].tolist(), int(e - p))
                          for i, (h, p, e) in enumerate(zip(*w[:3], strict=True))]
        return [(p, q, s, t, n) for h, p, s, n in rows(a) for g, q, t, _ in rows(b) if h == g]

    right, wrong = matched(OTHER), matched(WRONG)
    assert len(dc.agreeing(right)) == len(right)
    assert len(dc.agreeing(wrong)) < len(wrong)


def test_versions_of_one_item_in_a_document(spark):
    rng = random.Random(8)
    words, values = filler(rng, 18).split(), ["3", "5", "8", "9"]

    def version(turn):
        own = list(words)
        own[3::4] = values[turn:] + values[:turn]
        return " ".join(own)

    docs = spark.createDataFrame([(1, ". ".join(map(version, range(4)))), (2, filler(rng, 90))], "doc_id long, text string")
    items = spark.createDataFrame([(7, version(0).replace("3", "41").replace("5", "52").replace("8", "63").replace("9", "74"))], "item_id long, text string")
    assert [(r.item_id, r.words_found, r.item_words) for r in dc.benchmark_leaks(docs, items).collect()] == [(7, 18, 18)]


def test_phrases_far_apart_are_no_leak(spark):
    rng = random.Random(9)
    item = filler(rng, 30).split()
    phrases = [" ".join(item[i : i + 6]) for i in (0, 12, 24)]
    docs = spark.createDataFrame([(1, f" {filler(rng, 200)} ".join(phrases))], "doc_id long, text string")
    assert dc.benchmark_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).count() == 0


def test_one_phrase_of_a_short_item_is_no_leak(spark):
    rng = random.Random(10)
    item = filler(rng, 9).split()
    texts = [filler(rng, 30) + " " + " ".join(part) + " " + filler(rng, 30) for part in (item, item[2:7])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = dc.drop_leaked(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [r.doc_id for r in leaks.collect()] == [1]


def test_items_dense_in_numbers_and_short_items(spark):
    rng = random.Random(12)
    items = [(1, "What is 14 + 27 + 9 + 5?"), (2, "Mix 3 4 5 6 parts and 7 8 9 10 drops in a bowl"), (3, "Name the capital"), (4, "Yes"), (5, "7 8 9 10 11 12")]
    docs = [(1, f"{filler(rng, 20)}. What is 3 + 8 + 12 + 6? {filler(rng, 20)}"), (2, f"{filler(rng, 20)} Mix 30 40 50 60 parts and 70 80 90 91 drops in a bowl"),
            (3, f"{filler(rng, 9)}. Name the capital! {filler(rng, 9)}"), (10, "What is 3 + 8 + 12 + 6 and why?"), (11, "Please name the capital city"),
            (12, f"Yes. {filler(rng, 9)}"), (13, "1 2 3 4 5 6 7 20 21 22"), (14, "What is 3 + 8 + 3 + 6?")]
    docs_df, items_df = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    keys = {r.key: r.doc_id for r in docs_df.selectExpr("doc_id", "xxhash64(text) AS key").collect()}
    assert sorted((keys[r.text_key], r.item_id) for r in dc.benchmark_leaks(docs_df, items_df).collect()) == [(1, 1), (2, 2), (3, 3)]


def plain_windows(words, lengths):
    """(template or words, start, end, values) of all windows, from the definition; ``words`` are (word, type, opens a sentence)."""
    out = []
    shape = [("#", t) if t else w for w, t, _ in words]
    values = lambda a, b: [w for w, t, _ in words[a:b] if t]
    for a in range(len(words)):
        if a + 5 <= len(words):
            out.append((("written", *[w for w, _, _ in words[a : a + 5]]), a, a + 5, []))
        b = a + 5
        while b <= len(words) and sum(not t for _, t, _ in words[a:b]) < 3:
            b += 1
        if b <= len(words) and values(a, b):
            out.append((tuple(shape[a:b]), a, b, values(a, b)))
        for n in lengths:
            b = a + n
            if b <= len(words) and words[a][2] and (b == len(words) or words[b][2]):
                out.append((("whole", *shape[a:b]), a, b, values(a, b)))
    return out


def test_equals_a_plain_version(spark):
    rng = random.Random(13)
    text = lambda n: " ".join(rng.choice(["sum", "of", "and", "give", "tell. ", "7", "8", "12", "30", "5 km"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 12))) for i in range(60)]
    changed = lambda t: t.translate({ord("7"): "91", ord("8"): "5"})
    docs = [(i, f"{text(rng.randint(0, 15))}. {changed(rng.choice(items)[1])}. {text(rng.randint(0, 15))}") for i in range(120)]

    def read(t):
        found = dc.word_hashes([t.encode()], dc.template_words, b".\n")[0]
        return [(int(w.view("int64")), int(kind), bool(opens)) for w, kind, opens in found]

    def length(words):
        literals = sum(not t for _, t, _ in words)
        return len(words) if (len(words) < 5 or literals < 3) and len(words) >= 3 and literals >= 2 else 0

    own = {i: read(t) for i, t in items}
    lengths = sorted({length(w) for w in own.values()} - {0})
    want = set()
    for i, t in docs:
        windows = plain_windows(read(t), lengths)
        for j, words in own.items():
            met = {(a, p, tuple(v), tuple(u), e - p) for w, a, _, v in windows for x, p, e, u in plain_windows(words, [length(words)] if length(words) else []) if w == x}
            least = max(0.5 * len(words), min(0.8 * len(words), 10))
            if met and (found := dc.best_passage(sorted(met), len(words), least, 13)[0]):
                want.add((t, j, found))
    assert len(want) > 50
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    texts = {r.key: r.text for r in docs_df.selectExpr("text", "xxhash64(text) AS key").collect()}
    got = {(texts[r.text_key], r.item_id, r.words_found) for r in dc.benchmark_leaks(docs_df, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == want


def test_empty_tables(tables):
    docs, items = tables
    assert dc.drop_leaked(docs.limit(0), items).count() == 0
    assert dc.drop_leaked(docs, items.limit(0)).count() == docs.count()
