"""Personal data: patterns against plain regular expressions, and mentions that only the field can find. All of it is made up."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    total = 0
    for k, d in enumerate(map(int, reversed(number))):
        total += d if k % 2 == 0 else sum(map(int, str(2 * d)))
    return total % 10 == 0


def plain_spans(text):
    out = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            if kind == "email" or {
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 12 <= len(number) <= 19 and luhn(number),
                "phone": lambda: 9 <= len(number) <= 15,
            }[kind]():
                out.append((m.start(), place, m.end()))
    return sorted(out)


PIECES = ["4111111111111111", "4111-1111 1111 1111", "+1 (555) 010-9999", "10.0.0.255", "300.1.1.1", "a.b@c.d", "x@y@z.com", "é", " ", ".", "-", "@", "+",
          "1", "7", "00", "(", ")", "1.2", "@b.co", "\n", "4", "0"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_patterns_equal_plain_expressions(text):
    assert pd.pattern_spans(text) == plain_spans(text)


def made_up(n, seed=2):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(["tor", "renli", "amo", "1984", "v3", "dek"]) for _ in range(rng.randint(3, 80))]
        card = "4" + "".join(rng.choices("0123456789", k=14))
        card += next(c for c in "0123456789" if luhn(card + c))
        full = [card, f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", f"user{rng.randint(100, 999)}@mail.example.com",
                f"{rng.randint(1, 255)}.{rng.randint(1, 255)}.{rng.randint(1, 255)}.{rng.randint(1, 255)}"]
        for k in rng.sample(range(4), rng.randint(0, 3)):
            words.insert(rng.randint(0, len(words)), full[k])
        rows.append((i, " ".join(words)))
    return rows


CASES = [
    (9001, "Pay with 4111111111111111 today. " + "word " * 300 + "The card 4111.1111.1111.1111 is mine.", ["4111.1111.1111.1111"]),
    (9002, "The code 4111.1111.1111.1111 stands alone.", []),
    (9003, "Call +1 (555) 555-0123 or, from here, 555-0123 at night", ["555-0123"]),
    (9004, "Parts 555-0123 and (1984) of 2020-2021 are new", []),
    (9005, "Write to marten77@mail.example.com soon; marten77 reads it", ["marten77"]),
]


def test_mentions_that_another_one_bears_out(spark):
    odd = [(None, "a@b.co"), (1, None), (2, ""), (3, "a@b.co " * 40_000), (4, "7" * 200_000 + "@"), (5, "x" * 200_000 + "1 a@b.co")]
    rows = made_up(400) + [(i, t) for i, t, _ in CASES] + odd + [CASES[0][:2]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, personal_data string")
    got = pd.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        base = [(s.start, pd.KINDS.index(s.kind), s.end) for s in r.personal_data if s.base]
        assert base == (plain_spans(r.text) if len(r.text or "") < 100_000 else pd.pattern_spans(r.text))
    more = {r.doc_id: [r.text[s.start : s.end] for s in r.personal_data if not s.base] for r in got if r.text}
    assert {i: more[i] for i, _, _ in CASES} == {i: want for i, _, want in CASES}
    # Two numbers in a row are too long for a pattern, yet the field finds them; nothing else is added.
    assert all(re.fullmatch(r"4[0-9]{15}|[+]1 [(][0-9]{3}[)] 555-[0-9]{4}", found) for i in range(6, 400) for found in more[i])


def test_digest_of_spans_and_empty_tables(spark, tmp_path):
    rows = [(1, "é a@b.co 10.0.0.1"), (2, None), (3, "none")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pd.personal_data_digest(spark, str(tmp_path)).collect()}
    assert got[1].spans == "email:2:8,ip:9:17" and (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 1, 0, 0)
    assert got[1].base_sha256 == sha256(got[1].spans.encode()).hexdigest()
    assert got[2].spans == got[3].spans == "" and got[2].base_sha256 == sha256(b"").hexdigest()
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_messages_give_exact_marginals_on_a_tree(seed):
    rng = np.random.default_rng(seed)
    size = pd.OTHER + 1
    words = pd.Words([(0, k, k + 1) for k in range(4)], rng.random((4, pd.TRAITS)), np.array([[0, 1], [1, 2]]), np.array([[1, 3]]))
    field = pd.Field(rng.standard_normal((pd.TRAITS, size)), rng.standard_normal((size, size)), rng.standard_normal((size, size)))
    own = words.traits @ field.traits
    joint = np.exp(own[0][:, None, None, None] + own[1][None, :, None, None] + own[2][None, None, :, None] + own[3]
                   + field.near[:, :, None, None] + field.near[None, :, :, None] + field.alike[None, :, None, :])
    exact = np.stack([joint.sum(axis=tuple({0, 1, 2, 3} - {k})) for k in range(4)]) / joint.sum()
    assert np.allclose(field.marginals(words, np.full(4, -1), rounds=60), exact, atol=1e-6)
