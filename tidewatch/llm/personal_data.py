"""Personal data in documents: patterns for the plain cases, and a skip-chain random field for the other mentions.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. The same
number or name often comes up again in a form that no pattern may claim by itself: a
card number with dots, a phone number without its prefix, an address without its domain.

A conditional random field labels such words. Neighbours share a potential, and so do
words far apart that end in the same digits or hold the same name. Loopy message passing
carries a label along these links, so all mentions of one thing in a document agree. The
words that a pattern has found keep their label.

The field learns from a bounded sample of documents, labelled by the patterns. Into each
go rewritten mentions: some of its own spans, which are personal data there, and some of
another document's, which nothing there bears out. So it learns to trust links, not looks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tidewatch.llm.frames import read_table, with_computed

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)
SPANS = ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long").add("base", "boolean"))
SURE = 0.75  # probability from which a word is taken as personal data
LINK_DIGITS = 7  # numbers with the same last digits are linked

BLANKS = " \t\n\r\x0b\x0c"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@][^ \t-\r]*")  # from the first digit or @ of a word to its end
CORE = re.compile(r"[0-9A-Za-z+(](?:.*[0-9A-Za-z)])?", re.DOTALL)

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def digits(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def check_digit_holds(number: str) -> bool:
    """The Luhn rule: every second digit from the right counts double, less 9 above 9."""
    values = [int(d) for d in reversed(number)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @, so that long words cost no more than others."""
    free = 0  # where the last address ended
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind. Matches of one kind never overlap; those of two kinds may."""
    found = [(start, 0, end) for start, end in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 12 <= len(number := digits(m[0])) <= 19 and check_digit_holds(number):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@dataclass
class Words:
    """The telling words of some texts (those with a digit or an @), and the links between them."""

    spans: list[tuple[int, int, int]]  # text, start, end
    traits: np.ndarray
    near: np.ndarray  # pairs of neighbours
    alike: np.ndarray  # pairs with the same key: each later word and the first one of its text

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        spans, traits, near, alike = [], [], [], []
        for k, text in enumerate(texts):
            first: dict[str, int] = {}
            last = 0
            for m in TELLING.finditer(text):
                start = m.start()
                while start > last and text[start - 1] not in BLANKS:
                    start -= 1
                core = CORE.search(text, start, m.end())
                if core:
                    if spans and spans[-1][0] == k and not text[last:start].strip(BLANKS):
                        near.append((len(spans) - 1, len(spans)))
                    key = link_key(core[0])
                    if key and first.setdefault(key, len(spans)) < len(spans):
                        alike.append((first[key], len(spans)))
                    spans.append((k, core.start(), core.end()))
                    traits.append(word_traits(core[0]))
                last = m.end()
        pairs = [np.array(p, np.int64).reshape(-1, 2) for p in (near, alike)]
        return cls(spans, np.array(traits, np.float64).reshape(-1, TRAITS), *pairs)

    def labels(self, found: list[list[Span]]) -> np.ndarray:
        """The kind of the first span that overlaps each word, or -1; ``found`` has the sorted spans of each text."""
        out, text, waiting = np.full(len(self.spans), -1), -1, []
        for i, (k, start, end) in enumerate(self.spans):
            if k != text:
                text, waiting = k, list(reversed(found[k]))
            while waiting and waiting[-1][2] <= start:
                waiting.pop()
            if waiting and waiting[-1][0] < end:
                out[i] = waiting[-1][1]
        return out


def link_key(word: str) -> str | None:
    """Equal for words that may mean the same: the last digits of a number, or the name before an @."""
    number = digits(word)
    if len(number) >= LINK_DIGITS:
        return number[-LINK_DIGITS:]
    name = word.split("@")[0].lower()
    return name if len(name) >= 5 and any(c.isalpha() for c in name) else None


STEPS = (0, 4, 7, 9, 12, 20)  # numbers of digits from which a word counts as longer
TRAITS = len(STEPS) + 7


def word_traits(word: str) -> list[bool]:
    number = digits(word)
    letters = any(c.isalpha() for c in word)
    return [
        *(len(number) >= n for n in STEPS), letters, "@" in word, word.startswith("+"), word.startswith("("), "-" in word,
        word.count(".") == 3, not letters and 12 <= len(number) <= 19 and check_digit_holds(number),
    ]


@dataclass
class Field:
    """Potentials, as logarithms: of traits with labels, of the labels of neighbours, and of those of linked words."""

    traits: np.ndarray
    near: np.ndarray
    alike: np.ndarray

    def links(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """From, to and potential of all links, in both directions; a link and its reverse are half the list apart."""
        for pairs, table in ((words.near, self.near), (words.alike, self.alike)):
            yield pairs[:, 0], pairs[:, 1], table
            yield pairs[:, 1], pairs[:, 0], table.T

    def marginals(self, words: Words, known: np.ndarray, rounds: int = 12) -> np.ndarray:
        """Probability of each label for each word, by loopy message passing; ``known`` labels (not -1) are held fixed."""
        own = words.traits @ self.traits
        own[known >= 0] = -50.0
        own[known >= 0, known[known >= 0]] = 0.0
        links = list(self.links(words))
        sent = [np.zeros((len(a), OTHER + 1)) for a, _, _ in links]
        for _ in range(rounds):
            belief = own.copy()
            for (_, b, _), message in zip(links, sent, strict=True):
                np.add.at(belief, b, message)
            new = []
            for i, (a, _, table) in enumerate(links):
                free = belief[a] - sent[i ^ 1]  # without what the receiver itself has said
                message = log_sum((free[:, :, None] + table).transpose(0, 2, 1))
                new.append((sent[i] + message - log_sum(message)[:, None]) / 2)
            sent = new
        for (_, b, _), message in zip(links, sent, strict=True):
            np.add.at(own, b, message)
        return np.exp(own - log_sum(own)[:, None])

    @classmethod
    def fit(cls, words: Words, labels: np.ndarray, steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> Field:
        """Maximise the likelihood of each word's label given its traits and the labels of all words it is linked with."""
        field = cls(np.zeros((TRAITS, OTHER + 1)), np.zeros((OTHER + 1, OTHER + 1)), np.zeros((OTHER + 1, OTHER + 1)))
        parts = [field.traits, field.near, field.alike]
        first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for step in range(1, steps * bool(len(labels)) + 1):
            chance = words.traits @ field.traits
            for a, b, table in field.links(words):
                np.add.at(chance, b, table[labels[a]])
            off = np.exp(chance - log_sum(chance)[:, None])
            off[np.arange(len(labels)), labels] -= 1
            off /= len(labels)
            slopes = [words.traits.T @ off, np.zeros_like(field.near), np.zeros_like(field.alike)]
            for pairs, slope in ((words.near, slopes[1]), (words.alike, slopes[2])):
                np.add.at(slope, labels[pairs[:, 0]], off[pairs[:, 1]])
                np.add.at(slope.T, labels[pairs[:, 1]], off[pairs[:, 0]])
            for part, slope, m, v in zip(parts, slopes, first, second, strict=True):
                slope += decay * part
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                part -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return field


def log_sum(x: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of exponentials along the last axis."""
    most = x.max(axis=-1, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=-1)) + most[..., 0]


def rewritten(kind: int, text: str, rng: np.random.Generator) -> str:
    """Another way to write what a pattern has found, which no pattern claims."""
    if KINDS[kind] == "email":
        return text.split("@")[0]
    number = digits(text)
    if KINDS[kind] == "ip":
        return text.replace(".", "_")
    if KINDS[kind] == "card":
        return ".".join(re.findall(".{1,4}", number))
    return rng.choice([f"{number[-7:-4]}-{number[-4:]}", f"({number[-10:-7]}) {number[-7:-4]}-{number[-4:]}", number[-10:]])


def learn(texts: list[str], seed: int = 5) -> Field:
    """Fit the field to texts labelled by the patterns, with rewritten mentions of their own and of other texts added."""
    rng = np.random.default_rng(seed)
    found = [pattern_spans(t) for t in texts]
    rich = [k for k, spans in enumerate(found) if spans]
    made, spans = [], []
    for place, k in enumerate(rich):
        text, own = texts[k], list(found[k])
        for source, changed in ((k, False), (k, True), (rich[place - 1], False)):
            start, kind, end = found[source][rng.integers(len(found[source]))]
            mention = rewritten(kind, texts[source][start:end], rng)
            if changed:
                mention = re.sub("[0-9]", lambda d: str((int(d[0]) + rng.integers(1, 10)) % 10), mention[::-1], count=3)[::-1]
            text += " and "
            if source == k and not changed:
                own.append((len(text), kind, len(text) + len(mention)))
            text += mention
        made.append(text + " .")
        spans.append(own)
    words = Words.of(made)
    labels = words.labels(spans)
    return Field.fit(words, np.where(labels < 0, OTHER, labels))


def further_spans(texts: list[str], found: list[list[Span]], field: Field) -> list[list[Span]]:
    """Spans of words that the field is sure of and no pattern has found; neighbours of one kind form one span."""
    words = Words.of(texts)
    known = words.labels(found)
    chance = field.marginals(words, known)
    kind = np.where((known < 0) & (chance.max(axis=1, initial=0) >= SURE), chance.argmax(axis=1), OTHER)
    joined = set(words.near[kind[words.near[:, 0]] == kind[words.near[:, 1]], 1].tolist())
    out: list[list[Span]] = [[] for _ in texts]
    for i in np.flatnonzero(kind != OTHER).tolist():
        k, start, end = words.spans[i]
        if i in joined:
            start = out[k].pop()[0]
        out[k].append((start, int(kind[i]), end))
    return out


def find_personal_data(documents: DataFrame, max_documents: int = 2000, max_bytes: int = 20_000, seed: int = 5) -> DataFrame:
    """Add ``personal_data``: the spans of personal data in ``text``, by start and then kind.

    Each has its ``kind``, its ``start`` and ``end`` in characters (the end is not part of it), and
    ``base``, whether a pattern found it. The random field learns from at most ``max_documents``
    different texts of at most ``max_bytes`` bytes that hold digits or an @, picked by their
    hash; all texts are searched whole. Null and empty texts have no spans, repeated rows
    the same ones. A column named ``personal_data`` is replaced.
    """
    telling = documents.select("text", F.xxhash64("text", F.lit(seed)).alias("place")).where(
        (F.octet_length("text") <= max_bytes) & F.col("text").rlike("@|[0-9]{3}")
    )
    last = telling.select("place").distinct().orderBy("place").limit(max_documents).agg(F.max("place")).first()[0]  # only hashes are sorted
    sample = telling.where(F.col("place") <= F.lit(last)).groupBy("place").agg(F.min("text").alias("text")).orderBy("place").toArrow()
    field = documents.sparkSession.sparkContext.broadcast(learn(sample.column("text").to_pylist(), seed))
    return with_computed(documents, [StructField("personal_data", SPANS)], span_finder(lambda: field.value))


def span_finder(field: Callable[[], Field]) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

    def find(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        held = [(i, t) for i, t in enumerate(t.as_py() for t in batch.column("text")) if t and re.search("[0-9@]", t)]
        texts = [t for _, t in held]
        found = [pattern_spans(t) for t in texts]
        for (i, _), base, more in zip(held, found, further_spans(texts, found, field()), strict=True):
            spans = sorted([(*s, True) for s in base] + [(*s, False) for s in more])
            rows[i] = [{"kind": KINDS[kind], "start": start, "end": end, "base": b} for start, kind, end, b in spans]
        return {"personal_data": pa.array(rows, pa.list_(kinds))}

    return find


def personal_data_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: spans of each kind found by patterns, their digest, and all spans as text."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("personal_data", lambda s: s.base)
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    kinds = F.transform(base, lambda s: s.kind)
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("personal_data")).alias("spans"))
