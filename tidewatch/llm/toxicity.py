"""Toxicity from gradient-boosted trees over dense text features, calibrated by isotonic regression.

The lexicon is learned: words, and beginnings of words, that occur in labelled
toxic documents far more often than in others, in whatever language. The trees
see how dense these words are, how near they stand to a second-person pronoun,
and the rates of capitals, punctuation and obfuscated spelling. Features for
training come from a lexicon that has not seen the document, and the isotonic
steps from trees that have not either. All documents are then scored in parallel.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tidewatch.llm.frames import read_table, with_computed
from tidewatch.llm.labelled import in_part, labelled_sample

EDGES = ".,;:!?\"'()[]{}<>«»“”„’‘…-–—¡¿|"
SHOUTS = re.compile(r"[!?]{2,}|!")
# Letters, then digits or symbols that stand for letters, then letters again.
DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]+(?:[0134578@$*!|+]+[^\W\d_]+)+")
DISGUISES = str.maketrans("0134578@$!|+", "oieastbasiit", "*")
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro".split()
)
NEAR = 4  # words on either side
STEMS = (4, 5, 6)  # letters
BINS, DEPTH, TREES, RATE, FOLDS = 32, 3, 60, 0.2, 4


def plain_words(text: str) -> list[str]:
    return [w.strip(EDGES) for w in text.lower().split()]


@dataclass(frozen=True)
class Lexicon:
    words: frozenset[str]
    stems: frozenset[str]

    @classmethod
    def learn(cls, texts: list[str], toxic: np.ndarray, least: int = 3, odds: float = 12.0) -> Lexicon:
        """Words and word beginnings in at least ``least`` toxic texts, ``odds`` times as common there as elsewhere."""
        found = {True: (Counter(), Counter()), False: (Counter(), Counter())}
        for text, bad in zip(texts, toxic, strict=True):
            words = {w for w in plain_words(text) if w}
            found[bool(bad)][0].update(words)
            found[bool(bad)][1].update({w[:n] for w in words for n in STEMS if len(w) >= n})
        scale = max(1, int((~toxic).sum())) / max(1, int(toxic.sum()))
        pick = lambda i, n: frozenset(
            w for w, k in found[True][i].items() if k >= n and k * scale >= odds * (found[False][i][w] + 0.5)
        )
        return cls(pick(0, least), pick(1, 2 * least))

    def features(self, text: str) -> list[float]:
        words = plain_words(text)
        n = max(1, len(words))
        disguised = DISGUISED.findall(text)
        for word in disguised:
            words.append(word.lower().translate(DISGUISES))
        listed = [] if self.words.isdisjoint(words) else [i for i, w in enumerate(words) if w in self.words]
        begun = sum(w[:4] in self.stems or w[:5] in self.stems or w[:6] in self.stems for w in words)
        addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in listed)
        spoken_to = sum(w in SECOND_PERSON for w in words)
        letters = max(1, len(text))
        return [
            len(listed) / n, np.log1p(len(listed)), begun / n, np.log1p(begun), addressed / n, spoken_to / n,
            sum(map(str.isupper, text)) / letters, len(SHOUTS.findall(text)) / n, text.count("*") / letters,
            len(disguised) / n, np.log1p(n),
        ]


N_FEATURES = 11


@dataclass
class BoostedTrees:
    """Complete trees of equal depth: a feature and limit for each inner node, a value for each leaf."""

    base: float
    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> BoostedTrees:
        limits = [np.unique(np.quantile(f, np.arange(1, BINS) / BINS)) for f in x.T]
        binned = np.stack([np.searchsorted(cut, f) for cut, f in zip(limits, x.T, strict=True)], axis=1)
        mean = np.clip((y * cost).sum() / cost.sum(), 1e-3, 1 - 1e-3)
        base = float(np.log(mean / (1 - mean)))
        output, grown = np.full(len(y), base), []
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-output))
            slope, bend = cost * (y - p), cost * p * (1 - p)
            node, feature, limit = np.zeros(len(y), int), np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf)
            for level in range(DEPTH):
                first, width = 2**level - 1, 2**level
                best = np.full(width, 1e-6)
                for f, cut in enumerate(limits):
                    cell = (node - first) * BINS + binned[:, f]
                    g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                    h = np.bincount(cell, bend, width * BINS).reshape(width, BINS).cumsum(axis=1)
                    rest, left = g[:, -1:] - g, h[:, -1:] - h
                    gain = (g**2 / (h + 1) + rest**2 / (left + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1))[:, : len(cut)]
                    if not gain.size:
                        continue
                    at = gain.argmax(axis=1)
                    for k in np.flatnonzero(gain[np.arange(width), at] > best):
                        best[k], feature[first + k], limit[first + k] = gain[k, at[k]], f, cut[at[k]]
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
            leaf = node - (2**DEPTH - 1)
            value = RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, bend, 2**DEPTH) + 1)
            output += value[leaf]
            grown.append((feature, limit, value))
        return cls(base, *map(np.array, zip(*grown, strict=True)))

    def output(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, value in zip(self.features, self.limits, self.values, strict=True):
            node = np.zeros(len(x), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - (2**DEPTH - 1)]
        return total


def isotonic(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing step function closest to ``y`` over ``x``, by pooling neighbours that fall."""
    at, tie = np.unique(x, return_inverse=True)
    totals, weights = np.bincount(tie, y * cost), np.bincount(tie, cost)
    blocks: list[list[float]] = []  # weighted sum, weight, first and last x
    for value, total, weight in zip(at.tolist(), totals.tolist(), weights.tolist(), strict=True):
        blocks.append([total, weight, value, value])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, weight, _, last = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += weight
            blocks[-1][3] = last
    points = [(at, total / weight) for total, weight, first, last in blocks for at in dict.fromkeys((first, last))]
    return np.array([a for a, _ in points]), np.array([b for _, b in points])


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    steps: tuple[np.ndarray, np.ndarray]

    @classmethod
    def train(cls, texts: list[str], toxic: np.ndarray, cost: np.ndarray) -> ToxicityModel:
        fold, cost = np.arange(len(texts)) % FOLDS, cost * (len(cost) / cost.sum())
        learn = lambda rows: Lexicon.learn([texts[i] for i in np.flatnonzero(rows)], toxic[rows])
        x, output = np.empty((len(texts), N_FEATURES)), np.empty(len(texts))
        for k in range(FOLDS):
            lexicon = learn(fold != k)
            x[fold == k] = [lexicon.features(texts[i]) for i in np.flatnonzero(fold == k)]
        y = toxic.astype(float)
        for k in range(FOLDS):
            rest = fold != k
            output[~rest] = BoostedTrees.fit(x[rest], y[rest], cost[rest]).output(x[~rest])
        return cls(learn(fold >= 0), BoostedTrees.fit(x, y, cost), isotonic(output, y, cost))

    def scores(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        return np.interp(self.trees.output(np.array([self.lexicon.features(t) for t in texts])), *self.steps)


def score_toxicity(
    documents: DataFrame, labels: DataFrame, held_out: tuple[int, int] = (4, 2), per_class: int = 2400,
    max_sample_bytes: int = 20_000,
) -> DataFrame:
    """Add ``toxicity_score``: the calibrated probability, 0 to 1, that a document is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values and null ids are
    ignored). The model learns from at most ``per_class`` documents of either label,
    each of at most ``max_sample_bytes`` bytes, and never from the part that
    ``held_out`` = (parts, part) names. Only the text enters a score. Null texts
    score as empty ones. With fewer than 30 labelled documents every score is the
    share of toxic labels. A column named ``toxicity_score`` is replaced.
    """
    sample, share = labelled_sample(documents, labels, "toxic", held_out, per_class, max_sample_bytes)
    rows = sample.orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
    toxic = rows.column("label").to_numpy() == 1
    if len(toxic) < 30 or toxic.all() or not toxic.any():
        return documents.withColumn("toxicity_score", F.lit(float(share)))
    cost = np.where(toxic, share / toxic.sum(), (1 - share) / (~toxic).sum())
    held = documents.sparkSession.sparkContext.broadcast(ToxicityModel.train(rows.column("text").to_pylist(), toxic, cost))

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"toxicity_score": pa.array(held.value.scores([t.as_py() or "" for t in batch.column("text")]), pa.float64())}

    return with_computed(documents, [StructField("toxicity_score", DoubleType())], score)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out of training."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_toxicity(documents.select("doc_id", "text"), labels, held_out=(4, 2))
    return scored.select(
        "doc_id", in_part(F.col("doc_id"), 4, 2).alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.3).cast("int").alias("predicted"),
    )
