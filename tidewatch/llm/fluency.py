"""Score documents by masked pseudo-likelihood: how well both sides of each word predict it.

The most frequent words of all documents have an entry of their own in a small network.
Rarer ones are dealt by their hash over a thousand shared entries, so that they too are
predicted by, and tell something about, what stands around them. The probability of a shared
entry is divided among its words by how often each occurs in the corpus. The network sums
a vector for each of the words around a position, with separate vectors for each place,
and predicts the word in the middle in two steps: its class, then the word within the class. Every task trains the network on its own
documents, and Spark averages the tasks' weights by the number of words they saw.
After some such rounds over all documents, the log-probabilities of a document's
words add up to its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from tidewatch.llm.frames import read_table, saved, with_computed
from tidewatch.llm.words import word_hashes

CLASS = 64  # words in a class, and classes
PLACES = (-2, -1, 1, 2)
SIZE = 23  # numbers in a word's vector; with the intercept, rows of 24
RATE, BATCH = 0.14, 16384
BLOCK = 4096  # weights averaged together
SENT_WORDS = 4_000_000  # counts of up to so many words are sent to every task; more are joined
SHARED, PAD = 1024, CLASS * CLASS  # entries below SHARED are those of rare words


def shared_entry(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SHARED)).astype(np.int32)


def word_ids(found: list[np.ndarray], known: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, with padding around each text, and the number of words of each text, from the texts' word hashes."""
    pad = np.full(max(PLACES), PAD, np.int32)
    parts = [pad]
    for hashes in found:
        at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
        same = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        own = shared_entry(hashes)
        own[same] = ids[at[same]]
        parts += [own, pad]
    return np.concatenate(parts), np.array([len(f) for f in found], np.int64)


@dataclass
class WindowNetwork:
    around: np.ndarray  # (places, words + 1, SIZE)
    bias: np.ndarray  # (SIZE,)
    classes: np.ndarray  # (SIZE + 1, CLASS), the last row is the intercept
    words: np.ndarray  # (CLASS, SIZE + 1, CLASS)

    @classmethod
    def fresh(cls, counts: np.ndarray) -> WindowNetwork:
        """A network that predicts the plain word frequencies, whatever stands around."""
        rng = np.random.default_rng(5)
        share = np.log((np.pad(counts, (0, CLASS * CLASS - len(counts))) + 0.1) / (counts.sum() + 1)).reshape(CLASS, CLASS)
        net = cls(
            (rng.standard_normal((len(PLACES), PAD + 1, SIZE)) / 4).astype(np.float32), np.zeros(SIZE, np.float32),
            np.zeros((SIZE + 1, CLASS), np.float32), np.zeros((CLASS, SIZE + 1, CLASS), np.float32),
        )
        net.classes[-1], net.words[:, -1] = np.log(np.exp(share).sum(axis=1)), share
        return net

    def parts(self) -> list[np.ndarray]:
        return [self.around, self.bias, self.classes, self.words]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    @classmethod
    def unflat(cls, values: np.ndarray) -> WindowNetwork:
        shapes = [(len(PLACES), PAD + 1, SIZE), (SIZE,), (SIZE + 1, CLASS), (CLASS, SIZE + 1, CLASS)]
        cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
        return cls(*(p.reshape(s).copy() for p, s in zip(np.split(values, cuts), shapes, strict=True)))

    def predict(self, ids: np.ndarray, at: np.ndarray, learn: bool = False) -> tuple[np.ndarray, list]:
        """Log-probability of each word at ``at`` given its surroundings; with ``learn`` also the loss's slopes."""
        target = (ids[at] // CLASS).astype(np.uint16)  # short numbers are sorted fast
        order = np.argsort(target, kind="stable")  # so that the words of a class lie together
        at, target = at[order], target[order]
        near = [ids.take(at + p) for p in PLACES]
        hidden = np.ones((len(at), SIZE + 1), self.around.dtype)
        inner = hidden[:, :-1]
        inner[:] = self.bias
        for table, own in zip(self.around, near, strict=True):
            inner += table.take(own, axis=0)
        np.tanh(inner, out=inner)

        ones = np.ones(CLASS, self.around.dtype)  # a product with it adds rows up faster than a sum

        def softmax(scores: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            """Log-probability of the wanted columns; turns the scores into slopes when learning."""
            rows = np.arange(len(wanted))
            scores -= scores.max()
            chosen = scores[rows, wanted]
            np.exp(scores, out=scores)
            total = scores @ ones
            if learn:
                scores /= total[:, None]
                scores[rows, wanted] -= 1
            return chosen - np.log(total)

        scores = hidden @ self.classes
        log = softmax(scores, target)
        slopes = [hidden.T @ scores] if learn else []
        back = scores @ self.classes.T if learn else None
        place = ids[at] % CLASS
        first = np.flatnonzero(np.diff(target.astype(np.int32), prepend=-1)).tolist()
        for start, stop in zip(first, [*first[1:], len(at)], strict=True):
            table = self.words[target[start]]
            scores = hidden[start:stop] @ table
            log[start:stop] += softmax(scores, place[start:stop])
            if learn:
                slopes.append((target[start], hidden[start:stop].T @ scores))
                back[start:stop] += scores @ table.T
        out = np.empty_like(log)
        out[order] = log
        return out, [near, back[:, :-1] * (1 - inner * inner), slopes] if learn else []


class Trainer:
    """Adagrad on the network of one task."""

    def __init__(self, net: WindowNetwork):
        self.net, self.seen = net, [np.full_like(p, 1e-2) for p in net.parts()]

    def step(self, ids: np.ndarray, at: np.ndarray) -> None:
        _, (near, back, (classes, *words)) = self.net.predict(ids, at, learn=True)
        around, bias, class_sum, word_sum = self.seen
        self._move(self.net.bias, bias, back.sum(axis=0), len(at))
        self._move(self.net.classes, class_sum, classes, len(at))
        for which, slope in words:
            self._move(self.net.words[which], word_sum[which], slope, len(at))
        for place, own in enumerate(near):
            order = np.argsort(own.astype(np.uint16), kind="stable")
            first = np.flatnonzero(np.diff(own[order], prepend=-1))
            slope, rows = np.add.reduceat(back.take(order, axis=0), first), own[order][first]
            table, total = self.net.around[place].take(rows, axis=0), around[place].take(rows, axis=0)
            self._move(table, total, slope, len(at))
            self.net.around[place][rows], around[place][rows] = table, total

    @staticmethod
    def _move(weights: np.ndarray, total: np.ndarray, slope: np.ndarray, n: int) -> None:
        slope = slope / n**0.5  # a plain number, so that the slopes stay short floats
        total += slope * slope
        weights -= RATE * slope / np.sqrt(total)


def vocabulary(documents: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, DataFrame]:
    """Sorted hashes of the frequent words, their ids (by rank, from SHARED), counts by id, and every word's count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = word_hashes([(t.as_py() or "").encode() for t in batch.column("text")])
            words, times = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], names=["word", "times"])

    counts = saved(
        documents.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")), "word-counts"
    )
    top = counts.orderBy(F.desc("times"), "word").limit(CLASS * CLASS - SHARED).toArrow()
    known, times = top.column("word").to_numpy().view(np.uint64), top.column("times").to_numpy()
    shared = -np.bincount(shared_entry(known), times, SHARED)  # leaves the rare words of each entry
    for entry, total in counts.groupBy(F.pmod("word", F.lit(SHARED))).agg(F.sum("times")).collect():
        shared[entry] += total
    order = np.argsort(known)
    return known[order], order + SHARED, np.concatenate([shared, times]), counts


def log_counts(hashes: np.ndarray, words: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Log of how often each word occurs; 0, as for words that occur once, where ``words`` (sorted) lacks it."""
    if not len(words):
        return np.zeros(len(hashes))
    order = np.argsort(hashes)  # sorted words are looked up several times faster
    at = np.minimum(np.searchsorted(words, hashes[order]), len(words) - 1)
    found = np.empty(len(hashes))
    found[order] = np.where(words[at] == hashes[order], logs[at], 0.0)
    return found


def joined_log_counts(documents: DataFrame, known: np.ndarray, repeated: DataFrame) -> DataFrame:
    """``_text`` (hash of a text) and ``_logs``: the log counts of its rare words, added up, by a join with ``repeated``."""
    held = documents.sparkSession.sparkContext.broadcast(known)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                found = word_hashes([(t.as_py() or "").encode() for t in batch.column("text")])
                rare = [np.unique(h[~np.isin(h, held.value)], return_counts=True) for h in found]
                sizes = [len(w) for w, _ in rare]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(batch.column("_text").to_numpy(zero_copy_only=False), sizes)),
                     pa.array(np.concatenate([np.empty(0, np.uint64), *(w for w, _ in rare)]).view(np.int64)),
                     pa.array(np.concatenate([np.empty(0, np.int64), *(n for _, n in rare)])),
                     pa.array(np.concatenate([np.empty(0, np.int64), *(np.arange(n) == 0 for n in sizes)]).astype(np.int64))],
                    names=["_text", "word", "n", "copies"],
                )

    words = documents.select(F.xxhash64("text").alias("_text"), "text").mapInArrow(cut, "_text long, word long, n long, copies long")
    logs = F.sum(F.col("n") * F.coalesce(F.log("times"), F.lit(0.0)))
    return words.join(repeated, "word", "left").groupBy("_text").agg((logs / F.sum("copies")).alias("_logs"))  # equal texts came in together


def encoded(documents: DataFrame, known: np.ndarray, ids: np.ndarray) -> DataFrame:
    """The word ids of all texts, some hundred texts to a row, two bytes to a word."""
    held = documents.sparkSession.sparkContext.broadcast((known, ids))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            rows = [
                word_ids(word_hashes([(t.as_py() or "").encode() for t in texts.slice(start, 500)]), *held.value)[0]
                for start in range(0, len(texts), 500)
            ]
            yield pa.RecordBatch.from_arrays([pa.array([r.astype(np.int16).tobytes() for r in rows], pa.binary())], names=["ids"])

    return documents.select("text").mapInArrow(encode, "ids binary")


def averaged(learned: DataFrame, tasks: int, at_once: int = 256) -> DataFrame:
    """The mean of all tasks' weights, block by block, each counted by the words its task has seen.

    The weights of many tasks are first averaged in groups of at most about ``at_once``,
    so that no group grows with the corpus.
    """

    def average(part: pa.Table) -> pa.Table:
        rows = np.stack([np.frombuffer(w, np.float32) for w in part.column("weights").to_pylist()])
        seen = part.column("seen").to_numpy()
        mean = np.average(rows, axis=0, weights=seen).astype(np.float32)
        return pa.table({"block": part.column("block")[:1], "seen": pa.array([seen.sum()]), "weights": pa.array([mean.tobytes()], pa.binary())})

    while tasks > at_once:
        tasks = -(-tasks // at_once)
        dealt = learned.withColumn("deal", F.pmod(F.xxhash64("weights"), F.lit(tasks)))
        learned = dealt.groupBy("block", "deal").applyInArrow(average, "block int, seen long, weights binary")
    return learned.groupBy("block").applyInArrow(average, "block int, seen long, weights binary")


def train(documents: DataFrame, net: WindowNetwork, known: np.ndarray, ids: np.ndarray, rounds: int) -> WindowNetwork:
    """Train on all documents. In each round a task takes every ``rounds``-th word, so all words are learned once."""
    texts = saved(encoded(documents, known, ids), "word-ids")
    tasks = texts.select(F.spark_partition_id()).distinct().count()
    for turn in range(rounds):
        held = documents.sparkSession.sparkContext.broadcast(net.flat())

        def learn(batches: Iterator[pa.RecordBatch], held=held, turn=turn) -> Iterator[pa.RecordBatch]:
            weights = held.value
            trainer, seen = Trainer(WindowNetwork.unflat(weights)), 0
            for rows in batches:
                for row in rows.column("ids"):
                    words = np.frombuffer(row.as_py(), np.int16).astype(np.int32)
                    at = np.flatnonzero(words != PAD)[turn::rounds]
                    for batch in range(0, len(at), BATCH):
                        trainer.step(words, at[batch : batch + BATCH])
                    seen += len(at)
            if seen:
                blocks = np.split(trainer.net.flat(), np.arange(BLOCK, len(weights), BLOCK))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(blocks)), pa.int32()), pa.array([seen] * len(blocks), pa.int64()),
                     pa.array([b.tobytes() for b in blocks], pa.binary())], names=["block", "seen", "weights"],
                )

        means = averaged(texts.mapInArrow(learn, "block int, seen long, weights binary"), tasks).orderBy("block").toArrow()
        if means.num_rows:
            net = WindowNetwork.unflat(np.frombuffer(b"".join(means.column("weights").to_pylist()), np.float32))
    return net


def score_fluency(documents: DataFrame, rounds: int = 2) -> DataFrame:
    """Add ``n_words`` and ``log_likelihood``: the sum of every word's log-probability given the two words on either side.

    Vocabulary and network come from all rows of ``documents``, whole texts, and null
    texts count as empty ones. A word without an entry of its own in the network has
    the probability of its shared entry, times its share of all occurrences of that
    entry's words. A text without words has a sum of 0. Columns of these names are replaced.
    """
    known, ids, counts, every = vocabulary(documents)
    net = train(documents, WindowNetwork.fresh(counts), known, ids, rounds)
    repeated = every.where("times > 1")
    any_rare = counts[:SHARED].any()
    joined = any_rare and repeated.count() > SENT_WORDS
    sent = repeated.limit(0 if joined or not any_rare else SENT_WORDS).toArrow()
    words, times = sent.column("word").to_numpy().view(np.uint64), sent.column("times").to_numpy()
    order = np.argsort(words)
    own = words[order], np.log(times[order]).astype(np.float32)
    totals = np.log(np.maximum(1, counts[:SHARED]))
    held = documents.sparkSession.sparkContext.broadcast((net, known, ids, own))

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        net, known, ids, own = held.value
        sizes, sums = [np.empty(0, np.int64)], [np.empty(0)]
        for start in range(0, batch.num_rows, 500):
            found = word_hashes([(t.as_py() or "").encode() for t in batch.column("text").slice(start, 500)])
            words, n = word_ids(found, known, ids)
            at = np.flatnonzero(words != PAD)
            log = np.concatenate([np.empty(0), *(net.predict(words, at[i : i + BATCH])[0] for i in range(0, len(at), BATCH))])
            rare = np.flatnonzero(words[at] < SHARED)
            if len(rare):
                log[rare] += log_counts(np.concatenate(found)[rare], *own) - totals[words[at][rare]]
            running = np.concatenate([[0.0], np.cumsum(log)])
            ends = np.cumsum(n)
            sizes.append(n)
            sums.append(running[ends] - running[ends - n])
        return {"n_words": pa.array(np.concatenate(sizes)), "log_likelihood": pa.array(np.concatenate(sums))}

    scored = with_computed(documents, [StructField("n_words", LongType()), StructField("log_likelihood", DoubleType())], score)
    if not joined:
        return scored
    logs = saved(joined_log_counts(documents, known, repeated), "rare-words")
    return (
        scored.join(logs, F.xxhash64(scored["text"]) == logs["_text"], "left")
        .withColumn("log_likelihood", F.col("log_likelihood") + F.coalesce("_logs", F.lit(0.0))).select(scored.columns)
    )


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document, in total and per word."""
    scored = score_fluency(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    per_word = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.select("doc_id", "n_words", "log_likelihood", per_word.alias("per_word"))
