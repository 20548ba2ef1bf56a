"""Document quality from a byte-level convolutional network.

A text's UTF-8 bytes are cut into chunks that overlap by the width of a filter,
so that every byte of the document lies in some window. Learned filters slide
over each chunk, the strongest response per chunk is kept, and a small layer turns
the mean of these maxima over all chunks into one probability. It also sees how
full the chunks are, as short texts have weaker maxima. The network is trained in
numpy on a bounded sample of labelled documents and scores all documents in
parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tidewatch.llm.frames import read_table, with_computed
from tidewatch.llm.labelled import in_part, labelled_sample

WIDTH, STRIDE, CHUNK = 8, 2, 256  # bytes: of a filter, between windows, between chunks
CODE, FILTERS, HIDDEN = 4, 24, 12  # numbers per byte, filters, units that combine their maxima
PASS_CHUNKS = 256  # chunks handled at a time
RATE, DECAY, PASSAGE_COST, BATCH = 0.01, 1e-4, 0.2, 48


def chunked(text: bytes) -> np.ndarray:
    """The bytes of each chunk as a row, the last one padded with zero bytes."""
    n = max(1, -(-len(text) // CHUNK))
    padded = np.frombuffer(text.ljust(n * CHUNK + WIDTH - STRIDE, b"\0"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - STRIDE)[::CHUNK]


@dataclass
class ByteNetwork:
    codes: np.ndarray  # (256, CODE)
    filters: np.ndarray  # (WIDTH * CODE, FILTERS)
    bias: np.ndarray  # (FILTERS,)
    combine: np.ndarray  # (FILTERS + 2, HIDDEN), the last two rows are for the fill and a constant
    weights: np.ndarray  # (HIDDEN + 1,), the last one is the intercept

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> ByteNetwork:
        normal = lambda *shape: rng.standard_normal(shape).astype(np.float32)
        codes = normal(256, CODE) / 2
        codes[0] = 0  # padding is neutral
        return cls(codes, normal(WIDTH * CODE, FILTERS) / 5, np.zeros(FILTERS, np.float32),
                   normal(FILTERS + 2, HIDDEN) / 5, np.zeros(HIDDEN + 1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.codes, self.filters, self.bias, self.combine, self.weights]

    def pooled(self, chunks: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Strongest response of every filter in each chunk and, if asked for, the window that gave it."""
        coded = self.codes[chunks].reshape(len(chunks), -1)
        windows = np.lib.stride_tricks.sliding_window_view(coded, WIDTH * CODE, axis=1)[:, :: STRIDE * CODE]
        n = windows.shape[1]
        replies = (np.ascontiguousarray(windows).reshape(-1, WIDTH * CODE) @ self.filters).reshape(len(chunks), n, FILTERS)
        return np.maximum(replies.max(axis=1) + self.bias, 0), replies.argmax(axis=1) if where else None

    def chance(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good quality for rows of mean maxima, fill and 1; also the hidden units."""
        hidden = np.tanh(inputs @ self.combine)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.weights[:-1] + self.weights[-1], -30, 30))), hidden

    def score(self, text: bytes) -> float:
        chunks = chunked(text)
        total = sum(self.pooled(chunks[i : i + PASS_CHUNKS])[0].sum(axis=0) for i in range(0, len(chunks), PASS_CHUNKS))
        inputs = np.append(total / len(chunks), [len(text) / (CHUNK * len(chunks)), 1])
        return float(self.chance(inputs[None])[0][0])

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray, costs: np.ndarray) -> list[np.ndarray]:
        """Slopes of the weighted log loss over the chunks of some texts."""
        chunks, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        found = [self.pooled(chunks[i : i + PASS_CHUNKS], where=True) for i in range(0, len(chunks), PASS_CHUNKS)]
        peaks, at = np.concatenate([p for p, _ in found]), np.concatenate([w for _, w in found])
        first = np.cumsum(sizes) - sizes
        fill = np.add.reduceat((chunks[:, :CHUNK] > 0).mean(axis=1), first) / sizes
        inputs = np.column_stack([np.add.reduceat(peaks, first) / sizes[:, None], fill, np.ones(len(texts))]).astype(np.float32)
        chance, hidden = self.chance(inputs)
        off = ((chance - labels) * costs / costs.sum()).astype(np.float32)
        back_hidden = off[:, None] * self.weights[:-1] * (1 - hidden * hidden)
        slope = (back_hidden @ self.combine[:FILTERS].T / sizes[:, None])[owner].astype(np.float32) * (peaks > 0)
        codes, filters = np.zeros_like(self.codes), np.empty_like(self.filters)
        for f in range(FILTERS):
            seen = chunks[np.arange(len(chunks))[:, None], at[:, f, None] * STRIDE + np.arange(WIDTH)]
            filters[:, f] = slope[:, f] @ self.codes[seen].reshape(len(chunks), -1)
            back = slope[:, f, None, None] * self.filters[:, f].reshape(WIDTH, CODE)
            for k in range(CODE):
                codes[:, k] += np.bincount(seen.ravel(), back[:, :, k].ravel(), 256)
        codes[0] = 0  # padding stays neutral
        return [codes, filters, slope.sum(axis=0), inputs.T @ back_hidden, np.append(off @ hidden, off.sum())]


def train(texts: list[bytes], labels: np.ndarray, costs: np.ndarray, steps: int, seed: int) -> ByteNetwork:
    """Fit the network to whole texts by Adam in small batches.

    A short passage of each text is learned too, with its label and a smaller
    weight, since labelled documents of a few words are rare.
    """
    rng = np.random.default_rng(seed)
    lengths = rng.integers(15, 150, len(texts))
    starts = [int(rng.integers(0, max(1, len(t) - n))) for t, n in zip(texts, lengths, strict=True)]
    texts = texts + [t[a : a + n] for t, a, n in zip(texts, starts, lengths, strict=True)]
    labels, costs = np.tile(labels, 2), np.concatenate([costs, PASSAGE_COST * costs])
    net, chunks = ByteNetwork.fresh(rng), [chunked(t) for t in texts]
    first, second = [np.zeros_like(p) for p in net.parts()], [np.zeros_like(p) for p in net.parts()]
    batches: list[np.ndarray] = []
    for step in range(1, steps * bool(texts) + 1):
        if not batches:
            batches = np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH))
        batch = batches.pop()
        slopes = net.gradients([chunks[i] for i in batch], labels[batch], costs[batch])
        for part, slope, m, v in zip(net.parts(), slopes, first, second, strict=True):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            rate = RATE * (1 - step / (steps + 1))
            part -= rate * (m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) + DECAY * part)
    return net


def score_quality(
    documents: DataFrame, labels: DataFrame, held_out: tuple[int, int] = (5, 0), per_class: int = 1200,
    max_sample_bytes: int = 20_000, steps: int = 1000, seed: int = 7,
) -> DataFrame:
    """Add ``quality_score``: the probability, 0 to 1, that a document is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values and null ids are
    ignored, repeated rows count each). The network learns from at most
    ``per_class`` documents of either label, each of at most ``max_sample_bytes``
    bytes, and never from the part that ``held_out`` = (parts, part) names. Only the
    text enters a score. Null texts score as empty ones. Without labelled
    documents every score is the same. A column named ``quality_score`` is replaced.
    """
    sample, share = labelled_sample(documents, labels, "quality", held_out, per_class, max_sample_bytes)
    rows = sample.toArrow()
    known = rows.column("label").to_numpy().astype(np.float32)
    n_good = known.sum()
    costs = np.where(known == 1, share / max(1, n_good), (1 - share) / max(1, len(known) - n_good)).astype(np.float32)
    net = train([t.encode() for t in rows.column("text").to_pylist()], known, costs, steps, seed)
    held = documents.sparkSession.sparkContext.broadcast(net)

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        scores = [held.value.score((t.as_py() or "").encode()) for t in batch.column("text")]
        return {"quality_score": pa.array(scores, pa.float64())}

    return with_computed(documents, [StructField("quality_score", DoubleType())], score)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out of training."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_quality(documents.select("doc_id", "text"), labels, held_out=(5, 0))
    return scored.select(
        "doc_id", in_part(F.col("doc_id"), 5, 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )
