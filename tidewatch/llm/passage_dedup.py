"""Remove passages that repeat, byte for byte, in documents with smaller ids.

Two places of a text repeat each other when the suffixes that start there share a
long enough prefix. Only sampled suffixes are grouped: every window of ``length``
bytes holds one anchor, its run of ``GRAM`` bytes with the smallest hash, and equal
windows hold it at the same place. What holds for an anchor's surroundings is then
carried over to all windows it stands for:

1. Anchors whose bytes occur in one document only are dropped, by a fixed-size bit
   set that Spark builds from packed hashes.
2. Anchors whose whole surroundings occur in an earlier document give a repeat for
   all their windows at once.
3. Where surroundings differ, the windows of one anchor for each kind of surroundings
   are compared one by one.

Texts that occur as a whole in an earlier document skip all this.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.frames import read_table, saved
from tidewatch.llm.keyfilter import BitSet, key_filter, may_contain
from tidewatch.llm.words import powers, mixed
from tidewatch.session import setting, shuffles_removed

GRAM = 20
PIECE = 1 << 17  # window starts read at a time
PORTION = 1 << 20  # bytes of text whose rows are made at once: rows of anchors and windows are several times larger
GRAM_PORTION = 1 << 23  # the same for packed hashes, which are smaller than the text and repeat less in large portions
KEY_BITS = 28  # of the bit set of repeated anchors
BUCKET_KEYS = 1_000_000
SLICE_ANCHORS = 50_000  # whose windows one task compares
GRAM_KINDS = 50_000  # kinds of surroundings of one anchor that are compared in one task
BATCH_BYTES_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


@dataclass
class Anchors:
    """Anchors of some texts: the windows ``start`` to ``start + count - 1`` of text ``owner`` share each of them."""

    owner: np.ndarray
    start: np.ndarray
    count: np.ndarray
    gram: np.ndarray  # hash of the anchor's own bytes
    around: np.ndarray  # hash of all bytes of its windows, and of the anchor's place in them

    def take(self, keep: np.ndarray) -> Anchors:
        return Anchors(*(getattr(self, f)[keep] for f in self.__dataclass_fields__))


def _ranges(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of start, start + 1, ... for every row."""
    row = np.repeat(np.arange(len(start)), count)
    first = np.cumsum(count) - count
    return row, start[row] + np.arange(len(row)) - first[row]


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[list[tuple[int, int]], bytes, np.ndarray]]:
    """Joined bytes of some texts, or of a part of a long one, with their owners, offsets and lengths."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(0, len(text) - length + 1), PIECE):
            part = text[start : start + PIECE + length - 1]
            held.append((i, start, part))
            size += len(part)
            if size >= PIECE:
                yield [(i, s) for i, s, _ in held], b"".join(p for *_, p in held), np.array([len(p) for *_, p in held])
                held, size = [], 0
    if held:
        yield [(i, s) for i, s, _ in held], b"".join(p for *_, p in held), np.array([len(p) for *_, p in held])


class Hasher:
    """Hashes of any stretch of some bytes, read off running sums."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        self.up, self.down = powers(1 << max(19, (len(codes) + 1).bit_length()))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * self.up[: len(codes)], out=self.sums[1:])

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def runs(self, width: int) -> np.ndarray:
        """Order of all runs of ``width`` bytes: 32 bits of their hashes."""
        n = len(self.sums) - width
        x = (self.sums[width:] - self.sums[:n]) * self.down[:n]
        x ^= x >> np.uint64(29)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return (x >> np.uint64(32)).astype(np.uint32)


def find_anchors(texts: list[bytes], length: int) -> Iterator[tuple[Anchors, Hasher, np.ndarray]]:
    """Anchors of all windows, by piece, with the piece's hashes and the place of each anchor's first window in it."""
    for owners, data, sizes in _pieces(texts, length):
        hasher = Hasher(data)
        order = hasher.runs(GRAM)
        wide = length - GRAM + 1  # runs in a window
        least, have = order, 1
        while have < wide:
            step = min(have, wide - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        ends = np.cumsum(sizes)
        _, window = _ranges(ends - sizes, np.maximum(sizes - length + 1, 0))
        lows = least[window]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(lows) != 0) | (np.diff(window) != 1)]))
        first, last = window[new], window[np.append(new[1:], len(window)) - 1]
        # In a stretch of windows with one smallest value, a window's anchor is the next place that has it.
        row, place = _ranges(first, last - first + wide)
        same = order[place] == lows[new][row]
        row, place = row[same], place[same]
        before = np.where(np.concatenate([[False], row[1:] == row[:-1]]), np.concatenate([[0], place[:-1]]) + 1, 0)
        start, stop = np.maximum(first[row], before), np.minimum(last[row], place)
        keep = start <= stop
        start, stop, place = start[keep], stop[keep], place[keep]
        part = np.searchsorted(ends, start, side="right")
        owner, offset = np.array([o for o, _ in owners]), np.array([s for _, s in owners])
        around = hasher.stretch(start, stop + length) + mixed((place - start).astype(np.uint64) + np.uint64(1))
        yield Anchors(
            owner[part], start - (ends - sizes)[part] + offset[part], stop - start + 1, hasher.stretch(place, place + GRAM), around
        ), hasher, start


class Copies:
    """Tells documents whose whole text occurs in an earlier one, from a bit set of fixed size.

    Originals that share a bit with a copy are taken out of it. A copy this hides is
    read like any other document, which gives the same result.
    """

    def __init__(self, documents: DataFrame):
        texts = saved(
            documents.where("doc_id IS NOT NULL").select(
                "doc_id", "entry", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), F.octet_length("text").alias("size")
            ),
            "text-keys",
        )
        self.total = texts.agg(F.sum("size")).first()[0] or 0
        first = texts.groupBy("a", "b", "size").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        seen = key_filter(texts.join(first, ["a", "b", "size"]).where("doc_id > first"), F.col("entry"))

        def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(may_contain(seen.value, batch.column("entry").to_numpy())))

        originals = texts.join(first, ["a", "b", "size"], "left").where("first IS NULL OR doc_id = first").select("entry")
        kept = key_filter(originals.mapInArrow(mistaken, "entry long"), F.col("entry"))
        self.held = documents.sparkSession.sparkContext.broadcast(BitSet(seen.value.words & ~kept.value.words))

    def find(self):
        """A function from entries to whether they are copies, to be sent to tasks."""
        held = self.held
        return lambda entry: may_contain(held.value, entry)


def portions(batches: Iterator[pa.RecordBatch], size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """Slices with up to about ``size`` bytes of ``text`` each, or a single longer one."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
        first = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
        for start, stop in zip(first, [*first[1:], batch.num_rows], strict=True):
            yield batch.slice(start, stop - start)


def scan(documents: DataFrame, copies: Copies, emit: Callable[..., pa.RecordBatch], schema: str, size: int = PORTION) -> DataFrame:
    """Rows of ``emit(ids, entries, texts)`` over the documents that are no whole copies, ``size`` bytes of text at a time."""
    is_copy = copies.find()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, size):
            batch = batch.filter(pa.array(~is_copy(batch.column("entry").to_numpy())))
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield emit(batch.column("doc_id").to_numpy(), batch.column("entry").to_numpy(), texts)

    return documents.where("doc_id IS NOT NULL").select("doc_id", "entry", "text").mapInArrow(run, schema)


def joined(parts: list[np.ndarray], kind: type = np.int64) -> pa.Array:
    return pa.array(np.concatenate([np.empty(0, kind), *parts]).view(np.int64))


def repeated_grams(documents: DataFrame, copies: Copies, length: int) -> Broadcast:
    """Bit set of the anchors whose bytes occur in more than one document.

    Hashes travel as packed six-byte values, in buckets by their first bits. A
    task sends a hash at most twice per batch, however many documents share it.
    """
    bits = min(KEY_BITS - 6, max(4, int(copies.total // 16 // BUCKET_KEYS).bit_length()))
    own = KEY_BITS - bits  # bits of a place within its bucket

    def pack(ids: np.ndarray, entries: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        found = [np.empty(0, np.uint64)]
        for anchors, *_ in find_anchors(texts, length):
            order = np.lexsort((anchors.owner, anchors.gram))
            gram, owner = anchors.gram[order], anchors.owner[order]
            found.append(gram[np.concatenate([[True], (np.diff(owner) != 0) | (gram[1:] != gram[:-1])])])
        keys = np.sort(np.concatenate(found) >> np.uint64(16))
        keys = keys[np.concatenate([[True, True], keys[2:] != keys[:-2]])[: len(keys)]]
        bucket = (keys >> np.uint64(48 - bits)).astype(np.int64)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        short = keys.view(np.uint8).reshape(-1, 8)[:, :6]
        blobs = [b.tobytes() for b in np.split(short, first[1:])][: len(first)]
        return pa.RecordBatch.from_arrays([pa.array(bucket[first]), pa.array(blobs, pa.binary())], names=["bucket", "keys"])

    def repeated(part: pa.Table) -> pa.Table:
        short = np.frombuffer(b"".join(part.column("keys").to_pylist()), np.uint8).reshape(-1, 6)
        keys = np.sort(np.pad(short, ((0, 0), (0, 2))).view(np.uint64).ravel())
        place = (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(48 - KEY_BITS)) & np.uint64((1 << own) - 1)
        held = np.zeros(1 << own, bool)
        held[place.astype(np.int64)] = True
        return pa.table({"bucket": part.column("bucket")[:1], "held": pa.array([np.packbits(held, bitorder="little").tobytes()], pa.binary())})

    with shuffles_removed(documents.sparkSession):
        parts = scan(documents, copies, pack, "bucket long, keys binary", GRAM_PORTION).groupBy("bucket").applyInArrow(repeated, "bucket long, held binary").toArrow()
    out = np.zeros((1 << bits, (1 << own) // 8), np.uint8)
    for bucket, held in zip(parts.column("bucket").to_pylist(), parts.column("held").to_pylist(), strict=True):
        out[bucket] = np.frombuffer(held, np.uint8)
    return documents.sparkSession.sparkContext.broadcast(BitSet(out.ravel().view(np.int64)))


def repeated_spans(documents: DataFrame, copies: Copies, length: int) -> DataFrame:
    """``entry``, ``start`` and ``stop`` of stretches whose every window also starts in an earlier document."""
    held = repeated_grams(documents, copies, length)

    def shared(anchors: Anchors) -> np.ndarray:
        place = (anchors.gram >> np.uint64(64 - KEY_BITS)).astype(np.int64)
        return np.flatnonzero(held.value.has(place))

    def list_anchors(ids: np.ndarray, entries: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        found = [a.take(shared(a)) for a, *_ in find_anchors(texts, length)]
        return pa.RecordBatch.from_arrays(
            [joined([a.gram for a in found], np.uint64), joined([a.around for a in found], np.uint64), joined([ids[a.owner] for a in found]),
             joined([entries[a.owner] for a in found]), joined([a.start for a in found]), joined([a.start + a.count - 1 + length for a in found])],
            names=["gram", "around", "doc_id", "entry", "start", "stop"],
        )

    schema = "gram long, around long, doc_id long, entry long, start long, stop long"
    anchors = saved(scan(documents, copies, list_anchors, schema), "shared-anchors")
    kinds = saved(anchors.groupBy("gram", "around").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "anchor-surroundings")
    whole = anchors.join(kinds.where("first < last").select("around", "first"), "around").where("doc_id > first").select("entry", "start", "stop")
    whole = saved(whole, "repeated-surroundings")  # on its own, so that its shuffle is gone before windows are compared

    # One anchor for each kind of surroundings stands for all; its windows are compared where an anchor has several kinds.
    several = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("first").alias("a"), F.max("last").alias("b")).where("kinds > 1 AND a < b")
    asked = saved(kinds.join(several.select("gram", "kinds"), "gram").select("around", "first", "kinds"), "compared-anchors")
    one_task, spread = F.col("kinds") <= GRAM_KINDS, F.col("kinds") > GRAM_KINDS
    name = F.expr("around ^ shiftleft(first, 17) ^ first")
    together = windows_in_tasks(documents, copies, key_filter(asked.where(one_task), name, bits=1 << KEY_BITS), asked.where(one_task).count(), length)
    return whole.unionByName(together).unionByName(
        windows_in_join(documents, copies, key_filter(asked.where(spread), name), length) if not asked.where(spread).isEmpty() else together.limit(0)
    )


def asked_for(held: BitSet, anchors: Anchors, doc: np.ndarray) -> np.ndarray:
    return np.flatnonzero(may_contain(held, anchors.around.view(np.int64) ^ (doc << 17) ^ doc))


def windows_in_tasks(documents: DataFrame, copies: Copies, asked: Broadcast, n_anchors: int, length: int) -> DataFrame:
    """Repeated stretches among the windows of the anchors asked for.

    Equal windows have equal anchors, so all windows of an anchor's bytes are compared
    in one task. They travel packed, one row for each anchor.
    """
    slices = max(1, -(-n_anchors // SLICE_ANCHORS))

    def pack(ids: np.ndarray, entries: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        slice_, doc, entry, start, packed = [], [], [], [], []
        for anchors, hasher, at in find_anchors(texts, length):
            keep = asked_for(asked.value, anchors, ids[anchors.owner])
            own, at = anchors.take(keep), at[keep]
            _, place = _ranges(at, own.count)
            data, ends = hasher.stretch(place, place + length).tobytes(), 8 * np.cumsum(own.count)
            packed += [data[a:b] for a, b in zip((ends - 8 * own.count).tolist(), ends.tolist(), strict=True)]
            slice_.append((own.gram % np.uint64(slices)).astype(np.int64))
            doc.append(ids[own.owner])
            entry.append(entries[own.owner])
            start.append(own.start)
        return pa.RecordBatch.from_arrays(
            [joined(slice_), joined(doc), joined(entry), joined(start), pa.array(packed, pa.binary())], names=["slice", "doc_id", "entry", "start", "windows"]
        )

    def compare(part: pa.Table) -> pa.Table:
        packed = part.column("windows").to_pylist()
        windows = np.frombuffer(b"".join(packed), np.uint64)
        row, place = _ranges(part.column("start").to_numpy(), np.array([len(p) // 8 for p in packed]))
        doc = part.column("doc_id").to_numpy()[row]
        order = np.lexsort((doc, windows))
        new = np.concatenate([[True], np.diff(windows[order]) != 0])
        first = doc[order][new][np.cumsum(new) - 1]
        found = np.zeros(len(windows), bool)
        found[order] = doc[order] > first
        at = np.flatnonzero(found)
        opens = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(row[at]) != 0)])[: len(at)]
        closes = np.append(opens[1:], True)[: len(at)]
        return pa.table({"entry": part.column("entry").to_numpy()[row[at[opens]]], "start": place[at[opens]], "stop": place[at[closes]] + length})

    rows = scan(documents, copies, pack, "slice long, doc_id long, entry long, start long, windows binary")
    return rows.groupBy("slice").applyInArrow(compare, "entry long, start long, stop long")


def windows_in_join(documents: DataFrame, copies: Copies, asked: Broadcast, length: int) -> DataFrame:
    """The same for anchors with so many kinds of surroundings that their windows must be spread over tasks."""

    def list_windows(ids: np.ndarray, entries: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        hashes, owner, start = [], [], []
        for anchors, hasher, at in find_anchors(texts, length):
            doc = ids[anchors.owner]
            keep = asked_for(asked.value, anchors, doc)
            row, place = _ranges(at[keep], anchors.count[keep])
            hashes.append(hasher.stretch(place, place + length))
            owner.append(anchors.owner[keep][row])
            start.append(anchors.start[keep][row] + place - at[keep][row])
        return pa.RecordBatch.from_arrays(
            [joined(hashes, np.uint64), joined([ids[o] for o in owner]), joined([entries[o] for o in owner]), joined(start)],
            names=["window", "doc_id", "entry", "start"],
        )

    windows = saved(scan(documents, copies, list_windows, "window long, doc_id long, entry long, start long"), "text-windows")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return windows.join(first, "window").where("doc_id > first").select("entry", "start", (F.col("start") + length).alias("stop"))


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest spans that cover the same bytes."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.concatenate([[True], starts[1:] > stops[:-1]])
    return starts[new], stops[np.append(np.flatnonzero(new)[1:] - 1, len(stops) - 1)]


def drop_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte that lies in a run of ``length`` bytes which also starts in a document with a smaller id.

    Runs are judged on the texts as given, overlaps count, and none crosses a
    document's end. Returns one row per row of ``documents``: ``doc_id``, ``n_bytes``
    (UTF-8), ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the remaining
    bytes. Null texts count as empty. Rows without an id are left whole and make
    nothing else go; rows that share an id do not shorten each other.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    id_, text = F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))
    documents = documents.select(id_.alias("doc_id"), text.alias("text"), F.xxhash64(id_, text).alias("entry"))
    with setting(documents.sparkSession, BATCH_BYTES_CONF, BATCH_BYTES):
        copies = Copies(documents)
        spans = saved(repeated_spans(documents, copies, length), "repeated-spans")
        cut, is_copy = key_filter(spans, F.col("entry")), copies.find()

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            entry = batch.column("entry").to_numpy()
            copy = is_copy(entry) & batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            texts = batch.column("text").cast(pa.binary())
            size = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1])
            gone = copy & (size >= length)
            keep = np.flatnonzero(copy | ~may_contain(cut.value, entry))
            rows = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(np.where(gone, size, 0), pa.int64()), pa.array(gone.astype(np.int64)),
                 pc.if_else(pa.array(gone), pa.scalar(b"", pa.binary()), texts)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )
            yield rows.take(pa.array(keep))

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            entry = batch.column("entry").to_numpy()
            copy = is_copy(entry) & batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(~copy & may_contain(cut.value, entry)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            out = []
            for text, starts, stops in zip(batch.column("text"), batch.column("starts"), batch.column("stops"), strict=True):
                text = text.as_py().encode()
                if not starts.is_valid:
                    out.append((len(text), 0, 0, text))
                    continue
                starts, stops = merged(starts.values.to_numpy(), stops.values.to_numpy())
                kept = b"".join(text[a:b] for a, b in zip([0, *stops.tolist()], [*starts.tolist(), len(text)], strict=True))
                out.append((len(text), len(text) - len(kept), len(starts), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[i] for r in out], k) for i, k in enumerate(kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    by_text = spans.groupBy("entry").agg(F.collect_list(F.struct("start", "stop")).alias("s")).select("entry", "s.start", "s.stop")
    by_text = by_text.withColumnsRenamed({"start": "starts", "stop": "stops"})
    open_ = documents.mapInArrow(touched, documents.schema).join(by_text, "entry", "left").select("doc_id", "text", "starts", "stops")
    return documents.mapInArrow(untouched, schema).unionByName(open_.mapInArrow(remove, schema))


def repeated_passage_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, what was removed as repeated from earlier documents, and a digest of the bytes that stay."""
    cut = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
