"""Find benchmark items in documents, also with other numbers, names and units.

Words are canonicalised into templates: a number, a name (a capitalised word inside
a sentence) or a unit after a number becomes a placeholder of its type. Windows of
words from documents and items meet in a hash join, once as they are written and
once as templates. Where placeholders are dense, a template window grows until it holds
enough other words; an item too short for any window must be a whole sentence of
the document. Where templates meet, the placeholders must be filled
consistently within a passage: one value of the item always stands for one value of
the document. Another passage may hold the same item with other values.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.frames import read_table, saved
from tidewatch.llm.keyfilter import key_filter, may_contain
from tidewatch.llm.words import mixed, powers, span_bounds, span_hashes, windows, word_hashes
from tidewatch.operators.joins import broadcast_if_small

UNITS = (
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces lb "
    "pound pounds ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day "
    "days week weeks month months year years cent cents dollar dollars euro euros percent degrees mph kmh watt watts volts"
).encode()
SLOTS_SHARE = 0.4  # of a window's words may be placeholders; with more of them it is made wider
SHORTEST, LITERALS = 3, 2  # words of an item that is looked for as a whole, and those that are no placeholders
SHORT_SHARE = 0.8  # of a short item's words must be found, so that one common phrase is not enough
_BYTE = np.arange(256)
_DIGIT = np.isin(_BYTE, list(b"0123456789"))
_CAPITAL = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER = _CAPITAL | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_JOINT = np.isin(_BYTE, list(b".,"))
_STOP = np.isin(_BYTE, list(b".!?:;\n\""))


def _unit_hashes() -> np.ndarray:
    starts, ends = span_bounds(np.frombuffer(UNITS, np.uint8) != 32)
    return np.sort(span_hashes(UNITS, starts, ends))


UNIT_HASHES = _unit_hashes()


def template_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word; its hash, type (0 as written, 1 number, 2 name, 3 unit) and whether it opens a sentence."""
    codes = np.frombuffer(data, np.uint8)
    digit = _DIGIT[codes]
    inside = digit | _LETTER[codes]
    if len(codes) > 2:  # 1,200 and 3.5 are one word
        inside[1:-1] |= _JOINT[codes[1:-1]] & digit[:-2] & digit[2:]
    starts, ends = span_bounds(inside)
    count = lambda mask: np.concatenate([[0], np.cumsum(mask)])
    digits, capitals, stops = count(digit), count(_CAPITAL[codes]), count(_STOP[codes])
    hashes = span_hashes(data, starts, ends)
    number = digits[ends] > digits[starts]
    before = np.concatenate([[0], ends[:-1]])[: len(ends)]
    opens = stops[starts] > stops[before]
    opens[:1] = True
    name = (capitals[ends] - capitals[starts] == 1) & (capitals[starts + 1] > capitals[starts]) & (ends - starts > 1) & ~opens
    at = np.minimum(np.searchsorted(UNIT_HASHES, hashes), len(UNIT_HASHES) - 1)
    unit = (UNIT_HASHES[at] == hashes) & np.concatenate([[False], number[:-1]])[: len(number)]
    return starts, np.column_stack([hashes, np.where(number, 1, np.where(unit, 3, np.where(name, 2, 0))).astype(np.uint64), opens.astype(np.uint64)])


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of words, whatever its length: a polynomial, read off running sums."""
    up, down = powers(1 << max(12, (len(words) + 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])
    return mixed(mixed((sums[ends] - sums[starts]) * down[starts]) + (ends - starts).astype(np.uint64))


def template_spans(kinds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the windows that hold a placeholder: ``width`` words, or more where too few of them are others."""
    literal = np.flatnonzero(kinds == 0)
    needed = width - int(SLOTS_SHARE * width)
    before = np.searchsorted(literal, np.arange(len(kinds)))  # literal words left of each place
    starts = np.flatnonzero(before + needed <= len(literal))
    ends = np.maximum(literal[before[starts] + needed - 1] + 1, starts + width)
    slots = np.concatenate([[0], np.cumsum(kinds > 0)])
    inside = ends <= len(kinds)
    starts, ends = starts[inside], ends[inside]
    filled = slots[ends] > slots[starts]
    return starts[filled], ends[filled]


def whole_length(words: np.ndarray, width: int) -> int:
    """The number of words of an item that has too few for windows, and must be found as a whole; 0 for others."""
    literals = int((words[:, 1] == 0).sum())
    short = len(words) < width or literals < width - int(SLOTS_SHARE * width)
    return len(words) if short and len(words) >= SHORTEST and literals >= LITERALS else 0


def text_windows(words: np.ndarray, width: int, lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hash, start, end and placeholder values of the windows of one text.

    First those of ``width`` words as written, then the templates, then the templates of whole
    sentences (or several) of ``lengths`` words.
    """
    written, kinds, opens = words[:, 0], words[:, 1], np.append(words[:, 2], 1)
    plain = windows(written, width)
    shape = np.where(kinds > 0, kinds, written)
    spans = [template_spans(kinds, width)]
    for n in lengths:
        at = np.flatnonzero((opens[:-n] > 0) & (opens[n:] > 0)) if n <= len(words) else np.empty(0, np.int64)
        spans.append((at, at + n))
    hashes = [plain, *(run_hashes(shape, a, b) + np.uint64(k > 0) for k, (a, b) in enumerate(spans))]
    starts, ends = (np.concatenate([s[side] for s in spans]) for side in (0, 1))
    values, slots = written[kinds > 0].view(np.int64), np.concatenate([[0], np.cumsum(kinds > 0)])
    fills = [values[a:b] for a, b in zip(slots[starts], slots[ends], strict=True)]
    at = np.arange(len(plain))
    return np.concatenate(hashes), np.concatenate([at, starts]), np.concatenate([at + width, ends]), fills


def _window_rows(table: DataFrame, key: str, width: int, lengths: list[int] | None = None, held=None) -> DataFrame:
    """``key``, ``window``, ``place``, ``span``, ``fills``, ``words`` and ``whole`` of every window whose hash may be in the filter.

    Without ``lengths``, short texts are taken as a whole.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = word_hashes([(t.as_py() or "").encode() for t in batch.column("text")], template_words, b".\n")
                fills, columns = [], [[np.empty(0, np.int64)] for _ in range(6)]
                for key_value, words in zip(batch.column("key").to_numpy(zero_copy_only=False), texts, strict=True):
                    own_length = whole_length(words, width) if lengths is None else 0
                    found, place, end, own = text_windows(words, width, lengths or [own_length] * (own_length > 0))
                    keep = np.arange(len(found)) if held is None else np.flatnonzero(may_contain(held.value, found))
                    n_plain = len(found) - len(own)
                    fills += [[] if i < n_plain else own[i - n_plain] for i in keep]
                    same = [np.full(len(keep), v, np.int64) for v in (key_value, len(words), own_length)]
                    for column, values in zip(columns, (same[0], found[keep].view(np.int64), place[keep], (end - place)[keep], *same[1:]), strict=True):
                        column.append(values)
                key_, window, place, span, size, length = (pa.array(np.concatenate(c)) for c in columns)
                yield pa.RecordBatch.from_arrays([key_, window, place, span, pa.array(fills, pa.list_(pa.int64())), size, length],
                                                 names=[key, "window", "place", "span", "fills", "words", "whole"])

    return table.mapInArrow(cut, f"{key} long, window long, place long, span long, fills array<long>, words long, whole long")


Match = tuple[int, int, list[int], list[int], int]  # place in the document and in the item, their placeholder values, words


def agreeing(matches: list[Match]) -> list[tuple[int, int, int]]:
    """Places (document, item) and words of the windows whose placeholders follow one assignment of values."""
    votes: dict[int, Counter] = defaultdict(Counter)
    back: dict[int, Counter] = defaultdict(Counter)
    for _, _, own, item, _ in matches:
        for a, b in zip(own, item, strict=True):
            votes[b][a] += 1
            back[a][b] += 1
    stands_for = {b: max(c, key=lambda a: (c[a], a)) for b, c in votes.items()}
    only = {a: max(c, key=lambda b: (c[b], b)) for a, c in back.items()}
    return [
        (at, place, span) for at, place, own, item, span in matches
        if all(stands_for[b] == a and only[a] == b for a, b in zip(own, item, strict=True))
    ]


def found_words(places: list[tuple[int, int, int]]) -> tuple[int, int]:
    """Item words that lie in a found window, and the most of them in a row at one alignment."""
    covered = {p + i for _, p, span in places for i in range(span)}
    best = first = end = 0
    last = None
    for shift, place, span in sorted({(at - p, p, span) for at, p, span in places}):
        if last not in ((shift, place - 1), (shift, place)):
            first = end = place
        end = max(end, place + span)
        best, last = max(best, end - first), (shift, place)
    return len(covered), best


def best_passage(matches: list[Match], words: int, least: float, in_a_row: int) -> tuple[int, int]:
    """``found_words`` of the passage that holds most of an item of ``words`` words; (0, 0) if none holds ``least`` of them.

    Windows of one passage lie about as far into it as into the item: document place
    minus item place varies by less than half the item, while the next version of the
    item is a whole item away.
    """
    matches = sorted(matches, key=lambda m: m[0] - m[1])
    shifts = [m[0] - m[1] for m in matches]
    reach = [0, *accumulate(m[4] for m in matches)]
    longest = max(m[4] for m in matches)
    best, stop = (0, 0), 0
    for start, shift in enumerate(shifts):
        if start and shifts[start - 1] == shift:
            continue
        while stop < len(shifts) and shifts[stop] - shift <= words // 2:
            stop += 1
        if reach[stop] - reach[start] < least and stop - start + longest - 1 < in_a_row:
            continue
        covered, run = found_words(agreeing(matches[start:stop]))
        if covered >= least or run >= in_a_row:
            best = max(best, (covered, run))
        if covered == words:
            break
    return best


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.5, in_a_row: int = 13
) -> DataFrame:
    """Texts that hold a benchmark item: ``text_key``, ``item_id``, ``words_found``, ``item_words``.

    An item counts as leaked when at least ``share`` of its words, or ``in_a_row``
    of them in one piece, lie in common windows of ``width`` words of one passage,
    whose placeholders agree. Short items need ``SHORT_SHARE`` of their words, up to
    two windows' worth. Items of fewer than ``width`` words, or of hardly anything but
    placeholders, count where they make up whole sentences; those of one or two words
    match nothing. ``text_key`` is ``xxhash64(text)``, so equal texts share one verdict
    and rows without an id have one too. Null texts match nothing. Repeated items are
    reported once.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text", F.xxhash64("item_id", "text").alias("key")).distinct()
    cut = saved(_window_rows(items, "item", width), "benchmark-windows")
    held = key_filter(cut, F.col("window"))
    texts = documents.where("text IS NOT NULL").select(F.xxhash64("text").alias("key"), "text")
    lengths = sorted(r.whole for r in cut.where("whole > 0").select("whole").distinct().collect())  # of short items, so only a few
    own = _window_rows(texts, "text_key", width, lengths, held)
    matches = saved(
        own.drop("words", "whole").distinct().alias("d").join(cut.alias("b"), "window").select(
            "text_key", "item", F.col("d.place").alias("at"), F.col("b.place").alias("place"),
            F.col("d.fills").alias("own"), F.col("b.fills").alias("given"), F.col("b.span").alias("span"), "words",
        ).where("size(own) = size(given)"),
        "window-matches",
    )
    slices = max(1, -(-matches.count() // 50_000))

    def judge(part: pa.Table) -> pa.Table:
        pairs = defaultdict(list)
        for key, item, at, place, fills, given, span, words in zip(*(c.to_pylist() for c in part.columns[:8]), strict=True):
            pairs[key, item, words].append((at, place, fills, given, span))
        out = []
        for (key, item, words), found in pairs.items():
            least = max(share * words, min(SHORT_SHARE * words, 2 * width))
            covered, _ = best_passage(found, words, least, in_a_row)
            if covered:
                out.append((key, item, covered, words))
        return pa.table({n: pa.array([r[i] for r in out], pa.int64()) for i, n in enumerate(("text_key", "item", "words_found", "item_words"))})

    judged = matches.withColumn("slice", F.pmod(F.xxhash64("text_key", "item"), F.lit(slices))).groupBy("slice").applyInArrow(
        judge, "text_key long, item long, words_found long, item_words long"
    )
    return judged.join(items.select("item_id", F.col("key").alias("item")), "item").select(
        "text_key", "item_id", "words_found", "item_words"
    )


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark item; all columns stay as they are."""
    leaked = saved(benchmark_leaks(documents, benchmark).select("text_key").distinct(), "leaked-texts")
    return documents.join(broadcast_if_small(leaked), F.xxhash64(documents["text"]) == leaked["text_key"], "left_anti")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it was found."""
    documents = read_table(spark, tables_dir, "documents")
    leaks = saved(benchmark_leaks(documents, read_table(spark, tables_dir, "benchmark")), "benchmark-leaks")
    return (
        documents.select("doc_id", F.xxhash64("text").alias("text_key")).join(leaks, "text_key")
        .select("doc_id", "item_id", "words_found", "item_words")
    )
