"""Hashes of the words of many texts at once.

A word is a run of characters other than the ASCII blanks (space and
U+0009 to U+000D); A-Z count as a-z. Texts are UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

PIECE = 1 << 18  # bytes hashed at a time
_BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_BLANK_RE = re.compile(rb"[ \t-\r]")
_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_bounds(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of the lower-cased bytes: a polynomial, read off running sums."""
    codes = np.frombuffer(data.lower(), np.uint8)
    up, down = powers(1 << max(19, (len(codes) + 1).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def blank_split(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = span_bounds(~_BLANK[np.frombuffer(data, np.uint8)])
    return starts, span_hashes(data, starts, ends)


def word_hashes(
    texts: list[bytes], read: Callable[[bytes], tuple[np.ndarray, np.ndarray]] = blank_split, gap: bytes = b" "
) -> list[np.ndarray]:
    """For each text, the 64-bit hashes of its words in order.

    ``read`` finds the start and value of each word in some joined texts, and
    ``gap`` stands between them; long texts are read in pieces cut at blanks.
    """
    parts: list[list[np.ndarray]] = [[] for _ in texts]
    held: list[tuple[int, bytes]] = []
    size = 0

    def flush() -> None:
        starts, hashes = read(gap.join(p for _, p in held))
        ends = np.cumsum([len(p) + len(gap) for _, p in held])
        for (i, _), own in zip(held, np.split(hashes, np.searchsorted(starts, ends[:-1])), strict=True):
            parts[i].append(own)
        held.clear()

    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = len(text)
            if cut - start > PIECE and (blank := _BLANK_RE.search(text, start + PIECE)):
                cut = blank.start()
            held.append((i, text[start:cut]))
            size, start = size + cut - start, cut
            if size >= PIECE:
                flush()
                size = 0
    if held:
        flush()
    empty = read(b"")[1]
    return [np.concatenate([empty, *p]) for p in parts]


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole text when it has fewer, of none when empty."""
    if not len(words):
        return words
    return np.unique(windows(words, min(width, len(words))))


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, in order."""
    n = max(0, len(words) - width + 1)
    run = np.full(n, width, np.uint64)
    for i in range(width):
        run = run * np.uint64(_BASE) + words[i : n + i]
    return mixed(run)
