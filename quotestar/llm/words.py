"""Words of text columns, found and hashed on whole Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Working on the bytes of a batch at once keeps Python's cost per batch instead of per
document; scratch arrays cover about a megabyte of text at a time, however long a document is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Matches one word in Java, Python and DuckDB regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

PIECE = 1 << 20
_BYTES = np.arange(256, dtype=np.uint8)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finishing steps of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes behind a string array and its n + 1 row offsets; a null is an empty row."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    rows = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * kind.itemsize).astype(np.int64)
    return np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8), rows


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def pieces(data: np.ndarray, lo: int, hi: int) -> Iterator[tuple[int, int]]:
    """Cut [lo, hi) into spans of about ``PIECE`` bytes that end before white space."""
    while lo < hi:
        end = min(lo + PIECE, hi)
        while end < hi:
            spaces = np.flatnonzero(IS_SPACE[data[end:end + 65536]])
            if len(spaces):
                end += int(spaces[0])
                break
            end = min(end + 65536, hi)
        yield lo, end
        lo = end


def word_spans(data: np.ndarray, rows: np.ndarray, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in data[lo:hi], relative to lo; rows also end words."""
    word = ~IS_SPACE[data[lo:hi]]
    first = np.ones(hi - lo + 1, bool)
    first[1:-1] = ~word[:-1]
    inner = rows[np.searchsorted(rows, lo):np.searchsorted(rows, hi)] - lo
    first[inner] = True
    starts = np.flatnonzero(word & first[:-1])
    last = np.ones(hi - lo + 1, bool)
    last[1:-1] = ~word[1:]
    last[inner] = True
    return starts, np.flatnonzero(word & last[1:]) + 1


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words in each text."""
    data, rows = text_buffer(texts)
    counts = np.zeros(len(rows) - 1, np.int64)
    for lo, hi in pieces(data, rows[0], rows[-1]):
        starts, _ = word_spans(data, rows, lo, hi)
        first, last = np.searchsorted(rows, (lo, hi - 1), "right") - 1
        edges = np.searchsorted(starts + lo, rows[first:last + 2])
        counts[first:last + 1] += np.diff(edges)
    return counts


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and the n + 1 bounds of each text's words."""
    data, rows = text_buffer(texts)
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for lo, hi in pieces(data, rows[0], rows[-1]):
        starts, ends = word_spans(data, rows, lo, hi)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((LOWER[data[lo:hi]].astype(np.uint64) + np.uint64(1)) * powers(_BASE, hi - lo), out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * powers(_INVERSE, hi - lo)[starts]))
        places.append(starts + lo)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), rows)


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums over 64-bit ``values`` from which ``span_hashes`` tells the hash of any span of them."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers(_BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end); equal spans have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])
