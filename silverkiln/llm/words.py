"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and 0x09-0x0D. Hashes are 64 bits
wide and equal words have equal hashes in every process. Texts are hashed in
blocks cut at word borders, so memory beyond the text itself is bounded by the
number of words, not by the length of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_ODD = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_ODD)
_DOWN = _powers(pow(_ODD, -1, 1 << 64))
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 row borders in them; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    borders = np.frombuffer(column.buffers()[1], dtype=np.int64)
    borders = borders[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[borders[0]:borders[-1]], borders - borders[0]


def slices(column: pa.Array, most_bytes: int = 8 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of rows with about `most_bytes` of text (one row at least)."""
    _, borders = utf8(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + most_bytes, side="right")) - 1)
        yield at, column.slice(at, to - at)
        at = to


def word_spans(raw: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the n + 1 row borders in the list of words."""
    inside = ~_SPACES[raw]
    first = np.zeros(len(raw) + 1, dtype=bool)
    first[borders[:-1]] = True
    before = np.concatenate(([False], inside[:-1]))[:len(raw)]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate((inside[1:], [False]))[:len(raw)]
    first[len(raw)] = True
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, borders)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """One hash per word; `lower` makes A-Z equal to a-z."""
    table = _BYTE_LOWER if lower else _BYTE
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + BLOCK, side="right")))
        if ends[at] - base > BLOCK:
            out[at] = _long_word(table, raw[base:ends[at]])
        else:
            sums = np.zeros(ends[to - 1] - base + 1, dtype=np.uint64)
            np.cumsum(table[raw[base:ends[to - 1]]] * _UP[:len(sums) - 1], out=sums[1:])
            s, e = starts[at:to] - base, ends[at:to] - base
            out[at:to] = (sums[e] - sums[s]) * _DOWN[s]
        at = to
    return mix(out ^ (ends - starts).astype(np.uint64))


def _long_word(table: np.ndarray, word: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(word), BLOCK):
        part = table[word[at:at + BLOCK]]
        total += scale * int((part * _UP[:len(part)]).sum(dtype=np.uint64))
        scale = scale * int(_UP[BLOCK]) % (1 << 64)
    return np.uint64(total % (1 << 64))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of n words; empty when there are fewer."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_ODD) + words[k:len(words) - n + 1 + k]
    return mix(out)


def sequence_hash(words: np.ndarray) -> np.uint64:
    """One hash of a whole sequence of words, whatever its length."""
    total = 0
    for at in range(0, len(words), BLOCK):
        part = words[at:at + BLOCK]
        total = total * int(_UP[len(part)]) + int((part * _UP[:len(part)][::-1]).sum(dtype=np.uint64))
        total %= 1 << 64
    return mix(np.array([total ^ len(words)], dtype=np.uint64))[0]
