"""Vectorised word splitting and hashing of whole Arrow text columns.

Words are runs of bytes of a class, found on the UTF-8 bytes of a column at once.  Every
character outside ASCII is a word character in both classes, so bytes decide as characters do.
A null text has no words, like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Word characters: all but ASCII white space (space, and tab to carriage return).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
#: Word characters: ASCII digits and letters, and everything outside ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)
#: Bytes hashed together; a longer text is one piece of its own.
PIECE_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on every bit of ``x`` (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; kept for pieces of the usual size."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 4 * PIECE_BYTES:
            _powers[base] = known
    return known[:n]


class Words:
    """Words of consecutive texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text ``i`` are those from
    ``first[i]`` to ``first[i + 1]``; ``first_row`` is the first text's place in its column.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int, word_bytes: np.ndarray):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = word_bytes[data]
        edge = inside[1:] != inside[:-1]
        # A word also ends where its text ends.
        joined = offsets[1:-1][inside[offsets[1:-1]] & inside[offsets[1:-1] + 1]] if len(offsets) > 2 else offsets[:0]
        places = np.flatnonzero(edge)
        if len(joined):
            joined = np.unique(joined)
            places = np.sort(np.concatenate([places, joined, joined]), kind="stable")
        self.data, self.offsets, self.first_row = data, offsets, first_row
        self.start, self.end = places[::2], places[1::2]
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """For each word, the place of its text within this piece."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def range_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges, with A-Z taken as a-z."""
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power(_BASE, len(self.data)), out=total[1:])
        return mixed((total[end] - total[start]) * _power(_INVERSE, len(self.data) + 1)[start])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word, with A-Z taken as a-z."""
        return self.range_hashes(self.start, self.end)


def pieces(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """The words of a string column, in pieces of about ``PIECE_BYTES`` that hold whole texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1)
        yield Words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at, word_bytes)
        at = to


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words, and each text's first window.

    A text of fewer words, but not none, has its whole sequence as one window.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(n)])
    start = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], n)
    length = np.repeat(np.minimum(counts, size), n)
    out = np.zeros(at[-1], np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            inside = length > k
            word = hashes[np.minimum(start + k, max(len(hashes) - 1, 0))] if len(hashes) else out
            out = np.where(inside, (out + word) * _SHINGLE_BASE, out)
    return mixed(out), at
