"""Columns of text as numpy arrays, and hashes of their words and substrings.

The texts of a batch lie end to end in one array of UTF-8 bytes, so that one array
operation works on all of them. Long batches are cut into pieces of a few MB to keep memory
flat; a single long text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
#: Texts in a piece at most, so that 16 bits number them.
PIECE_TEXTS = 1 << 16
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: One random number for each byte; the second table reads A-Z as a-z.
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED = BYTES.copy()
FOLDED[65:91] = BYTES[97:123]

#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and len + 1 bounds between them; null is empty."""
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: index of the first, bytes, bounds."""
    data, bounds = joined(column)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, first + PIECE_TEXTS)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Polynomial hashes (mod 2^64) of any substrings of the given bytes."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(0, np.uint64)

    def load(self, data: np.ndarray, table: np.ndarray = BYTES) -> Rolling:
        if len(self.powers) < len(data) + 1:
            size = max(len(data) + 1, PIECE_BYTES + 1)
            for name, base in (("powers", BASE), ("inverses", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * self.powers[: len(data)], dtype=np.uint64, out=self.sums[1:])
        return self

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def grams(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each place on, as far as there are that many."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * self.inverses[:n]) if n else self.sums[:0]


def words(
    data: np.ndarray, bounds: np.ndarray, between: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and len + 1 bounds of each text's words.

    A word is a run of bytes that ``between`` does not mark (by default, ASCII white space);
    no word crosses texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    starts[edges] = inside[1:-1][edges]
    edges = bounds[1:][np.diff(bounds) > 0] - 1
    ends[edges] = inside[1:-1][edges]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive words, and the index of its text.

    ``hashes`` and ``bounds`` are those of the words. A text with fewer words, but at least
    one, has its whole sequence as its only shingle.
    """
    n = np.diff(bounds)
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(width, len(hashes))):
        total[: len(hashes) - k] = total[: len(hashes) - k] * np.uint64(BASE) + hashes[k:]
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(hashes)) - bounds[text]
    whole = place + width <= n[text]
    for t in np.flatnonzero((n > 0) & (n < width)):
        value = 0
        for h in hashes[bounds[t] : bounds[t + 1]].tolist():
            value = (value * BASE + h) % (1 << 64)
        total[bounds[t]] = (value + int(n[t])) % (1 << 64)
        whole[bounds[t]] = True
    return mix(total[whole]), text[whole]
