"""Texts of an Arrow column as flat byte arrays that NumPy scans many rows at a time.

A block holds whole texts one after another, each followed by one space, so a word
never runs from one text into the next. Null texts are read as empty. A block has at
least one text and otherwise about ``BLOCK_BYTES`` bytes, which bounds memory however
many rows an Arrow batch has; only a single text larger than that makes a larger block,
which is hashed window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 11

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes with A-Z turned into a-z and all others as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_powers = {_ODD: np.ones(1, np.uint64), _ODD_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass
class Block:
    """``rows`` texts from row ``first`` on; text i is ``data[starts[i]:starts[i + 1]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    _summed: tuple[int, np.ndarray] | None = field(default=None, init=False, repr=False)

    @property
    def rows(self) -> int:
        return len(self.starts) - 1

    def lower(self) -> Block:
        """The same texts with A-Z in lower case."""
        return Block(self.first, LOWER[self.data], self.starts)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in order."""
        space = IS_SPACE[self.data]
        before = np.concatenate([[True], space[:-1]])
        return np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)

    @cached_property
    def word_starts(self) -> np.ndarray:
        """Number of words before each text; the last entry counts all words."""
        return np.searchsorted(self.words[0], self.starts)

    def _sums(self, at: int) -> np.ndarray:
        """Running sums over the two windows of ``BLOCK_BYTES`` from byte ``at`` on; the last ones are kept."""
        if self._summed is None or self._summed[0] != at:
            data = self.data[at : at + 2 * BLOCK_BYTES]
            terms = _BYTE_VALUES[data] * _power(_ODD, len(data))
            self._summed = at, np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        return self._summed[1]

    def _sum_of(self, start: int, end: int) -> int:
        """What the sums give for one byte range of any length."""
        total = 0
        for at in range(start, end, BLOCK_BYTES):
            piece = self.data[at : min(at + BLOCK_BYTES, end)]
            terms = _BYTE_VALUES[piece] * _power(_ODD, len(piece))
            total += int(terms.sum()) * pow(_ODD, at - start, 1 << 64)
        return total % (1 << 64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range; equal strings have equal hashes wherever they stand.

        The ranges come in order of their starts.
        """
        sums = np.zeros(len(starts), np.uint64)
        for at in range(0, len(self.data), BLOCK_BYTES):
            first, stop = np.searchsorted(starts, (at, at + BLOCK_BYTES))
            if first < stop:
                run, left = self._sums(at), starts[first:stop] - at
                right = np.minimum(ends[first:stop] - at, len(run) - 1)
                sums[first:stop] = (run[right] - run[left]) * _power(_ODD_INVERSE, BLOCK_BYTES)[left]
        for i in np.flatnonzero(ends - starts > BLOCK_BYTES):
            sums[i] = self._sum_of(int(starts[i]), int(ends[i]))
        return mix(sums)


def blocks(column: pa.Array) -> Iterator[Block]:
    """Cut an Arrow column of texts into blocks."""
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    for first in range(0, len(column), BLOCK_ROWS):
        # Only these rows are copied, so a large batch is in memory once.
        part = pc.fill_null(column.slice(first, BLOCK_ROWS).cast(pa.large_string()), "")
        texts = pc.binary_join_element_wise(part, empty, space)
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        flat = np.frombuffer(data, np.uint8)
        at = 0
        while at < len(texts):
            stop = int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, "right")) - 1
            stop = min(max(stop, at + 1), len(texts))
            yield Block(first + at, flat[ends[at] : ends[stop]], ends[at : stop + 1] - ends[at])
            at = stop


def per_row(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, 0 for rows without any."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[starts[1:]] - sums[starts[:-1]]


def row_numbers(starts: np.ndarray) -> np.ndarray:
    """For each value, the number of the row that holds it."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
