"""Vectorised 64-bit hashes of words and word windows, for use inside Arrow tasks.

Texts are handled in slices of about half a megabyte, so memory does not depend on the
size of a batch.  A single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 512 << 10
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_codes(lower: bool) -> np.ndarray:
    """A random value per byte; white space is 0, and A-Z equal a-z if ``lower``."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


@lru_cache(maxsize=1)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    size = 1 << log_size
    ups, downs = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    ups[0] = downs[0] = 1
    return np.cumprod(ups, dtype=np.uint64), np.cumprod(downs, dtype=np.uint64)


@dataclass
class Words:
    """Word hashes of consecutive texts: text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray

    def rolling(self, width: int) -> np.ndarray:
        """Hash of the ``width`` words from each position on, across the ends of texts too."""
        total = np.zeros(max(0, len(self.hashes) - width + 1), np.uint64)
        for j in range(width):
            total = total * _WINDOW_BASE + self.hashes[j : j + len(total)]
        return mix(total)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions (in ``hashes``) and hashes of all windows within one text."""
        hashes = self.rolling(width)
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(hashes)]
        starts = np.flatnonzero(ends - np.arange(len(hashes)) >= width)
        return starts, hashes[starts]

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def strings(column: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column, of which only a few hundred are Python strings at a time."""
    for at in range(0, len(column), 256):
        yield from column.slice(at, 256).to_pylist()


def words(texts: Iterable[str | None], lower: bool = False) -> Iterator[Words]:
    """Word hashes of ``texts`` in order, slice by slice; a missing text has no words."""
    first, size, rows = 0, 0, []
    for text in texts:
        rows.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(rows[-1]) + 1
        if size >= SLICE_BYTES:
            yield _hashed(first, rows, lower)
            first, size, rows = first + len(rows), 0, []
    if rows:
        yield _hashed(first, rows, lower)


def _hashed(first: int, rows: list[bytes], lower: bool) -> Words:
    blob = np.frombuffer(b"\n".join(rows) + b"\n", np.uint8)
    codes = _byte_codes(lower)[blob]
    filled = codes != 0
    starts = np.flatnonzero(filled & ~np.concatenate(([False], filled[:-1])))
    ends = np.cumsum([len(row) + 1 for row in rows])
    bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
    if not len(starts):
        return Words(first, np.empty(0, np.uint64), bounds)
    ups, downs = _powers(max(20, int(len(blob)).bit_length()))
    sums = np.add.reduceat(codes * ups[: len(blob)], starts)
    return Words(first, mix(sums * downs[starts]), bounds)
