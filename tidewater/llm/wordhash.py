"""Hashes of words and of runs of words, computed with numpy over whole Arrow batches.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Hashes are 64-bit polynomials over the UTF-8 bytes, so they are the same on
every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"

_random = np.random.default_rng(20_190_101)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = ~np.isin(np.arange(256), list(SPACES))
_IS_LETTER = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class _Powers:
    """Powers of the polynomial's base and of its inverse, extended as longer texts arrive."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can choose a partition."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of every run values[start:end], from one pass of prefix sums."""
    up, down = _powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of some texts: hashes, and where each text's words begin (one more entry at the end)."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `length` words that lies within one text."""
        room = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))
        starts = np.flatnonzero(room >= length)
        return starts, run_hashes(self.hashes, starts, starts + length)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's start among them; null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = False, bare: bool = False) -> Words:
    """Hash every word of every text; `lower` first lower-cases A to Z, `bare` drops ASCII punctuation."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data] if lower else data
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (_IS_LETTER if bare else _IS_WORD)[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    closes = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words end where their text ends
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(run_hashes(_BYTE_VALUE[data], starts, ends), np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice's texts or lists hold `most` bytes or items at most, or are a single one."""
    if not batch.num_rows:
        return
    values = batch.column(column)
    offsets = values.offsets.to_numpy() if pa.types.is_list(values.type) else text_bytes(values)[1]
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end
