"""Hashes of all words and word windows of many texts at once, with array operations on an Arrow column's bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at once: arrays of eight times this size are held.
CHUNK = 1 << 20

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _raised(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2^64, at least ``length`` of them."""
    global _powers, _inverses
    if len(_powers) < length:
        inverse = pow(_BASE, -1, 1 << 64)
        for base, name in ((_BASE, "_powers"), (inverse, "_inverses")):
            table = np.ones(1, dtype=np.uint64)
            while len(table) < length:
                table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
            globals()[name] = table
    return _powers[:length], _inverses[:length]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for all pairs; equal spans get equal hashes wherever they lie.

    A polynomial over mixed values, modulo 2^64, mixed again with the length.
    """
    powers, inverses = _raised(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:-1], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Texts(NamedTuple):
    """Some texts of a column: their rows, their bytes end to end, and where each begins; the last number is the end."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def chunks(column: pa.Array, size: int = CHUNK) -> Iterator[Texts]:
    """The column's texts, null ones empty, in runs of about ``size`` bytes; a longer text comes alone."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


class Words(NamedTuple):
    """The words of some texts: hash, first byte and end of each, and for each text its first word; the last number is the end."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    starts: np.ndarray


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def words(texts: Texts, lower: bool = False) -> Words:
    """Words are what ASCII white space separates; they never span two texts. ``lower`` folds A-Z."""
    data = texts.data
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    solid = ~_SPACE[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = solid[:-1]
    inner = texts.starts[1:-1]
    before[inner[inner < len(data)]] = False
    begins = np.flatnonzero(solid & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = solid[1:] & before[1:]
    ends = np.flatnonzero(solid & ~after) + 1
    return Words(span_hashes(_BYTES[data], begins, ends), begins, ends, np.searchsorted(begins, texts.starts))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first words, hashes) of all windows of ``size`` words that lie within one text."""
    last = np.repeat(found.starts[1:], np.diff(found.starts))
    at = np.flatnonzero(np.arange(len(found.hashes)) + size <= last)
    return at, span_hashes(found.hashes, at, at + size)


def byte_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(_BYTES[texts.data], starts, ends)
