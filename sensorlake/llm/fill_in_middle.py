"""Fill-in-the-middle: texts rearranged so that a model learns to write the part between a beginning and an end.

A text is cut into units, each a word with the white space before it, and its middle moves to the end behind markers.
Where the n-th unit ends is found without cutting the text up: a Fenwick tree over blocks of the text's bytes holds how many
units end and how many characters begin in each, a descent through the tree finds the block, and only that block is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Begin the part before the gap, the part after it, and the middle. No two of them can overlap.
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")

BLOCK = 4096
#: Blocks counted at once.
RUN = 256 * BLOCK

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _unit_ends(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Which of the bytes from ``start`` to ``stop`` are the last of a unit; white space at the text's end is a unit too."""
    space = _SPACE[data[start : stop + 1]]
    if stop < len(data):
        return ~space[:-1] & space[1:]
    ends = np.append(~space[:-1] & space[1:], True)
    return ends


def _characters(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a character."""
    return (data & 0xC0) != 0x80


class UnitIndex:
    """The units of a text in UTF-8, found by number."""

    def __init__(self, data: np.ndarray):
        self.data = data
        counts = [np.zeros((2, 1), dtype=np.int64)]
        for at in range(0, len(data), RUN):
            stop = min(at + RUN, len(data))
            blocks = np.arange(0, stop - at, BLOCK)
            marks = (_unit_ends(data, at, stop), _characters(data[at:stop]))
            counts.append(np.stack([np.add.reduceat(m, blocks, dtype=np.int64) for m in marks]))
        totals = np.concatenate(counts, axis=1).cumsum(axis=1)
        node = np.arange(totals.shape[1])
        self.units, self.characters = (totals - totals[:, node & (node - 1)]).tolist()
        self.total = int(totals[0, -1])

    def end_of(self, unit: int) -> tuple[int, int]:
        """(bytes, characters) up to the end of the ``unit``-th unit, counted from 1; for 0, the text's beginning."""
        if not unit:
            return 0, 0
        block, characters = 0, 0
        step = 1 << (len(self.units) - 1).bit_length()
        while step := step >> 1:
            if block + step < len(self.units) and self.units[block + step] < unit:
                block += step
                unit -= self.units[block]
                characters += self.characters[block]
        start = block * BLOCK
        end = start + int(np.flatnonzero(_unit_ends(self.data, start, min(start + BLOCK, len(self.data))))[unit - 1]) + 1
        return end, characters + int(np.count_nonzero(_characters(self.data[start:end])))


def _draws(seed: int, doc_id: object) -> tuple[int, ...]:
    """Four numbers below 2^32 that depend only on the seed and the document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[at : at + 4], "big") for at in (0, 4, 8, 12))


def rearrange(data: bytes, draws: tuple[int, ...], percent: int, suffix_first: int) -> tuple:
    """(units, form, characters before the gap, characters in it, output) of one text."""
    index = UnitIndex(np.frombuffer(data, dtype=np.uint8))
    if not data or draws[2] % 100 >= percent or any(m.encode() in data for m in MARKERS):
        return index.total, "plain", None, None, data
    first, last = sorted(d % (index.total + 1) for d in draws[:2])
    (start, before), (end, until) = index.end_of(first), index.end_of(last)
    prefix, suffix = PREFIX.encode() + data[:start], SUFFIX.encode() + data[end:]
    form, parts = ("spm", (suffix, prefix)) if draws[3] % 100 < suffix_first else ("psm", (prefix, suffix))
    return index.total, form, before, until - before, b"".join((*parts, MIDDLE.encode(), data[start:end]))


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged; of these, ``suffix_first`` percent get the form ``spm`` (suffix, prefix, middle) and the
    others ``psm``. The rest stay ``plain``, as do empty texts and those that contain a marker. Which form and cuts a text gets depends on the seed and
    its id alone: repeated ids get the same. A null text is empty, and all null ids count as one. Other columns aren't read.
    An empty table gives an empty result. :func:`restored` undoes the step.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for rows in batches:
            # A few long texts could fill a batch of rows: what is ready goes on in parts.
            ready, size, first = [], 0, 0
            for row, (doc_id, text) in enumerate(zip(rows.column(0).to_pylist(), rows.column(1), strict=True)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                ready.append(rearrange(data, _draws(seed, doc_id), percent, suffix_first))
                size += len(data)
                if size >= RUN or row + 1 == len(rows):
                    columns = [pa.array(c, k) for c, k in zip(zip(*ready, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([rows.column(0).slice(first, len(ready)), *columns], schema.names)
                    ready, size, first = [], 0, row + 1

    added = [("n", T.LongType()), ("form", T.StringType()), ("prefix_chars", T.LongType()), ("middle_chars", T.LongType()), ("output", T.StringType())]
    schema = T.StructType([docs.schema[id_col], *[T.StructField(name, kind) for name, kind in added]])
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(convert, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    mark = len(PREFIX)

    def between(start: Column, end: Column) -> Column:
        return F.substring(output, start + mark, end - start - mark)

    prefix, suffix, middle = (F.locate(m, output) for m in MARKERS)
    tail = F.substring(output, middle + mark, F.length(output))
    psm = F.concat(between(prefix, suffix), tail, between(suffix, middle))
    spm = F.concat(between(prefix, middle), tail, between(suffix, prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
