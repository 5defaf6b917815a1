"""Removing passages that an earlier document already has.

Hashing every window of a corpus and shuffling it is costly. Here only short anchors are shuffled, those at
positions of a difference cover: a set of remainders modulo a period such that for any two positions there is a shift,
shorter than the period, that takes both into the set. So any two equal windows share an anchor at equal places in them.
Only windows around anchors that two documents share are then extended to full length and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import saved
from sensorlake.llm.hashing import Texts, Words, chunks, span_hashes, windows, words

PERIOD = 31
#: Every difference modulo 31 is one of two of these numbers.
COVER = (1, 5, 11, 24, 25, 27)


def _anchors(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first words, hashes) of the anchors: windows at cover positions, counted from each text's start, in texts of at least ``size`` words."""
    length = size - PERIOD + 1
    counts = np.diff(found.starts)
    place = np.arange(len(found.hashes)) - np.repeat(found.starts[:-1], counts)
    left = np.repeat(counts, counts) - place
    at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (left >= length) & (np.repeat(counts, counts) >= size))
    return at, span_hashes(found.hashes, at, at + length)


def _extended(found: Words, shared: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first words, hashes) of the full windows that have one of the ``shared`` anchors in them."""
    at, hashes = _anchors(found, size)
    hit = np.zeros(len(found.hashes) + 1, dtype=np.int64)
    hit[at[np.isin(hashes, shared)] + 1] = 1
    before = np.cumsum(hit)
    at, hashes = windows(found, size)
    around = before[np.minimum(at + PERIOD, len(found.hashes))] > before[at]
    return at[around], hashes[around]


def _one(column: pa.Array, row: int) -> tuple[Texts, Words]:
    text = next(chunks(column.slice(row, 1), 1))
    return text, words(text)


def _distinct_pairs(ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((hashes, ids))
    ids, hashes = ids[order], hashes[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])
    return pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(hashes[new].view(np.int64))], ["doc_id", "hash"])


def _digest(text: Texts, found: Words, kept: np.ndarray | None = None) -> str:
    data = text.data.tobytes()
    if kept is None:
        return hashlib.sha256(b" ".join(data.split())).hexdigest()
    return hashlib.sha256(b" ".join(data[a:b] for a, b in zip(found.begins[kept], found.ends[kept], strict=True))).hexdigest()


def shared_with_earlier(pairs: DataFrame) -> DataFrame:
    """Of (doc_id, hash), the pairs whose hash a smaller doc_id has too, with ``first``, the smallest one."""
    first = pairs.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return pairs.join(first.select("hash", "first"), "hash")


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, kept_sha256 and ``kept``, the words that stay.

    A word goes if a window of ``size`` words that covers it also starts in a document with a smaller doc_id.
    ``kept`` is null where nothing is removed: the text stays as it is. A null text has no words. Rows with
    a null doc_id lose nothing and count as no earlier document; rows that repeat a doc_id are one document.
    """
    if size <= PERIOD:
        raise ValueError(f"size must be over {PERIOD}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for some in chunks(batch.column(1)):
                found = words(some)
                at, hashes = _anchors(found, size)
                rows = np.searchsorted(found.starts, at, side="right") - 1 + some.first
                yield _distinct_pairs(ids[rows].astype(np.int64), hashes)

    pairs = texts.filter("doc_id is not null").mapInArrow(anchors, "doc_id long, hash long")
    shared = saved(shared_with_earlier(pairs).groupBy("doc_id").agg(F.collect_set("hash").alias("own")), "shared-anchors")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sha, whole = [], [], []
            for row in range(len(batch)):
                text, found = _one(batch.column(1), row)
                alone = not batch.column(2)[row].is_valid
                n.append(len(found.hashes))
                sha.append(_digest(text, found) if alone else None)
                whole.append(not alone)
            text = pc.if_else(pa.array(whole), batch.column(1), pa.scalar(None, batch.column(1).type))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(sha, pa.string()), text, batch.column(2)], ["doc_id", "n_words", "sha", "text", "own"])

    parted = saved(texts.join(shared.select("doc_id", "own"), "doc_id", "left").mapInArrow(split, "doc_id long, n_words long, sha string, text string, own array<long>"), "passage-candidates")
    candidates = parted.filter("sha is null").select("doc_id", "n_words", "text", "own")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                _, found = _one(batch.column(1), row)
                own = batch.column(2)[row].values.to_numpy(zero_copy_only=False).view(np.uint64)
                _, hashes = _extended(found, own, size)
                yield _distinct_pairs(np.full(len(hashes), batch.column(0)[row].as_py(), dtype=np.int64), hashes)

    found = shared_with_earlier(candidates.select("doc_id", "text", "own").mapInArrow(extend, "doc_id long, hash long"))
    gone = saved(found.filter("first < doc_id").groupBy("doc_id").agg(F.collect_set("hash").alias("gone")), "repeated-windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, sha, left = [], [], []
            for row in range(len(batch)):
                text, found = _one(batch.column(2), row)
                stay = None
                if batch.column(3)[row].is_valid:
                    at, hashes = windows(found, size)
                    at = at[np.isin(hashes, batch.column(3)[row].values.to_numpy(zero_copy_only=False).view(np.uint64))]
                    edge = np.zeros(len(found.hashes) + 1, dtype=np.int64)
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + size, -1)
                    stay = np.cumsum(edge)[:-1] == 0
                removed.append(0 if stay is None else int((~stay).sum()))
                sha.append(_digest(text, found, stay))
                data = text.data.tobytes()
                left.append(b" ".join(data[a:b] for a, b in zip(found.begins[stay], found.ends[stay], strict=True)).decode() if removed[-1] else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(sha), pa.array(left, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    out = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    touched = candidates.select("doc_id", "n_words", "text").join(gone, "doc_id", "left").mapInArrow(cut, out)
    alone = parted.filter("sha is not null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("sha").alias("kept_sha256"), F.lit(None).cast("string").alias("kept"))
    return touched.unionByName(alone)
