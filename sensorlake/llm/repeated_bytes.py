"""Removing long byte strings that occur more than once in a corpus.

A string of ``size`` bytes may start at every byte, far too many to compare. So the starts are put into blocks: each string has
an anchor, the place near its beginning where a short window's hash is least, and neighbouring starts with one anchor
make a block. Equal strings have equal anchors, so only blocks around an equal anchor can hold them:

* blocks that are equal as a whole are repeated as a whole, and need one comparison for about a hundred strings;
* only where an anchor's blocks differ, at the ends of repeated passages, each string is compared on its own.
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
from sensorlake.llm.hashing import Texts, byte_spans, chunks, mixed

#: Bytes of an anchor's window.
GRAM = 32


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def blocks(texts: Texts, size: int) -> tuple[np.ndarray, ...]:
    """(text, first start, last start, hash around the anchor, hash of all the block's bytes) of every block."""
    none = np.zeros(0, dtype=np.int64)
    if len(texts.data) < size:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    reach = size * 5 // 8
    at = np.arange(len(texts.data) - GRAM + 1)
    bits = np.uint64(max(24, int(len(at)).bit_length()))
    least = _sliding_least((byte_spans(texts, at, at + GRAM) >> bits << bits) + at.astype(np.uint64), reach)
    at = np.arange(len(texts.data) - size + 1)
    owner = np.searchsorted(texts.starts, at, side="right") - 1
    fits = at + size <= texts.starts[owner + 1]
    at, owner = at[fits], owner[fits]
    if not len(at):
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    anchor = (least[at] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    anchor, owner = anchor[first], owner[first]
    return owner, at[first], at[last], byte_spans(texts, anchor, anchor + size - reach + 1), byte_spans(texts, at[first], at[last] + size)


def _row_keys(ids: pa.Array, texts: Texts) -> np.ndarray:
    """A key of each row, from its id and its text."""
    own = pc.fill_null(ids.slice(texts.first, len(texts)), -1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return mixed(byte_spans(texts, texts.starts[:-1], texts.starts[1:]) ^ mixed(own)).view(np.int64)


def _covered(length: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``length`` bytes lie in one of the half-open ranges."""
    edge = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, last, -1)
    return np.cumsum(edge)[:-1] > 0


def remove_repeated_bytes(docs: DataFrame, size: int = 400) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    Every byte goes that is covered by a string of ``size`` bytes (UTF-8) that also starts anywhere else, in this document or
    another; the first occurrence goes too. Strings never cross documents. A null text is empty. Rows with null or repeated
    ids are documents of their own.
    """
    if size < 4 * GRAM:
        raise ValueError(f"size must be at least {4 * GRAM}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in chunks(batch.column(1), 1 << 20):
                owner, first, last, around, whole = blocks(some, size)
                start = some.starts[owner]
                columns = (_row_keys(batch.column(0), some)[owner], (first - start).astype(np.int32), (last - start).astype(np.int32), around.view(np.int64), whole.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "first", "last", "around", "whole"])

    found = saved(texts.mapInArrow(find, "row long, first int, last int, around long, whole long"), "byte-blocks")
    place = F.struct("row", "first", "last")
    kinds = saved(found.groupBy("around", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at")), "block-kinds")
    unlike = kinds.groupBy("around").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("around")
    repeated = found.join(kinds.filter("n > 1").select("around", "whole"), ["around", "whole"]).select("row", "first", "last", F.lit(0).alias("weight"))
    # Of equal blocks one stands for all, with the weight of two.
    checked = kinds.join(unlike, "around").select("at.row", "at.first", "at.last", F.least(F.col("n"), F.lit(2)).cast("int").alias("weight"))
    marks = repeated.unionByName(checked).groupBy("row").agg(F.collect_set(F.struct("first", "last", "weight")).alias("marks"))
    marks = saved(marks, "byte-marks")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_row_keys(batch.column(0), some) for some in chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64)), *batch.columns], ["row", "doc_id", "text"])

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = pc.is_null(batch.column(3))
            data = [(t.as_py() or "").encode() for t in batch.column(2)]
            sha = [hashlib.sha256(d).hexdigest() if p.as_py() else None for d, p in zip(data, plain, strict=True)]
            text = pc.if_else(plain, pa.scalar(None, batch.column(2).type), batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([len(d) for d in data], pa.int64()), pa.array(sha, pa.string()), text, batch.column(3)], ["row", "doc_id", "n_bytes", "sha", "text", "marks"])

    kind = "array<struct<first:int,last:int,weight:int>>"
    parted = texts.mapInArrow(keyed, "row long, doc_id long, text string").join(marks, "row", "left").mapInArrow(sort_out, f"row long, doc_id long, n_bytes long, sha string, text string, marks {kind}")
    parted = saved(parted, "byte-candidates")
    touched = parted.filter("sha is null").select("row", "doc_id", "n_bytes", "text", "marks")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                some = next(chunks(batch.column(1).slice(i, 1)))
                first, last, weight = (c.to_numpy(zero_copy_only=False) for c in batch.column(2)[i].values.flatten())
                first, last, weight = first[weight > 0], last[weight > 0], weight[weight > 0]
                n = last - first + 1
                at = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum()) if len(n) else np.zeros(0, np.int64)
                at = at.astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), batch.column(0)[i].as_py(), np.int64)), pa.array(at.astype(np.int32)), pa.array(np.repeat(weight, n).astype(np.int32)), pa.array(byte_spans(some, at, at + size).view(np.int64))], ["row", "at", "weight", "hash"])

    # Repeated rows have equal keys and marks: one of them is enough.
    each = touched.filter(F.exists("marks", lambda m: m["weight"] > 0)).select("row", "text", "marks").dropDuplicates(["row"]).mapInArrow(strings, "row long, at int, weight int, hash long")
    twice = each.groupBy("hash").agg(F.sum("weight").alias("n")).filter("n > 1").select("hash")
    more = saved(each.filter("weight = 1").join(twice, "hash").groupBy("row").agg(F.collect_list("at").alias("more")), "repeated-strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(len(batch)):
                data = np.frombuffer(batch.column(2)[i].as_py().encode(), np.uint8)
                first, last, weight = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.column(3)[i].values.flatten())
                first, last = first[weight == 0], last[weight == 0]
                if batch.column(4)[i].is_valid:
                    extra = batch.column(4)[i].values.to_numpy(zero_copy_only=False).astype(np.int64)
                    first, last = np.concatenate([first, extra]), np.concatenate([last, extra])
                gone = _covered(len(data), first, last + size)
                out.append((int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()), hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            removed, spans, sha = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(sha, pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    whole = parted.filter("sha is not null").select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.col("sha").alias("kept_sha256"))
    return touched.join(more, "row", "left").select("doc_id", "n_bytes", "text", "marks", "more").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string").unionByName(whole)
