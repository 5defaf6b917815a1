"""Packing documents into fixed-length token sequences with best-fit decreasing.

Documents are tokenised in parallel; those longer than a sequence are cut. Only the number of pieces of each
length, at most one number for each possible length, reaches the driver. There, best-fit decreasing places
them, longest first, into the tightest open sequence, which a segment tree over the free room finds in logarithmic
time. Equal pieces and equally filled sequences are handled as runs, so the plan stays small for any number of documents.
Pieces find their place by their rank among those of equal length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import saved

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: How the byte-level vocabulary splits text before merging. Without two white-space characters in a row, the rule
#: that looks ahead can't matter, and the pattern without it is about twice as fast.
SPLIT_SIMPLE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
SPLIT = SPLIT_SIMPLE.removesuffix(r"\s+") + r"\s+(?!\S)|\s+"


def rank_file(vocabulary: str) -> str | None:
    """The rank file (``.tiktoken``) of the same name beside a ``.json`` vocabulary, if there is one."""
    ranks = vocabulary.removesuffix(".json") + ".tiktoken"
    return ranks if os.path.exists(ranks) else None


@cache
def encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Token ids of a text under a byte-level BPE ``.json`` vocabulary; where the text spells out a special token, it is that token.

    A rank file beside it is read by the faster library; both give the same ids.
    """
    ranks = rank_file(vocabulary)
    if not ranks:
        from tokenizers import Tokenizer

        slow = Tokenizer.from_file(vocabulary)
        slow.no_truncation()
        slow.no_padding()
        return lambda text: slow.encode(text, add_special_tokens=False).ids
    import tiktoken

    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(vocabulary, encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    simple, full = (tiktoken.Encoding(name, pat_str=p, mergeable_ranks=merges, special_tokens=special) for name, p in (("simple", SPLIT_SIMPLE), ("full", SPLIT)))
    double_space = re.compile(r"\s\s").search
    return lambda text: (full if double_space(text) else simple).encode(text, allowed_special="all")


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones, before them a shorter one with what is over."""
    first = length % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of every document: its ids, then ``end_id``, cut if longer than ``capacity``. A null text is empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*ids_of(text.as_py() or ""), end_id], dtype="<u4")
                rows += [(doc, k, at, n, zlib.crc32(ids[at : at + n])) for k, (at, n) in enumerate(cut(len(ids), capacity))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, PIECES)


class OpenSequences:
    """A segment tree over free room: each leaf holds the runs of sequences that have so many tokens free."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, free: int) -> None:
        at = free + self.leaves
        self.filled[at] = bool(self.runs[free])
        while at > 1:
            at //= 2
            self.filled[at] = self.filled[2 * at] or self.filled[2 * at + 1]

    def add(self, free: int, first: int, count: int) -> None:
        if free and count:
            self.runs[free].append((first, count))
            self._mark(free)

    def take(self, free: int) -> tuple[int, int]:
        run = self.runs[free].pop()
        self._mark(free)
        return run

    def tightest(self, need: int) -> int | None:
        """The least free room of at least ``need`` that an open sequence has."""
        at = need + self.leaves
        while not self.filled[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as runs.

    A run (length, first rank, end rank, pieces in each sequence, first sequence, offset) puts its pieces into consecutive sequences.
    """
    tree, used, plan = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            free = tree.tightest(length)
            if free is None:
                free = capacity
                each = capacity // length
                first, count = used, -((rank - end) // each)
                used += count
            else:
                first, count = tree.take(free)
                each = free // length
            placed = min(end - rank, each * count)
            full, rest = divmod(placed, each)
            plan.append((length, rank, rank + placed, each, first, capacity - free))
            tree.add(free, first + full + bool(rest), count - full - bool(rest))
            tree.add(free - each * length, first, full)
            if rest:
                tree.add(free - rest * length, first + full, 1)
            rank += placed
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, buckets: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. Needs doc_id, piece and a length from 1 to ``capacity``.

    ``pieces`` should be a written table, as it is read more than once. Repeated rows are placed one by one.
    An empty table gives an empty result.
    """
    rows = pieces.withColumn("_b", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    by_bucket = rows.groupBy("length", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_bucket.select(F.col("length").alias("_l"), F.col("_b").alias("_c"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    counts = {r["length"]: r["n"] for r in by_bucket.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(best_fit_decreasing(counts, capacity), "_len long, _from long, _to long, _each long, _first long, _offset long")
    turn = F.row_number().over(Window.partitionBy("length", "_b").orderBy("doc_id", "piece"))
    ranked = rows.withColumn("_turn", turn - 1).join(starts, (F.col("length") == F.col("_l")) & (F.col("_b") == F.col("_c"))).withColumn("_rank", F.col("_turn") + F.col("_start"))
    # The plan has a few runs for each length: bounded by the capacity, whatever the number of pieces.
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("_len")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    step = F.col("_rank") - F.col("_from")
    return placed.select(
        *pieces.columns,
        (F.col("_first") + F.expr("(_rank - _from) div _each")).alias("sequence_id"),
        (F.col("_offset") + step % F.col("_each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its place: ``sequence_id`` and ``offset``, gapless from 0."""
    return pack(saved(token_pieces(docs, vocabulary, capacity), "token-pieces"), capacity)
