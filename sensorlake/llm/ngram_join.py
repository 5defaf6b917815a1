"""Finding near-duplicate documents by an exact Jaccard join on word n-grams, with vertical partitioning.

All n-grams have one global order, that of their hashes, which is cut into fragments; each document's set is
cut with it. A fragment's task sees every document's part in that range, so it counts exactly how many documents have each
n-gram. N-grams of one document only can't add to any overlap, which leaves most documents
without a possible partner. The others meet by their rarest n-grams (prefix filter). The overlap of two documents is counted
in each fragment separately and summed for the pair.

Groups of thousands of near copies would make millions of pairs. Each document is therefore first compared with one
other, a hub that it shares a rare n-gram with, a few times over. Only documents that share a rare n-gram and are then still in different
components are compared with each other, unless what each has in common with the hub rules out a link.
No link that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import saved
from sensorlake.llm.components import components
from sensorlake.llm.hashing import Texts, chunks, mixed, span_hashes, windows, words

#: N-grams in a fragment, about; their 32-bit values and 64 fragments or more tell them apart.
FRAGMENT = 1 << 21
#: Ranges of fragments in which overlaps are counted.
RANGES = 2
#: How often documents are compared with a hub before the rest are compared with each other.
HUB_ROUNDS = 3


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct ``size``-word shingles of each text, in order; of fewer words, the whole sequence is one."""
    found = words(texts, lower=True)
    at, hashes = windows(found, size)
    owner = np.searchsorted(found.starts, at, side="right") - 1
    counts = np.diff(found.starts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    owner = np.concatenate([owner, short])
    hashes = np.concatenate([hashes, span_hashes(found.hashes, found.starts[short], found.starts[short + 1])])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash) of the shingles, and each text's number of them and fingerprint of the whole set."""
    owner, hashes = shingles(texts, size)
    n = np.bincount(owner, minlength=len(texts))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(1)))])
    ends = np.cumsum(n)
    return owner, hashes, n, mixed(total[ends] - total[ends - n] + n.astype(np.uint64))


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n, set): the size and the fingerprint of each document's shingle set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in chunks(batch.column(1)):
                _, _, n, key = _sets(some, size)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(some.first, len(some)), pa.array(n.astype(np.int64)), pa.array(key.view(np.int64))], ["doc_id", "n", "set"])

    return docs.mapInArrow(count, "doc_id long, n long, set long")


def shared_shingles(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """(set, n, items): each set's shingles in one of 2^``bits`` fragments that other sets have too, with the number of sets."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in chunks(batch.column(1)):
                owner, hashes, n, key = _sets(some, size)
                if not len(owner):
                    continue
                part = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])]))
                values = (hashes >> np.uint64(32 - bits)).astype(np.uint32)
                offsets = np.append(first, len(owner)).astype(np.int32) * 4
                packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
                at = owner[first]
                yield pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int32)), pa.array(key[at].view(np.int64)), pa.array(n[at]), packed], ["part", "set", "n", "packed"])

    def count(table: pa.Table) -> pa.Table:
        sets, rows = np.unique(table["set"].to_numpy(), return_index=True)  # equal sets count once
        n, packed = table["n"].to_numpy()[rows], pa.concat_arrays(table["packed"].chunks).take(pa.array(rows))
        ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1] // 4
        values = np.frombuffer(packed.buffers()[2], np.uint32)[ends[0] : ends[-1]]
        order = np.argsort(values, kind="stable")
        new = np.concatenate([[True], values[order][1:] != values[order][:-1]])
        group = np.cumsum(new) - 1
        df = np.empty(len(values), dtype=np.int64)
        df[order] = np.bincount(group)[group]
        shared = df > 1
        counts = np.add.reduceat(shared, (ends[:-1] - ends[0]).astype(np.int64), dtype=np.int32)
        keys = values[shared].astype(np.int64) + (int(table["part"][0].as_py()) << 32)
        items = pa.StructArray.from_arrays([pa.array(df[shared].astype(np.int32)), pa.array(keys)], ["df", "key"])
        some = counts > 0
        offsets = np.concatenate([[0], np.cumsum(counts[some])]).astype(np.int32)
        return pa.table({"set": sets[some], "n": n[some], "items": pa.ListArray.from_arrays(pa.array(offsets), items)})

    return docs.mapInArrow(cut, "part int, set long, n long, packed binary").groupBy("part").applyInArrow(count, "set long, n long, items array<struct<df:int,key:long>>")


def overlaps(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``pairs`` (a, b, na, nb) with ``common``: the shingles that both have, counted in each range of the global order and summed."""
    left = parts.select(F.col("set").alias("a"), "range", F.col("keys").alias("_a"))
    right = parts.select(F.col("set").alias("b"), "range", F.col("keys").alias("_b"))
    partial = pairs.join(left, "a").join(right, ["b", "range"]).select("a", "b", "na", "nb", F.size(F.array_intersect("_a", "_b")).alias("common"))
    return partial.groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("common"))


def _rooted(sets: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``sets`` with the root of each one's component so far, at first the set itself."""
    if roots is None:
        return sets.withColumn("root", F.col("set"))
    return sets.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Documents link when their sets of distinct ``size``-word shingles, A-Z lower-cased, have a Jaccard similarity of at least
    ``percent`` in a hundred. ``component_id`` is the smallest doc_id that links reach. Documents without words, null texts
    included, link with nothing. A null doc_id takes part but is never the smallest. An empty table gives an empty result.
    Links are neither returned nor counted: documents that already share a component are not compared again.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = saved(shingle_sets(texts, size), "shingle-sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    bits = max(6, int(np.ceil(np.log2(max(1, total / FRAGMENT)))))
    least = lambda n: F.ceil(n * percent / 100)
    shared = (
        shared_shingles(texts.select("doc_id", "text"), size, bits)
        .groupBy("set", "n")
        .agg(F.flatten(F.collect_list("items")).alias("items"))
        .filter(F.size("items") >= least(F.col("n")))
    )
    shared = saved(shared, "shared-shingles")
    # The rarest shingles of a set, as many as must hold one of any partner's; those of one document only come first.
    rarest = F.slice(F.sort_array("items"), F.lit(1), (F.size("items") - least(F.col("n")) + 1).cast("int"))
    # An original has more widespread shingles than its edited copies, so it is the better hub.
    spread = F.aggregate("items", F.lit(0.0), lambda sum, i: sum + F.log2(i["df"])) / F.col("n")
    # Computed before the explode: after it, each of a set's rows would go through all its shingles again.
    posts = shared.select("set", "n", F.size("items").alias("shared"), spread.alias("spread"), rarest.alias("_rarest"))
    posts = posts.select("set", "n", "shared", "spread", F.posexplode("_rarest").alias("_at", "_i"))
    # The smaller of two similar sets has a common one among still fewer.
    early = F.col("_at") <= F.col("shared") - F.ceil(F.col("n") * 2 * percent / (100 + percent))
    posts = saved(posts.select("set", "n", "shared", "spread", F.col("_i.key").alias("key"), early.alias("early")), "rare-shingles")
    part = F.shiftright("_i.key", 32 + bits - (RANGES.bit_length() - 1))
    parts = saved(shared.select("set", F.explode("items").alias("_i")).groupBy("set", part.alias("range")).agg(F.collect_list("_i.key").alias("keys")), "shingle-ranges")
    linked = F.col("common") * 100 >= (F.col("na") + F.col("nb") - F.col("common")) * percent
    links, roots, measured = None, None, None
    for _ in range(HUB_ROUNDS):
        # Sets that no hub has taken yet meet the most widespread one of their own.
        alone = posts if roots is None else posts.join(roots.select(F.col("node").alias("set")), "set", "left_anti")
        hub = F.min(F.struct((-F.col("spread")).alias("h"), F.col("set").alias("a"), F.col("n").alias("na")))
        hubs = alone.groupBy("key").agg(hub.alias("_hub"), F.count(F.lit(1)).alias("_docs")).filter("_docs > 1").select("key", "_hub")
        chosen = alone.join(hubs, "key").filter("set != _hub.a").groupBy("set", "n").agg(F.min("_hub").alias("_hub"))
        now = saved(overlaps(chosen.select("_hub.a", "_hub.na", F.col("set").alias("b"), F.col("n").alias("nb")), parts), "hub-overlaps")
        measured = now if measured is None else measured.unionByName(now)
        found = now.filter(linked).select("a", "b")
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        roots = components(links)
    nearest = F.max(F.struct((F.col("common") / (F.col("na") + F.col("nb"))).alias("by"), F.col("a").alias("hub"), "common"))
    first = measured.groupBy(F.col("b").alias("set")).agg(nearest.alias("_h")).select("set", "_h.hub", F.col("_h.common").alias("with_hub"))

    # Rare shingles whose documents are still in different components. Every pair across components has a side outside the largest one.
    placed = _rooted(posts, roots)
    open_keys = placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("m")).groupBy("key").agg(F.count(F.lit(1)).alias("roots"), F.max(F.struct("m", "root")).alias("_most")).filter("roots > 1").select("key", F.col("_most.root").alias("most"))
    members = placed.join(open_keys, "key").join(first, "set", "left").withColumns({"hub": F.coalesce("hub", "set"), "with_hub": F.coalesce("with_hub", F.col("shared").cast("long"))})
    members = saved(members, "open-members")
    side = lambda x: [F.col("set").alias(x), F.col("n").alias(f"n{x}"), F.col("shared").alias(f"s{x}"), F.col("root").alias(f"r{x}"), F.col("hub").alias(f"h{x}"), F.col("with_hub").alias(f"w{x}"), F.col("early").alias(f"e{x}")]
    # Two sets have at most the shingles in common that other sets have too; within a common hub and outside it, at most the lesser number.
    split = F.least("wa", "wb") + F.least(F.col("sa") - F.col("wa"), F.col("sb") - F.col("wb"))
    top = F.when(F.col("ha") == F.col("hb"), split).otherwise(F.least("sa", "sb"))
    possible = top * 100 >= (F.col("na") + F.col("nb") - top) * percent
    smaller = F.col("na") < F.col("nb")
    pair = (F.col("ra") != F.col("rb")) & possible & F.when(smaller, F.col("ea")).when(F.col("na") > F.col("nb"), F.col("eb")).otherwise(F.col("ea") & F.col("eb"))
    one, other = members.filter("root != most").select("key", *side("a")), members.select("key", *side("b"))
    # Sets of equal size have a common one among the early ones of both; the two joins don't overlap.
    across = one.filter("ea").join(other, "key").filter(pair & ~(F.col("na") > F.col("nb"))).unionByName(one.join(other.filter("eb"), "key").filter(pair & (F.col("na") > F.col("nb"))))
    ends = [F.struct(F.col(x).alias("set"), F.col(f"n{x}").alias("n")) for x in "ab"]
    rest = across.select(F.least(*ends).alias("x"), F.greatest(*ends).alias("y")).distinct().select(F.col("x.set").alias("a"), F.col("x.n").alias("na"), F.col("y.set").alias("b"), F.col("y.n").alias("nb"))
    more = saved(overlaps(rest, parts).filter(linked).select("a", "b"), "further-links")
    if not more.isEmpty():
        roots = components(more if links is None else links.unionByName(more))
    if roots is None:
        roots = docs.sparkSession.createDataFrame([], "node long, root long")

    named = _rooted(sets, roots)
    smallest = named.filter("n > 0").groupBy("root").agg(F.min("doc_id").alias("_first"))
    return named.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("_first")).otherwise(F.col("doc_id")).alias("component_id")
    )
