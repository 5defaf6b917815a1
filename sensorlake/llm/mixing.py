"""Mixing sources to target weights.

Documents may belong to several sources. They are grouped by membership pattern, and a min-cost flow
routes each pattern's words to the sources' quotas: a pattern's words cost more with every repetition, so
nothing is repeated while fresh words can fill a quota. Documents are then taken in a seeded random
order until the words routed from their pattern are used up; the last one is taken in part.

The flow sees one number for each pattern, never documents.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tables of patterns up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_PATTERNS = 10_000


def capped_targets(sizes: dict, weights: dict, share: float = 1.0, most: float = 3.0) -> dict:
    """Targets in proportion to ``weights`` that add up to ``share`` of all sizes, none above ``most`` times its size.

    What a capped source can't take is shared among the others by weight, until none is above its cap.
    """
    left, free, targets = share * sum(sizes.values()), dict(weights), {}
    while free:
        total = sum(free.values())
        over = [s for s, w in free.items() if left * w / total > most * sizes[s]]
        if not over:
            return targets | {s: left * w / total for s, w in free.items()}
        for s in over:
            targets[s] = float(most * sizes[s])
            free.pop(s)
        left = share * sum(sizes.values()) - sum(targets.values())
    return targets


def route(capacity: dict[str, int], members: dict[str, list], quotas: dict, repeats: int = 3) -> dict[str, int]:
    """Words to take from each pattern, by min-cost flow with successive cheapest paths.

    Arcs: start to pattern once for each repetition (cost 1, 2, 3, ...), pattern to its sources, source to end (its quota).
    """
    ids: dict = {}
    node = lambda kind, x: ids.setdefault((kind, x), len(ids))
    start, end = node("", "start"), node("", "end")
    arcs: list[list] = []  # to, capacity left, cost; arc i ^ 1 is the reverse of i
    out: dict[int, list[int]] = {}

    def arc(a: int, b: int, size: int, cost: int) -> int:
        for x, y, c, w in ((a, b, size, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([y, c, w])
        return len(arcs) - 2

    epochs = {p: [arc(start, node("p", p), n, k + 1) for k in range(repeats)] for p, n in capacity.items()}
    for p, sources in members.items():
        for s in sources:
            arc(node("p", p), node("s", s), repeats * capacity[p], 0)
    for s, quota in quotas.items():
        arc(node("s", s), end, round(quota), 0)
    while True:
        cost, by, queue, queued = {start: 0}, {}, deque([start]), {start}
        while queue:
            a = queue.popleft()
            queued.discard(a)
            for i in out.get(a, ()):
                b, size, w = arcs[i]
                if size and cost[a] + w < cost.get(b, 1 << 60):
                    cost[b], by[b] = cost[a] + w, i
                    if b not in queued:
                        queue.append(b)
                        queued.add(b)
        if end not in cost:
            return {p: sum(arcs[i ^ 1][1] for i in own) for p, own in epochs.items()}
        path, b = [], end
        while b != start:
            path.append(by[b])
            b = arcs[by[b] ^ 1][0]
        step = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= step
            arcs[i ^ 1][1] += step


def pattern_key(sources: Column) -> Column:
    return F.to_json(F.sort_array(F.array_distinct(sources)))


def mix(docs: DataFrame, sources: Column, weights_of, share: float = 1.0, repeats: int = 3, seed: int = 7, buckets: int = 1024) -> DataFrame:
    """``docs`` (doc_id, size) with ``source_size``, ``target`` and ``taken``.

    ``sources`` is each document's array of sources (null is a source of its own), ``weights_of`` maps the list of
    all sources to a dict of weights. ``taken`` counts words, repetitions included: no document gives more
    than ``repeats`` times its size. For a document of several sources, ``source_size`` and ``target`` are summed over them.
    A null size counts as 0. The result depends only on the rows, ``seed`` and the weights.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"), sources.alias("_s")).withColumn("_p", pattern_key(F.col("_s")))
    found = rows.groupBy("_p").agg(F.first("_s").alias("s"), F.sum("size").alias("n")).collect()
    capacity, members = {r["_p"]: r["n"] for r in found}, {r["_p"]: list(dict.fromkeys(r["s"])) for r in found}
    sizes: dict = {}
    for p, own in members.items():
        for s in own:
            sizes[s] = sizes.get(s, 0) + capacity[p]
    # Words of several sources count once in the mix, so the share is of distinct words.
    weights = weights_of(list(sizes))
    targets = capped_targets(sizes, weights, share * sum(capacity.values()) / max(1, sum(sizes.values())), repeats)
    flow = route(capacity, members, targets, repeats)
    plan = spark.createDataFrame(
        [(p, sum(sizes[s] for s in members[p]), float(sum(targets[s] for s in members[p])), flow[p] // max(1, capacity[p]), flow[p] % max(1, capacity[p])) for p in capacity],
        "_p string, source_size long, target double, _whole long, _part long",
    )
    plan = F.broadcast(plan) if len(capacity) <= BROADCAST_PATTERNS else plan
    # Running totals in seeded order: within hash buckets, after the buckets before.
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = rows.select("doc_id", "size", "_p", order.alias("_h")).withColumn("_b", F.shiftright("_h", 32) % buckets)
    before = Window.partitionBy("_p").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_p", "_b").agg(F.sum("size").alias("n")).select("_p", "_b", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_p", "_b").orderBy("_h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_in", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["_p", "_b"]).join(plan, "_p")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_part") - F.col("_start") - F.col("_in")))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("_whole") * F.col("size") + extra).alias("taken"))


def cycling_weights(sources: list, cycle: tuple[int, ...] = (1, 2, 3)) -> dict:
    """Weights 1, 2, 3, 1, ... for the sources in order of code points, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}
