"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of its nearest pivots and posted in the inverted files of the first ones. A query visits the
files of its own nearest pivots. There, the vectors are ranked by the footrule distance between their order and the query's, and the
nearer ones are reranked by exact cosine; each file sends on only its ``k`` nearest.

The number of pivots grows with the square root of the table, and the files that a query visits with the square root of the pivots. So a
file stays small and a query is compared with a falling share of the table. Large files are split into blocks, and so are the queries
that visit them: one common vector can't fill a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import saved


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that can be compared: not null, not zero, all components finite."""
    x = F.col(vector_col).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("vec_id"), x.alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("vector", lambda v: v != 0)
    )


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """For each unit vector, its ``length`` nearest pivots, nearest first."""
    near = vectors.astype(np.float32) @ pivots.T
    if length >= near.shape[1]:
        return np.argsort(-near, axis=1, kind="stable")
    top = np.argpartition(-near, length, axis=1)[:, :length]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)


def padded(vectors: pd.Series, dims: int) -> np.ndarray:
    """A matrix of the vectors' first ``dims`` components, zeros where they are shorter."""
    if (vectors.map(len) == dims).all():
        return np.stack(vectors)
    return np.stack([np.pad(v[:dims], (0, max(0, dims - len(v)))) for v in vectors])


def footrule(orders: np.ndarray, order: np.ndarray, pivots: int) -> np.ndarray:
    """How far the first pivots of each row of ``orders`` lie from their places in ``order``; missing ones count as behind its end."""
    place = np.full(pivots, len(order), dtype=np.int32)
    place[order] = np.arange(len(order))
    return np.abs(place[orders] - np.arange(orders.shape[1], dtype=np.int32)).sum(axis=1)


def nearest(
    vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector", pivots: int | None = None,
    visited: int | None = None, posted: int = 3, ranked: int = 12, rerank: int = 1024, block: int = 4096, seed: int = 11,
) -> DataFrame:
    """The ``k`` nearest rows found for every row where ``is_query`` holds, by cosine: query_id, rank, vec_id, score.

    Rows with a null, zero, null-holding or non-finite vector take no part, nor do vectors of another length than
    the query's. Ties go to the smaller id. Rows that repeat an id count once for each different vector. An empty table gives an empty result.

    The pivots are vectors drawn by hash: 256, or twice the square root of the number of rows if that is more. A query visits four times the square root of
    that many files; visiting all of them and a ``rerank`` of at least ``block`` make the search exact. The footrule distance compares the first ``ranked``
    pivots; of each block, the ``rerank`` vectors nearest by it are compared by cosine, and all that are as near as the last of them.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vector_col)
    pivots = pivots or max(256, 2 * math.isqrt(rows.count()))
    drawn = rows.select("vector").distinct().orderBy(F.xxhash64(F.lit(seed), "vector")).limit(pivots).collect()
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = max(len(r[0]) for r in drawn)
    centres = _units(np.array([np.pad(r[0], (0, dims - len(r[0]))) for r in drawn])).astype(np.float32)
    visited = min(visited or 4 * math.isqrt(pivots), len(centres))
    shared, ranked = spark.sparkContext.broadcast(centres), min(ranked, len(centres))
    length = max(posted, visited, ranked)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                flat = padded(rows["vector"], dims)
                flat[~flat.any(axis=1), 0] = 1.0  # nothing left within the pivots' length
                yield rows.assign(near=list(nearest_pivots(_units(flat), shared.value, length).astype(np.int32)))

    whole = rows.mapInPandas(index, "vec_id long, vector array<double>, near array<int>")
    asks = F.coalesce(is_query(F.col("vec_id")), F.lit(False))
    # Only a query needs its whole order.
    order = F.when(asks, F.col("near")).otherwise(F.slice("near", 1, max(posted, ranked)))
    indexed = saved(whole.select("vec_id", "vector", asks.alias("asks"), order.alias("near")), "permutation-index")
    posts = indexed.select("vec_id", "vector", F.slice("near", 1, ranked).alias("near"), F.explode(F.slice("near", 1, posted)).alias("p"))
    visits = indexed.filter("asks").select("vec_id", "vector", "near", F.explode(F.slice("near", 1, visited)).alias("p"))
    parts = lambda table, name: table.groupBy("p").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))
    # One row for each pivot: as bounded as the pivots themselves.
    files = F.broadcast(saved(parts(posts, "_blocks").join(parts(visits, "_turns"), "p"), "inverted-files"))

    def dealt(table: DataFrame, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        """Each row in one part of its own side, and beside every part of the other."""
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(names[0])
        parts = table.join(files, "p").select("vec_id", "vector", "near", "p", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(names[1]))
        return parts.toDF(*parts.columns)  # both sides come from one table: their columns must not count as the same

    def visit(queries: pd.DataFrame, file: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(file):
            widths = file["vector"].map(len).to_numpy()
            for width in set(widths) & set(queries["vector"].map(len)):
                same = file[widths == width]
                ids, units, orders = same["vec_id"].to_numpy(), _units(np.stack(same["vector"])), np.stack(same["near"])
                alike = queries[queries["vector"].map(len) == width]
                for q, vector, order in zip(alike["vec_id"], _units(np.stack(alike["vector"])), alike["near"], strict=True):
                    some = slice(None)
                    if len(ids) > rerank:
                        far = footrule(orders, order, len(shared.value))
                        some = np.flatnonzero(far <= np.partition(far, rerank - 1)[rerank - 1])
                    near, others = units[some] @ vector, ids[some]
                    near[others == q] = -np.inf
                    last = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                    close = np.flatnonzero(near >= max(last - 1e-9, -2))  # equal vectors' products may differ in the last bits
                    scores = (units[some][close] * vector).sum(1)
                    best = np.lexsort((others[close], -scores))[:k]
                    found += zip([q] * len(best), others[close[best]], scores[best], strict=True)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    asked = dealt(visits, "_turns", "_blocks", ("t", "b")).groupBy("p", "b", "t")
    stored = dealt(posts, "_blocks", "_turns", ("b", "t")).groupBy("p", "b", "t")
    hits = asked.cogroup(stored).applyInPandas(visit, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
