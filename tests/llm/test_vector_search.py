"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlake.llm.vector_search import nearest


def test_small_tables_are_searched_exactly(spark):
    """Random vectors, a repeated one, and rows that take no part."""
    made = np.random.default_rng(3).normal(size=(60, 4)).tolist()
    made[7] = made[8]
    odd = [(100, None), (101, [0.0] * 4), (102, [1.0, None, 0.0, 0.0]), (103, [float("nan"), 1.0, 0.0, 0.0])]
    table = spark.createDataFrame([*enumerate(made), *odd], "vec_id long, vector array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest(table, lambda i: i % 10 == 0, visited=256).collect()}
    units = np.array(made) / np.linalg.norm(made, axis=1, keepdims=True)
    for q in range(0, 60, 10):
        near = sorted((i for i in range(60) if i != q), key=lambda i: (-round(float(units[q] @ units[i]), 12), i))[:5]
        assert [got[q, rank] for rank in range(1, 6)] == near
    assert len(got) == 30


def test_large_groups_of_close_vectors_are_compared_whole(spark):
    """3,000 vectors around one point: their nearest pivots say little about which are nearest."""
    made = 1 + 0.01 * np.random.default_rng(5).normal(size=(3000, 16))
    table = spark.createDataFrame([*enumerate(made.tolist())], "vec_id long, vector array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest(table, lambda i: i % 300 == 0, visited=256).collect()}
    units = made / np.linalg.norm(made, axis=1, keepdims=True)
    for q in range(0, 3000, 300):
        near = [i for i in np.argsort(-(units @ units[q])) if i != q][:5]
        assert [got[q, rank] for rank in range(1, 6)] == near


@pytest.mark.parametrize("spread, share_close", [(0.3, 0.0), (0.3, 0.4)])
def test_recall_at_default_settings(spark, spread, share_close):
    """20,000 made-up vectors around 100 centres, in one case with a large part of them in one dense group."""
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(100, 24))
    made = centres[draw.integers(100, size=20_000)] + spread * draw.normal(size=(20_000, 24))
    close = int(share_close * len(made))
    made[:close] = centres[0] + 0.05 * draw.normal(size=(close, 24))
    table = spark.createDataFrame([*enumerate(made.tolist())], "vec_id long, vector array<double>").repartition(8)
    got = {}
    for r in nearest(table, lambda i: i % 200 == 0).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    units = made / np.linalg.norm(made, axis=1, keepdims=True)
    right = 0
    for q in range(0, len(made), 200):
        near = units @ units[q]
        near[q] = -2
        right += len(got[q] & set(np.argsort(-near)[:5].tolist()))
    assert len(got) == 100 and right / 500 >= 0.9


def test_empty_table_and_repeated_ids(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.1]), (1, [1.0, 0.1]), (None, [1.0, 0.0])], "vec_id long, vector array<double>")
    assert [tuple(r)[:3] for r in nearest(table, lambda i: i == 0).collect()] == [(0, 1, 1)]
    assert nearest(table.limit(0), lambda i: i == 0).count() == 0


def test_split_files_and_queries_change_nothing(spark):
    made = np.random.default_rng(6).normal(size=(400, 8)).tolist()
    table = spark.createDataFrame([*enumerate(made)], "vec_id long, vector array<double>")
    whole = sorted(map(tuple, nearest(table, lambda i: i % 3 == 0).collect()))
    assert sorted(map(tuple, nearest(table, lambda i: i % 3 == 0, block=7).collect())) == whole
