"""Repeated passages against a brute-force version on made-up texts."""

import hashlib
import random

from sensorlake.llm.passages import COVER, PERIOD, remove_repeated_passages

SIZE = 40


def brute_force(rows, size):
    split = [(d, (t or "").encode().split()) for d, t in rows]
    first = {}
    for d, ws in split:
        if d is not None:
            for i in range(len(ws) - size + 1):
                key = tuple(ws[i : i + size])
                first[key] = min(d, first.get(key, d))
    out = []
    for d, ws in split:
        gone = [False] * len(ws)
        for i in range(len(ws) - size + 1):
            if d is not None and first[tuple(ws[i : i + size])] < d:
                gone[i : i + size] = [True] * size
        kept = b" ".join(w for w, g in zip(ws, gone, strict=True) if not g)
        out.append((d, len(ws), sum(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_brute_force(spark):
    random.seed(5)
    word = lambda: random.choice("the of and é-t ß x1 y2 zz ,".split())
    text = lambda n: [word() for _ in range(n)]
    passage, page = text(70), text(150)
    rows = [(i, " ".join(text(i) + passage[i % 7 : 70 - i % 5] + text(30))) for i in range(25)]
    rows += [(100 + i, " \t\n".join(page[: 60 + 3 * i])) for i in range(10)]
    rows += [(7, " ".join(page)), (7, " ".join(page)), (None, " ".join(page)), (200, None), (201, ""), (202, " \n"), (203, "x " * 300), (204, "x " * 90)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), SIZE).drop("kept").collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force(rows, SIZE)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
