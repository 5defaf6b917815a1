"""Repeated byte strings against a brute-force version on made-up texts."""

import hashlib
import random
from collections import Counter

from sensorlake.llm.repeated_bytes import remove_repeated_bytes

SIZE = 128


def brute_force(rows):
    data = [(d, (t or "").encode()) for d, t in rows]
    count = Counter(b[i : i + SIZE] for _, b in data for i in range(len(b) - SIZE + 1))
    out = []
    for d, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - SIZE + 1):
            if count[b[i : i + SIZE]] > 1:
                gone[i : i + SIZE] = b"\1" * SIZE
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        out.append((d, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def test_equals_brute_force(spark):
    random.seed(4)
    text = lambda n: "".join(random.choice("abcdefgé h") for _ in range(n))
    passage, page = text(200), text(700)
    rows = [(i, text(random.randint(0, 90)) + passage[i % 9 : 200 - 11 * (i % 6)] + text(random.randint(0, 90))) for i in range(30)]
    for i in range(15):
        at = random.randrange(600)
        rows.append((50 + i, page[:at] + text(2) + page[at + i % 3 :]))
    rows += [(100, None), (101, ""), (102, "ab" * 400), (103, "x" * 127), (104, "y" * 128), (105, "z" * 129), (7, page), (7, page), (7, text(300)), (None, page), (106, text(5000))]
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), SIZE).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force(rows)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
