"""Exact copies, packing, URL rules and mixing on small made-up rows."""

import random

from pyspark.sql import functions as F

from sensorlake.llm.exact_dedup import exact_groups
from sensorlake.llm.mixing import cycling_weights, mix
from sensorlake.llm.packing import best_fit_decreasing
from sensorlake.llm.url_rules import judge_urls


def test_different_texts_with_equal_digests_stay_apart(spark):
    rows = [(3, "a b"), (1, "a \t b"), (2, "c d"), (2, "c d"), (None, None), (5, "")]
    got = exact_groups(spark.createDataFrame(rows, "doc_id long, text string"), digest=F.length).drop("digest").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(3, 1, 2, False), (1, 1, 2, True), (2, 2, 2, True), (2, 2, 2, False), (None, 5, 2, False), (5, 5, 2, True)], key=repr)


def test_packing_equals_one_by_one_best_fit():
    random.seed(1)
    for _ in range(200):
        counts = {random.randint(1, 40): random.randint(1, 30) for _ in range(random.randint(1, 12))}
        free = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                room = [f for f in free if f >= length]
                if room:
                    free.remove(min(room))
                free.append((min(room) if room else 40) - length)
        placed = {}
        for length, start, end, each, first, offset in best_fit_decreasing(counts, 40):
            for i in range(end - start):
                placed.setdefault(first + i // each, []).append((offset + i % each * length, length))
        assert len(placed) == len(free)
        assert sum(map(len, placed.values())) == sum(counts.values())
        for pieces in placed.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= 40


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    urls = ["http://A.org/x1", "http://b.a.org/y?/x", "http://ba.org/x", "http://a.org", None, "no url"]
    got = {r["url"]: (r["rule"], r["verdict"]) for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert got == {urls[0]: ("a.org/x", "block"), urls[1]: ("org/", "allow"), urls[2]: ("org/", "allow"), urls[3]: (None, "allow"), "no url": (None, "allow"), None: (None, "allow")} | {}


def test_mix_meets_targets(spark):
    rows = [(i, 1 + i % 9, "abc"[i % 3] if i % 7 else None) for i in range(300)] + [(999, None, "a")]
    got = mix(spark.createDataFrame(rows, "doc_id long, size long, source string"), F.array("source"), cycling_weights).collect()
    taken = {}
    for r in got:
        taken[r["target"], r["source_size"]] = taken.get((r["target"], r["source_size"]), 0) + r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert len(got) == 301 and all(abs(n - target) <= 1 for (target, _), n in taken.items())
