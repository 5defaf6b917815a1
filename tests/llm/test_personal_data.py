"""Exact spans against the plain patterns; the texts and numbers are made up."""

import hashlib
import random
import re

from sensorlake.llm.personal_data import _luhn, exact_spans, find_personal_data, loose_spans, reliabilities


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(patterns) for m in re.finditer(p, text) if ok(m))


def test_exact_spans_equal_plain_patterns():
    random.seed(3)
    parts = ["@", ".", "a", "b-c", "1", "22", "255", "4111111111111111", "+1", " ", "-", "(", ")", "é", "x@y.com", "10.0.0.1", "%", "+44 20 7946 0958", "4111 1111-1111 1111"]
    for _ in range(20_000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 12)))
        assert exact_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "a@" * 10**5, "1." * 10**5, "+1" * 10**5):
        exact_spans(text)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, "call (555) 010-9999 or me (at) example (dot) org"), (2, "")]
    got = {(r["doc_id"], len(r["base"]), len(r["further"])) for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 0, 0), (2, 0, 0), (None, 0, 2)}


def test_agreeing_labelers_count_more(spark):
    counts = spark.createDataFrame([(0, "a", 7, 80), (0, "a", 0, 20), (0, "b", 0, 90), (0, "b", 1, 10)], "kind int, shape string, votes int, n long")
    sure = {(r["shape"], r["votes"]): r["sure"] for r in reliabilities(counts).collect()}
    assert sure["a", 7] > 0.9 > 0.5 > sure["b", 1]
    assert reliabilities(counts.limit(0)).count() == 0


def test_every_shape_is_judged_by_its_own_rate(spark):
    """30,000 made-up shapes, far more than any list would hold; the rare ones are judged like the frequent ones."""
    shapes = spark.range(30_000).selectExpr("0 AS kind", "string(id) AS shape", "IF(id % 2 = 0, 7, 0) AS votes", "IF(id < 100, 50L, 1L) AS n")
    got = reliabilities(shapes).selectExpr("votes", "sure >= 0.5 AS found").distinct().collect()
    assert {tuple(r) for r in got} == {(7, True), (0, False)}


def test_keys_are_told_from_long_words(spark):
    """The keys are made up."""
    texts = [f'the token = "{hashlib.sha1(bytes([i])).hexdigest()}" here' for i in range(40)] + ["b3autifulw0rdswithd1gits and 4929348385146306"] * 40 + [None]
    rows = find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert [[tuple(s) for s in r["further"]] for r in sorted(rows)] == [[(13, 4, 53)]] * 40 + [[]] * 41


def test_every_form_of_a_disguised_address_is_judged():
    """The addresses are made up."""
    for at in (" at ", "(at)", " (at) ", "[at]", " [at] "):
        for dot in (".", " dot ", "(dot)", " (dot) ", "[dot]"):
            address = f"jane{at}example{dot}com"
            assert [(a, b) for a, _, b, _, _ in loose_spans(f"mail: {address}", [])] == [(6, 6 + len(address))], address
