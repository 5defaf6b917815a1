"""Near duplicates against a brute-force version on made-up texts."""

import random
import re

import pytest

from sensorlake.llm.components import components
from sensorlake.llm.ngram_join import near_duplicates


def brute_force(rows):
    sets = []
    for d, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append((d, {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j in range(i):
            b = sets[j][1]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    first = {}
    for i, (d, _) in enumerate(sets):
        first[find(i)] = min(d, first.get(find(i), d))
    return sorted((d, len(s), first[find(i)] if s else d) for i, (d, s) in enumerate(sets))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    random.seed(seed)
    word = lambda: "".join(random.choice("abcdeé") for _ in range(3))
    rows = []
    for _ in range(12):  # near copies with more and more changes, so that chains of links arise
        base = [word() for _ in range(random.randint(20, 300))]
        for k in range(12):
            text = list(base)
            for _ in range(random.randint(0, len(base) // 25 + k % 3)):
                text[random.randrange(len(text))] = word()
            if k % 4 == 3:
                base = text
            rows.append(" ".join(text).upper() if k == 5 else "\n".join(text))
    rows += ["", None, " \t", "one two", "One  two", "a b c d e", "a b c d e f", "x " * 2000, "x " * 50]
    random.shuffle(rows)
    rows = list(enumerate(rows))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in got} == {i: 0 for i in range(41)} | {100: 100, 101: 100}
