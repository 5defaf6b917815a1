"""Spelling variants against comparing every word with every other one."""

import random
from collections import Counter

from sensorlake.llm.spelling import spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def brute_force(words: list, min_length: int, min_count: int, times: int) -> list:
    n = {w: c for w, c in Counter(w for w in words if w is not None and len(w) >= min_length).items() if c >= min_count}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= times * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def test_equals_brute_force(spark):
    random.seed(2)
    words = [None, "", "short", "aaaaaa", "aaaaaaa"] * 9
    for _ in range(60):
        word = "".join(random.choices("abcé÷", k=random.randint(5, 9)))
        for count in (160, 30, 6, 1):
            words += [word] * (count + random.randint(0, 2))
            at = random.randrange(len(word))
            word = word[:at] + random.choice(["", "x", word[at] + "b"]) + word[at + 1 :]
    got = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    expected = brute_force(words, 6, 5, 5)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    # A chain of forms is followed to its end.
    assert any(form is not None and root != form for _, form, root, *_ in expected)
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
