"""Rearranged texts against a plain version that cuts the text into units, and the way back."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from sensorlake.llm.fill_in_middle import fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text, percent, suffix_first, seed):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if d % 100 < suffix_first:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_can_be_undone(spark):
    random.seed(4)
    # Made-up texts: white space at both ends, pieces of markers, letters of one to four bytes.
    parts = ["a", "é", "日本", "🙂", " ", "\n", "\t\r", " ", "<", "<S", "<P", "S>", ">", "word", "  "]
    rows = [(None, None), (None, "no id"), (1, ""), (1, " "), (2, "has <P> inside"), (3, "again"), (3, "again")]
    rows += [(i, "".join(random.choices(parts, k=random.randint(1, 30)))) for i in range(300)]
    rows += [(i, "".join(random.choices(parts[:8], k=20_000))) for i in range(300, 310)]
    rows += [(310, "x" * 20_000), (311, " " * 20_000), (312, "é " * 600_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text AS output", "*")
    for percent, suffix_first, seed in ((100, 50, 1), (50, 80, 42)):
        got = fill_in_middle(docs, percent, suffix_first, seed)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted((plain_version(*r, percent, suffix_first, seed) for r in rows), key=repr)
        back = got.select("doc_id", restored(F.col("output"), F.col("form")).alias("text"))
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(((i, t or "") for i, t in rows), key=repr)
    assert fill_in_middle(docs.limit(0)).count() == 0
