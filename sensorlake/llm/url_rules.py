"""Judging URLs by host and path rules.

A URL is expanded into expressions, each a suffix of its host joined to a prefix of its path. The
expressions meet the rules in an equi-join on a short hash prefix; the full digest then confirms each
match, and the most specific rule decides. Only the expression shapes that the rules use (labels in the
host, characters in the path) are expanded, so a long URL makes no more expressions than a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import ascii_lower


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of those names are replaced.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains when the URL's path starts
    with the rule's path. The longest rule (host and path together, then the longer host) wins; of equal
    rules with different verdicts, ``block`` wins. URLs that no rule fits, null ones included, get ``default`` and a null rule.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    ready = rules.select(ascii_lower(F.col("host")).alias("_rh"), F.coalesce("path", F.lit("")).alias("_rp"), F.col("verdict").alias("_rv")).filter("_rh is not null and _rv is not null")
    ready = ready.groupBy("_rh", "_rp").agg(F.max("_rv").alias("_rv"))
    # Distinct (labels, path length) pairs: bounded by the longest host and path a rule may have, not by the rules' number.
    shapes = sorted(tuple(r) for r in ready.select(F.size(F.split("_rh", r"\.")).alias("l"), F.length("_rp").alias("p")).distinct().collect())
    urls = pages.select(F.col(url_col).alias("_url")).distinct().select("_url", host_of(F.col("_url")).alias("_h"), path_of(F.col("_url")).alias("_p"))
    labels = F.size(F.split("_h", r"\."))
    pairs = F.array(
        *[
            F.when((labels >= n) & (F.length("_p") >= k), F.struct(F.substring_index("_h", ".", -n).alias("host"), F.substring("_p", 1, k).alias("path")))
            for n, k in shapes
        ]
    ) if shapes else F.expr("cast(array() as array<struct<host:string,path:string>>)")
    asked = urls.select("_url", F.explode(F.array_compact(pairs)).alias("_e")).select("_url", _digest(F.col("_e.host"), F.col("_e.path")).alias("_full"))
    ready = ready.withColumn("_rd", _digest(F.col("_rh"), F.col("_rp")))
    hits = (
        asked.join(ready.withColumn("_k", F.substring("_rd", 1, 8)), F.substring("_full", 1, 8) == F.col("_k"))
        .filter(F.col("_full") == F.col("_rd"))
        .groupBy("_url")
        .agg(F.max(F.struct((F.length("_rh") + F.length("_rp")).alias("n"), F.length("_rh").alias("h"), F.concat("_rh", "_rp").alias("rule"), F.col("_rv").alias("verdict"))).alias("_best"))
    )
    return pages.join(hits, pages[url_col] == hits["_url"], "left").select(
        *[pages[c] for c in own],
        host_of(pages[url_col]).alias("host"),
        path_of(pages[url_col]).alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )
