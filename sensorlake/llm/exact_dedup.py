"""Exact de-duplication that keeps working when one text makes up a large share of the rows.

Copies are merged in three steps, each comparing the whole normalised text, never a digest alone:

1. every task merges the copies it has read (the map side of the first aggregate);
2. the remaining ones meet in salted digest groups, so a text with very many copies is spread over
   ``salts`` groups;
3. the salted groups' winners, at most ``salts`` for each text, are combined into one.

The winners are written as a small table without texts, and each row finds its winner by digest. Texts
that differ but share a digest are told apart by a second comparison of the texts, done only if there are any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import SPACES, saved


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16, digest=sha256) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    ``keep_id`` is the smallest id among the rows with an equal normalised text, ``group_size`` their
    number. Exactly one row of each group is kept; if the smallest id is repeated, one of its rows. A group
    whose ids are all null has a null ``keep_id``. Other columns of ``docs`` are not read. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_body")).withColumn("_digest", digest(F.col("_body")))
    merged = (
        rows.groupBy("_digest", F.pmod(F.xxhash64("_id"), F.lit(salts)).alias("_salt"), "_body")
        .agg(F.min("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
        .repartition("_digest")
        .groupBy("_digest", "_body")
        .agg(F.min("_keep").alias("_keep"), F.sum("_size").alias("_size"))
        .withColumn("_texts", F.count(F.lit(1)).over(Window.partitionBy("_digest")))
    )
    winners = saved(merged.select("_digest", "_keep", "_size", "_texts", F.when(F.col("_texts") > 1, F.col("_body")).alias("_other")), "exact-groups")
    clashes = winners.filter("_texts > 1")
    found = rows.select("_id", "_digest").join(winners.filter("_texts = 1").select("_digest", "_keep", "_size"), "_digest")
    if not clashes.isEmpty():
        same = clashes.select("_digest", F.col("_other").alias("_body"), "_keep", "_size")
        found = found.unionByName(rows.join(same, ["_digest", "_body"]).select("_digest", "_id", "_keep", "_size"))
    # Rows that repeat an id and its text: one of them stays.
    turn = F.row_number().over(Window.partitionBy("_id", "_digest", "_keep").orderBy("_size"))
    return found.repartition("_id", "_digest", "_keep").select(
        F.col("_id").alias(id_col),
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        (F.col("_id").eqNullSafe(F.col("_keep")) & (turn == 1)).alias("kept"),
        F.col("_digest").alias("digest"),
    )
