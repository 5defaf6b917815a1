"""The corpus jobs, functions of (spark, folder). The folder holds the tables as Parquet files named after them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import WORD
from sensorlake.llm.exact_dedup import exact_groups
from sensorlake.llm.fill_in_middle import fill_in_middle, restored
from sensorlake.llm.mixing import cycling_weights, mix
from sensorlake.llm.ngram_join import near_duplicates
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.passages import remove_repeated_passages
from sensorlake.llm.personal_data import EXACT, find_personal_data, joined
from sensorlake.llm.repeated_bytes import remove_repeated_bytes
from sensorlake.llm.token_counts import count_tokens
from sensorlake.llm.toxicity import score_toxicity
from sensorlake.llm.url_rules import judge_urls
from sensorlake.llm.vector_search import nearest

#: (host, path, verdict)
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in token sequences of 2048."""
    return pack_documents(table(spark, folder, "documents"), vocabulary())


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weights 1, 2, 3, ... takes from every document."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"), "source")
    return mix(docs, F.array("source"), cycling_weights)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl's URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    groups = exact_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(table(spark, folder, "embeddings"), lambda i: i % 50 == 0, vector_col="embedding")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    return remove_repeated_passages(table(spark, folder, "documents")).drop("kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to: 75% of their five-word shingles in common."""
    return near_duplicates(table(spark, folder, "documents"))


def in_training_fold(doc_id: Column) -> Column:
    """Two of three documents may teach the toxicity score; the others measure it."""
    return F.crc32(doc_id.cast("string")) % 3 != 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and whether it was held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, table(spark, folder, "labels"), in_training_fold(F.col("doc_id")))
    held_out = F.coalesce(~in_training_fold(F.col("doc_id")), F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card and telephone numbers in every document."""
    found = find_personal_data(table(spark, folder, "documents"))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(k).alias(f"n_{name}") for k, name in enumerate(EXACT)],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", "further")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    return remove_repeated_bytes(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and which ones have more than 1024."""
    counts = count_tokens(table(spark, folder, "documents"), vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    forms = fill_in_middle(table(spark, folder, "documents"))
    return forms.select(
        *forms.columns[:-1],
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
