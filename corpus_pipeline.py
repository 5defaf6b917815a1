"""From raw documents to packed training sequences.

``STAGES`` lists the steps; each is a function of (spark, docs, folder). ``run`` writes every step's result as Parquet in the
shared checkpoint folder and hands it to the next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import WORD, saved
from sensorlake.llm.exact_dedup import exact_groups, normalised, sha256
from sensorlake.llm.mixing import cycling_weights, mix
from sensorlake.llm.ngram_join import near_duplicates
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.queries import in_training_fold, table, vocabulary
from sensorlake.llm.toxicity import score_toxicity


def whole_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row): all columns lie in ``row``, so none can clash with what a stage adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under 0.7 stay."""
    scored = score_toxicity(whole_rows(docs), table(spark, folder, "labels"), in_training_fold(F.col("doc_id")))
    return scored.filter("score < 0.7").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the one with the smallest doc_id stays."""
    kept = exact_groups(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_kept"))
    rows = whole_rows(docs).withColumn("_digest", sha256(normalised(F.col("text"))))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_kept"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the one with the smallest doc_id stays."""
    first = near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    return whole_rows(docs).join(first, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are left out or repeated until the sources have their share; a part of a document counts if it is half or more.

    Documents without words fill no quota and stay once.
    """
    sizes = saved(docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"), "source"), "word-counts")
    times = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(1)).cast("int")
    taken = mix(sizes, F.array("source"), cycling_weights).groupBy(F.col("doc_id").alias("_id")).agg(F.max(times).alias("_times"))
    again = whole_rows(docs).join(taken.filter("_times > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return again.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
