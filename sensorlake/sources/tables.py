"""Reading the input tables.

Topic dumps, controller exports, legacy cell exports, logged dashboard requests
and the site registry are Parquet tables named after their content inside one
folder. Live topics are read with :func:`topic_stream` or :func:`topic_batch`
(Kafka) into the same columns, so every job works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENSOR_MESSAGES = "sensor_messages"
LATE_MESSAGES = "late_messages"
DAILY_MESSAGES = "daily_messages"
SAMPLE_FRAMES = "sample_frames"
STORED_CELLS = "stored_cells"
QUERY_REQUESTS = "query_requests"
SITES = "sites"

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named Parquet table of a folder."""
    return spark.read.parquet(table_path(folder, name))


RECORD_KEY = ("topic", "partition", "offset")


def spread_records(df: DataFrame) -> DataFrame:
    """Hash a scan with fewer splits than the session's parallelism by record key.

    A large table is read in many splits and needs nothing here. A table that
    arrives as one big row group would otherwise be parsed by a single task;
    hashing it by (topic, partition, offset) spreads the parsing over every
    core, and the record de-duplication that follows reuses this partitioning
    instead of shuffling again.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *RECORD_KEY)


def messages(spark: SparkSession, folder: str, name: str = SENSOR_MESSAGES) -> DataFrame:
    """A topic dump with the message columns, spread over the cluster's cores."""
    return spread_records(read_table(spark, folder, name).select(*MESSAGE_COLUMNS))


def message_schema(spark: SparkSession, folder: str, name: str = SENSOR_MESSAGES):
    return read_table(spark, folder, name).select(*MESSAGE_COLUMNS).schema


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("timestampType").alias("timestamp_type"),
    )


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A live Kafka topic as a streaming DataFrame with the message columns (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return _kafka_columns(reader.load())


def topic_batch(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic read once as a batch DataFrame with the message columns (needs the Kafka connector)."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return _kafka_columns(reader.load())
