"""Writing keyed JSON messages (key, value) to output topics, in batch or as a stream.

For ``write_messages`` and ``start_messages``, format and options are those of Spark's writers: ``kafka`` with its servers and ``topic``, or a file format with ``path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def append_to_topic(messages: DataFrame, path: str, topic: str, batch_id: int = 0) -> None:
    """Append ``messages`` to a topic kept as Parquet files, in the columns of a topic dump.

    Each batch lies in a folder of its own. One that is written again, as after a stop before its commit, replaces itself.
    """
    rows = messages.select(
        "key",
        "value",
        F.lit(batch_id).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.lit(topic).alias("topic"),
        F.lit(batch_id).alias("batch_id"),
    )
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic", "batch_id").parquet(path)


def write_messages(messages: DataFrame, format: str, **options: str) -> None:
    """Append ``messages`` to the topic; a repeated run sends them again, and readers drop the older version."""
    messages.select("key", "value").write.format(format).options(**options).mode("append").save()


def start_messages(messages: DataFrame, checkpoint: str, format: str, available_now: bool = True, **options: str) -> StreamingQuery:
    """Start sending a stream of ``messages``; ``checkpoint`` holds the position from which a restart goes on."""
    writer = messages.select("key", "value").writeStream.format(format).options(**options).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
