"""Tables that several jobs add to at once.

Every write has a folder of its own and counts from the moment it is committed, which is the creation of one small file:

    <path>/data/write=<id>/<partition columns>/    the rows of one write
    <path>/commits/write=<id>/                     its commit

So writers never touch each other's files, a reader sees a write wholly or not at all, and a job that stops halfway leaves only a
folder that nobody reads. A commit can also replace partitions of earlier writes, which is how small files are merged. Replaced and
unfinished folders are not deleted, as a reader may still use them; :func:`unused` lists them for clearing up.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = "version BIGINT, merged BOOLEAN, replaced ARRAY<STRING>, sources ARRAY<STRING>, write STRING"


class Snapshot(NamedTuple):
    """All commits, those that still count, and the partitions of these that a later commit has replaced."""

    found: list[Row]
    commits: list[Row]
    hidden: list[str]
    version: int


def snapshot(spark: SparkSession, path: str) -> Snapshot:
    """What the table at ``path`` consists of now. One row per write is read; merging small files keeps them few."""
    try:
        found = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/commits").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = []
    replaced = {key for commit in found for key in commit["replaced"] or []}
    live = [commit for commit in found if commit["write"] not in replaced]
    names = {commit["write"] for commit in live}
    hidden = sorted(key for key in replaced if key.split("/")[0] in names)
    return Snapshot(found, live, hidden, max((commit["version"] for commit in found), default=0))


def partition_key(partition_by: tuple[str, ...]) -> Column:
    """The text by which a commit names a partition of a write."""
    return F.concat_ws("/", "write", *partition_by)


def read(spark: SparkSession, path: str, schema: T.StructType, partition_by: tuple[str, ...], at: Snapshot | None = None) -> DataFrame:
    """All rows of the committed writes, with the column ``write``. Filters on partition columns leave out whole folders."""
    at = at or snapshot(spark, path)
    full = T.StructType([*schema.fields, T.StructField("write", T.StringType())])
    if not at.commits:
        return spark.createDataFrame([], full)
    folders = [f"{path}/data/write={commit['write']}" for commit in at.commits]
    rows = spark.read.schema(full).option("basePath", f"{path}/data").parquet(*folders)
    return rows.where(~partition_key(partition_by).isin(at.hidden)) if at.hidden else rows


def write(
    rows: DataFrame,
    path: str,
    partition_by: tuple[str, ...],
    version: int = 0,
    merged: bool = False,
    replaced: list[str] | None = None,
    sources: list[str] | None = None,
) -> None:
    """Add ``rows`` to the table and commit them, replacing the named partitions of earlier writes.

    ``sources`` are writes of another table from which the rows were derived.
    """
    name = uuid.uuid4().hex
    rows.write.partitionBy(*partition_by).parquet(f"{path}/data/write={name}")
    commit = rows.sparkSession.createDataFrame([(version, merged, replaced or [], sources or [])], COMMIT_SCHEMA.rpartition(",")[0])
    # One file, so that it appears at once.
    commit.coalesce(1).write.parquet(f"{path}/commits/write={name}")


def small_partitions(rows: DataFrame, partition_by: tuple[str, ...], file_bytes: int) -> tuple[list[str], list[str]]:
    """Partitions of ``rows`` (from :func:`read`) that lie in more files than their size needs.

    Returned are their values, joined by slashes, and what a commit that rewrites them replaces.
    """
    files = rows.select("write", *partition_by, "_metadata.file_path", "_metadata.file_size").distinct()
    folders = files.groupBy("write", *partition_by).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("size"))
    keyed = folders.select("write", F.concat_ws("/", *partition_by).alias("part"), "files", "size").collect()
    count, size = {}, {}
    for folder in keyed:
        count[folder["part"]] = count.get(folder["part"], 0) + folder["files"]
        size[folder["part"]] = size.get(folder["part"], 0) + folder["size"]
    chosen = {part for part in count if count[part] > 1 + size[part] // file_bytes}
    kept = {folder["write"] for folder in keyed if folder["part"] not in chosen}
    whole = {folder["write"] for folder in keyed} - kept
    return sorted(chosen), sorted(whole) + [f"{f['write']}/{f['part']}" for f in keyed if f["part"] in chosen and f["write"] in kept]


def unused(spark: SparkSession, path: str) -> list[str]:
    """Folders of writes that were replaced as a whole. Delete them once no reader from before the replacement is left."""
    gone = {key for commit in snapshot(spark, path).found for key in commit["replaced"] if "/" not in key}
    return [f"{path}/data/write={name}" for name in sorted(gone)]
