"""Streams that append to an existing table, which batch jobs may write and anyone may read meanwhile.

Each batch is written to a folder that readers skip and shown by renaming that folder, so it is seen
whole or not at all. The folder's name holds the stream's lasting id and the batch's number: a
batch repeated after a stop finds its folder and adds nothing. Several streams may feed one table,
each with a checkpoint of its own; none waits for another.

Renaming a folder is one step on HDFS and local disks. Object stores rename file by file, so
there readers may meet a part of a batch for a moment.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crossload.operators.publish import CatalogEntry
from crossload.operators.schema import conform_frame
from crossload.operators.write import CopyError, quote, refuse_stream_target, table_info
from crossload.sources import files

RECURSIVE = "recursiveFileLookup"


def accept_batches(spark: SparkSession, target: str) -> str:
    """Has readers of ``target`` look into its sub-folders, where batches arrive. Returns its folder."""
    info = table_info(spark, target)
    if info["type"] == "VIEW" or (info["provider"] or "").lower() != "parquet":
        raise CopyError(f"target {target} is not a Parquet table")
    if info["partition_by"]:
        raise CopyError(f"target {target} is partitioned; batches can't be shown in one step there")
    refuse_stream_target(spark, target, info["location"])
    if CatalogEntry(spark, target).option(RECURSIVE) != "true":
        spark.sql(f"ALTER TABLE {quote(target)} SET SERDEPROPERTIES ('{RECURSIVE}' = 'true')")
        spark.catalog.refreshTable(quote(target))
    return info["location"].rstrip("/")


def append_batch(batch: DataFrame, target: str, stream: str, number: int) -> bool:
    """Show one batch in ``target``, unless it is there already. Returns whether it was added."""
    spark = batch.sparkSession
    location = accept_batches(spark, target)
    shown = f"{location}/batch-{stream}-{number}"
    if files.path_exists(spark, shown):
        return False
    hidden = f"{location}/_arriving_{uuid.uuid4().hex}"
    conform_frame(batch, spark.table(quote(target)).schema).write.parquet(hidden)
    files.rename_folder(spark, hidden, shown)
    spark.catalog.refreshTable(quote(target))
    return True


def append_stream(stream: DataFrame, target: str):
    """A writer that appends ``stream`` to the existing table ``target``; give it a checkpoint and start it."""
    accept_batches(stream.sparkSession, target)

    def add(batch: DataFrame, number: int) -> None:
        # The query's id is kept in its checkpoint, so it outlives restarts, but not a new checkpoint.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        append_batch(batch, target, query, number)
        # Batches come with a session of their own; the one that started the stream keeps its own list of files.
        stream.sparkSession.catalog.refreshTable(quote(target))

    return stream.writeStream.foreachBatch(add)
