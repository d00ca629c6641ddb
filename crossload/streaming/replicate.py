"""Continuous replication of a growing table into a target table.

New source files are picked up as they land (``readStream`` over the
source's folder, one or more files per micro-batch) and appended to the
target through Spark's file sink (``writeStream.toTable``). The sink commits
each batch's files in its own metadata log and the checkpoint records which
source files were consumed, so a stop at any point followed by a restart
neither loses nor repeats a row; rows repeated in the source stay repeated.
The target is created from the source schema when missing.

The file sink hides files it did not write. A target that exists already and
was not made by a stream therefore gets its batches as ``gather`` adds them:
its rows stay, and others may go on writing to it. Several streams, each with
a checkpoint of its own, may feed such a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crossload.operators.write import table_info
from crossload.sources import files
from crossload.streaming.gather import append_stream


def replicate_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start (or resume) replicating Parquet files under ``source_path`` into ``target``.

    ``available_now`` processes everything that has landed and stops, the way
    a scheduled job resumes; otherwise the query keeps running with
    ``processing_time`` triggers.
    """
    exists = spark.catalog.tableExists(target)
    by_sink = not exists or files.path_exists(spark, f"{table_info(spark, target)['location'].rstrip('/')}/_spark_metadata")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream: DataFrame = reader.parquet(source_path)
    writer = stream.writeStream.format("parquet").outputMode("append") if by_sink else append_stream(stream, target)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.toTable(target) if by_sink else writer.start()
