"""Live copy status, maintained from the copy log as its events stream in.

The status of an entry (as in ``reports.copylog.copy_run_status``) is a
fold of two order-independent, repeat-proof maxima over its events:

* ``max(attempt, -event_time)``: the latest attempt and its first event;
* ``max(attempt, is_final, event_time, event_id, ...)``: the latest
  attempt's final event if it has one, else its latest event.

So one streaming aggregation keyed by entry keeps the whole status in
Spark's checkpointed state store; late events, however late, still update
it (no watermark: the state is exactly one row per entry, the size of the
status table itself), and redelivered events change nothing, in the same
batch or after a restart.

Each micro-batch emits the entries it changed (update mode). They are written
once, into the batch's own partition of the status table; a replayed batch
replaces just that partition, and readers take each entry's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crossload.operators.write import quote
from crossload.reports.copylog import FINAL_STATES

STATUS_COLUMNS = ("run_id", "entry_id", "attempt", "state", "finished", "rows_written", "started_at", "ended_at")


def status_fold(events: DataFrame) -> DataFrame:
    """Per entry: the two maxima the status is read from (a streaming aggregation)."""
    final = F.col("state").isin(*FINAL_STATES)
    return events.groupBy("entry_id").agg(
        F.max(F.struct(F.col("attempt"), (-F.unix_micros("event_time")).alias("neg_start"))).alias("first"),
        F.max(
            F.struct(
                F.col("attempt"),
                final.alias("final"),
                F.col("event_time"),
                F.col("event_id"),
                F.col("state"),
                F.col("rows_written"),
                F.col("run_id"),
            )
        ).alias("last"),
    )


def status_rows(folded: DataFrame) -> DataFrame:
    final = F.col("last.final")
    return folded.select(
        F.col("last.run_id").alias("run_id"),
        "entry_id",
        F.col("last.attempt").alias("attempt"),
        F.col("last.state").alias("state"),
        final.alias("finished"),
        F.when(F.col("last.state") == "DONE", F.col("last.rows_written")).alias("rows_written"),
        F.timestamp_micros(-F.col("first.neg_start")).alias("started_at"),
        F.when(final, F.col("last.event_time")).alias("ended_at"),
    )


def create_status_table(spark: SparkSession, table: str) -> None:
    if spark.catalog.tableExists(table):
        return
    spark.sql(
        f"CREATE TABLE {quote(table)} (run_id bigint, entry_id bigint, attempt int, state string, "
        "finished boolean, rows_written bigint, started_at timestamp, ended_at timestamp, batch bigint) "
        "USING parquet PARTITIONED BY (batch)"
    )


def write_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write a batch's changed entries into its own partition, replacing what a stopped attempt left."""
    rows = batch.select(*STATUS_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch"))
    # The stream runs in a session of its own, so this setting reaches no other query.
    batch.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    rows.write.insertInto(table, overwrite=True)


def status_stream(
    spark: SparkSession,
    events_path: str,
    schema: StructType,
    status_table: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start (or resume) keeping ``status_table`` in step with the events under ``events_path``.

    The checkpoint folder holds the streaming state and numbers the table's
    batches: keep both together, on shared storage that outlives any executor.
    """
    create_status_table(spark, status_table)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.parquet(events_path)
    updates = status_rows(status_fold(events))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, status_table))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_status(spark: SparkSession, status_table: str) -> DataFrame:
    """The latest row of each entry."""
    spark.catalog.refreshTable(status_table)
    latest = F.max_by(F.struct(*STATUS_COLUMNS), "batch").alias("latest")
    return spark.table(quote(status_table)).groupBy("entry_id").agg(latest).select("latest.*")
