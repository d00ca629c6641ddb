"""Which partitions a repeated copy has to move, and which it can leave alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossload.plans.copylist import expand_dataset_copies, resolve_copy_options


def _total(c: Column, where: Column) -> Column:
    return F.coalesce(F.sum(F.when(where, c)), F.lit(0)).cast("bigint")


def incremental_copy_plan(
    entries: DataFrame, defaults: DataFrame, datasets: DataFrame, catalog: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Per truncate copy between partitioned tables: partitions to copy, to drop and to keep.

    A partition stays as it is if both sides hold it with the same checksum;
    an unknown checksum never counts as the same. Each pair of tables is
    compared once, however many entries name it.
    """
    latest = (
        partitions.groupBy("table_ref", "partition_spec")
        .agg(F.max(F.struct("modified_at", "partition_uid", "checksum", "num_rows", "num_bytes")).alias("p"))
        .select("table_ref", "partition_spec", "p.checksum", "p.num_rows", "p.num_bytes")
    )
    truncating = (
        resolve_copy_options(entries, defaults).filter(F.col("write_disposition") == "truncate").select("entry_id")
    )
    listed = partitions.select("table_ref").distinct()
    copies = (
        expand_dataset_copies(entries, datasets, catalog)
        .join(truncating, "entry_id", "left_semi")
        .select("run_id", "entry_id", "source_table", "target_table")
        .distinct()
        .join(listed.withColumnRenamed("table_ref", "source_table"), "source_table", "left_semi")
        .join(listed.withColumnRenamed("table_ref", "target_table"), "target_table", "left_semi")
    )
    pairs = copies.select("source_table", "target_table").distinct()

    def side(role: str) -> DataFrame:
        return pairs.join(latest.withColumnRenamed("table_ref", role), role).withColumn(
            "in_source", F.lit(role == "source_table")
        )

    ours, theirs = F.col("in_source"), ~F.col("in_source")
    compared = (
        side("source_table")
        .unionByName(side("target_table"))
        .groupBy("source_table", "target_table", "partition_spec")
        .agg(
            F.max("in_source").alias("in_source"),
            F.max(F.when(ours, F.col("checksum"))).alias("source_checksum"),
            F.max(F.when(theirs, F.col("checksum"))).alias("target_checksum"),
            F.max(F.when(ours, F.col("num_rows"))).alias("num_rows"),
            F.max(F.when(ours, F.col("num_bytes"))).alias("num_bytes"),
        )
        .withColumn("same", F.coalesce(F.col("source_checksum") == F.col("target_checksum"), F.lit(False)))
    )
    differs = ours & ~F.col("same")
    per_pair = compared.groupBy("source_table", "target_table").agg(
        F.array_sort(F.collect_list(F.when(differs, F.col("partition_spec")))).alias("copy_partitions"),
        F.array_sort(F.collect_list(F.when(theirs, F.col("partition_spec")))).alias("drop_partitions"),
        _total(F.col("num_rows"), differs).alias("rows_to_copy"),
        _total(F.col("num_bytes"), differs).alias("bytes_to_copy"),
        _total(F.col("num_rows"), F.col("same")).alias("rows_saved"),
        _total(F.col("num_bytes"), F.col("same")).alias("bytes_saved"),
    )
    return copies.join(per_pair, ["source_table", "target_table"]).select(
        "run_id", "entry_id", "source_table", "target_table", *per_pair.columns[2:]
    )
