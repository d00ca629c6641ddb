"""Where the data of each table has come from, through chains of copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossload.functions.specs import norm_location, spec_dataset, spec_project
from crossload.plans.copylist import expand_dataset_copies
from crossload.sources.checkpoints import checkpointed


def trace_data_origins(entries: DataFrame, events: DataFrame, datasets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Locations that finished copies have brought each table's data from, with the fewest copies between.

    Locations, not single origins, travel along the copies one hop at a time,
    and only to tables they had not reached before. So the rows kept are at
    most tables times locations, and circles of copies come to an end.
    """
    finished = events.filter(F.col("state") == "DONE").select("entry_id")
    copies = checkpointed(
        expand_dataset_copies(entries, datasets, catalog)
        .join(finished, "entry_id", "left_semi")
        .filter(F.col("source_table") != F.col("target_table"))
        .select("source_table", "target_table")
        .distinct()
    )
    places = datasets.select("project", "dataset", norm_location(F.col("location")).alias("origin_location"))
    level = checkpointed(
        copies.withColumns(
            {"project": spec_project(F.col("source_table")), "dataset": spec_dataset(F.col("source_table"))}
        )
        .join(places.dropDuplicates(["project", "dataset"]), ["project", "dataset"], "left")
        .select(F.col("target_table").alias("table_ref"), "origin_location", F.lit(1).alias("hops"))
        .distinct()
    )
    reached = level
    hops = 1
    while not level.isEmpty():
        hops += 1
        seen = reached.select(F.col("table_ref").alias("seen_table"), F.col("origin_location").alias("seen_location"))
        onward = (
            level.withColumnRenamed("table_ref", "source_table")
            .join(copies, "source_table")
            .select(F.col("target_table").alias("table_ref"), "origin_location", F.lit(hops).alias("hops"))
            .distinct()
        )
        known = (F.col("table_ref") == F.col("seen_table")) & F.col("origin_location").eqNullSafe(F.col("seen_location"))
        level = checkpointed(onward.join(seen, known, "left_anti"))
        reached = reached.unionByName(level)
    return reached
