"""Brings an outdated partitioned copy back in step by writing only the partitions that differ."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossload.operators.fidelity import partition_diff
from crossload.operators.publish import CatalogEntry, partition_folders, partition_spec
from crossload.operators.schema import conform_frame
from crossload.operators.write import CopyError, quote, table_info, write_files
from crossload.sources import files
from crossload.sources.checkpoints import checkpointed


def refresh_partitions(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Make the partitioned table ``target`` equal to ``source`` without copying what is equal already.

    Both tables are compared where they lie: only row counts and summed row hashes of each
    partition meet. The rows of partitions that differ are written in one job to a fresh folder
    inside the table's own, and each partition is then pointed there, so it shows either its old
    or its new rows. Partitions the source lacks are dropped. Files of equal partitions stay as
    they are. Replaced files are no longer read; they go when the table is next truncated or dropped.

    Returns one row per partition of either side: its values, ``action`` (created, replaced,
    dropped or unchanged) and ``n_rows``, the target's rows there afterwards.
    """
    info = table_info(spark, target)
    by = info["partition_by"]
    if not by:
        raise CopyError(f"target {target} is not partitioned")
    entry = CatalogEntry(spark, target)
    if not entry.records_partitions():
        entry.record_partitions()
    old = spark.table(quote(target))
    new = conform_frame(spark.table(quote(source)), old.schema)
    diff = checkpointed(partition_diff(new, old, by))
    # One row for each partition that differs, as many as the catalog is told about anyway.
    wanted = diff.filter("status IN ('source_only', 'changed')")
    n_rows = wanted.agg(F.sum("n_source")).first()[0] or 0
    if n_rows:
        differing = wanted.select(*[F.col(f"`{c}`").alias(f"_p{i}") for i, c in enumerate(by)])
        same_values = [F.col(f"`{c}`").eqNullSafe(F.col(f"_p{i}")) for i, c in enumerate(by)]
        folder = f"{info['location'].rstrip('/')}/_refreshed_{uuid.uuid4().hex[:10]}"
        written = write_files(new.join(differing, same_values, "left_semi"), folder, by)
        if written != n_rows:
            files.remove_path(spark, folder)
            raise CopyError(f"source {source} changed during the refresh; {target} is as before")
        for spec, own in partition_folders(spark, folder).items():
            spark.sql(f"ALTER TABLE {quote(target)} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{own}'")
            spark.sql(f"ALTER TABLE {quote(target)} PARTITION ({spec}) SET LOCATION '{own}'")
    for row in diff.filter("status = 'target_only'").select(*[F.col(f"`{c}`") for c in by]).collect():
        spark.sql(f"ALTER TABLE {quote(target)} DROP IF EXISTS PARTITION ({partition_spec(row.asDict())})")
    spark.catalog.refreshTable(quote(target))
    actions = {"source_only": "created", "changed": "replaced", "target_only": "dropped", "same": "unchanged"}
    named = F.create_map(*[F.lit(x) for pair in actions.items() for x in pair])
    return diff.select(*[F.col(f"`{c}`") for c in by], named[F.col("status")].alias("action"), F.col("n_source").alias("n_rows"))
