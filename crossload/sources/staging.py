"""Staged transfer: unload a table to files and load staged files into a table.

A copy between locations cannot read one warehouse and write another in
place, so it goes through self-describing Parquet files: ``export_table``
unloads into a staging folder of the source's location, ``transfer_files``
moves them to a staging folder of the target's location as a distributed
Spark job (never through the driver), and ``load_table`` writes them into
the target under the copy's write mode. Each export and transfer writes a
new sub-folder of its own and returns it; a rerun makes a new folder rather
than adding files to, or deleting, an earlier one.

Parquet keeps every value: 38-digit decimals, NaN and -0.0, binary, nested
structs and lists with NULL versus empty, and microsecond timestamps of both
kinds (``timestamp`` and ``timestamp_ntz``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crossload.operators.write import WriteResult, quote, write_table


@dataclass(frozen=True)
class Staged:
    """A folder of staged files made by one export or transfer, and its row count."""

    path: str
    rows: int


def stage_rows(df: DataFrame, folder: str, run_id: str | None) -> Staged:
    """Write rows to Parquet files in a new sub-folder of ``folder``."""
    # Each export or transfer writes a folder of its own, so it holds only
    # this run's files and never touches files it did not make.
    path = f"{folder.rstrip('/')}/{run_id or uuid.uuid4().hex}"
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return Staged(path, int(obs.get.get("rows", 0)))


def export_table(spark: SparkSession, source: str, folder: str, run_id: str | None = None) -> Staged:
    """Unload catalog table ``source`` to Parquet files in a new sub-folder of ``folder``."""
    return stage_rows(spark.table(quote(source)), folder, run_id)


def transfer_files(spark: SparkSession, from_path: str, to_folder: str, run_id: str | None = None) -> Staged:
    """Move staged files between locations with one distributed read-and-write."""
    return stage_rows(spark.read.parquet(from_path), to_folder, run_id)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a staging folder, with the schema its files describe."""
    return spark.read.parquet(path)


def load_table(
    spark: SparkSession,
    path: str,
    target: str,
    *,
    mode: str = "truncate",
    detect_schema: bool = True,
    partition_by: list[str] | None = None,
) -> WriteResult:
    """Load the staged files under ``path`` into ``target``; the files are left as they are."""
    return write_table(read_staged(spark, path), target, mode=mode, detect_schema=detect_schema, partition_by=partition_by)
