"""Sinks: write a DataFrame into a catalog table under a copy's write mode.

``write_table`` covers the whole target-table matrix of a copy:

================  ==========  ===============================  =================================
detect_schema     mode        target missing                   target exists
================  ==========  ===============================  =================================
True              truncate    create from the source schema    replace rows and schema
True              append      create from the source schema    keep schema, add rows by name
False             truncate    refuse                           keep schema, replace rows by name
False             append      refuse                           keep schema, add rows by name
================  ==========  ===============================  =================================

Safety rules, because plain Spark writes lose data when they fail:

* A truncate never overwrites in place. The new rows go into a fresh folder,
  and one change of the catalog entry shows them once they are committed
  (``operators.publish``), so readers see either all old rows or all new rows.
  The catalog then removes the old files if it owns them; an external
  table's old files are never deleted.
* Keep-schema writes match columns by name at every depth and refuse extra
  source fields and lossy casts before any file is written
  (``operators.schema``).
* Rows written are counted with an ``Observation`` on the write itself, so no
  second scan is needed.

Each write is one scan-and-write stage with no shuffle: the parallelism comes
from the source's file splits, which is what a copy at scale needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crossload.functions.specs import WRITE_MODES
from crossload.operators.publish import fresh_folder, quote, replace_contents
from crossload.operators.schema import conform_frame
from crossload.sources import files


# Partition columns of a write's source: known, looked up on demand, or unknown.
SourceParts = list[str] | Callable[[], list[str]] | None


class CopyError(ValueError):
    """A copy was refused before anything was written."""


class TargetMissing(CopyError):
    """detect_schema is false and the target table does not exist."""


@dataclass(frozen=True)
class WriteResult:
    target: str
    mode: str
    action: str  # created | replaced | appended
    rows_written: int


def check_options(mode: str, detect_schema: object) -> None:
    if mode not in WRITE_MODES:
        raise CopyError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
    if not isinstance(detect_schema, bool):
        raise CopyError(f"detect_schema must be a boolean, not {detect_schema!r}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Partition columns of a catalog table, from its metadata alone.

    ``DESCRIBE TABLE`` reads the catalog entry; ``catalog.listColumns``
    resolves the table, which lists all of its files first.
    """
    return _partitions_of(spark.sql(f"DESCRIBE TABLE {quote(name)}").collect())


def _partitions_of(rows) -> list[str]:
    parts, inside = [], False
    for r in rows:
        name = (r.col_name or "").strip()
        if name == "# Partition Information":
            inside = True
        elif inside and name.startswith("#"):
            if name != "# col_name":
                break
        elif inside and name:
            parts.append(name)
        elif inside and not name:
            break
    return parts


def table_info(spark: SparkSession, name: str) -> dict:
    """Type, location and partition columns of a catalog table (one metadata call)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    info = {r.col_name: r.data_type for r in rows}
    parts = _partitions_of(rows)
    return {
        "type": (info.get("Type") or "").upper(),
        "location": info.get("Location"),
        "provider": info.get("Provider"),
        "partition_by": parts,
    }


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0))


def cluster_for_partitions(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Lay rows out so each task writes few partition folders, whatever the skew.

    Without this every task writes one file per partition value it meets
    (tasks x values small files). Spark deals the rows out by the partition
    columns and, from the measured sizes, splits a hot value (say, one country
    holding a tenth of the rows) over several tasks and packs rare ones into one.
    """
    return df.hint("rebalance", *[F.col(f"`{c}`") for c in partition_by])


def _needs_clustering(partition_by: list[str] | None, source_partitions: SourceParts) -> bool:
    # A source partitioned by (at least) the target's partition columns has one
    # value per input file already, so its splits write one folder each.
    # ``source_partitions`` is a list or a callable giving one, looked up only here.
    if not partition_by:
        return False
    known = source_partitions() if callable(source_partitions) else source_partitions
    have = {c.lower() for c in known or []}
    return not {c.lower() for c in partition_by} <= have


def _create(df: DataFrame, name: str, partition_by: list[str] | None, source_partitions: SourceParts = None) -> int:
    if _needs_clustering(partition_by, source_partitions):
        df = cluster_for_partitions(df, partition_by)
    observed, obs = _observed(df)
    writer = observed.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return _rows(obs)


def _insert(df: DataFrame, name: str) -> int:
    # Columns already conform to the table's order and types, so the
    # positional insert cannot pair values wrongly.
    observed, obs = _observed(df)
    observed.write.insertInto(name)
    return _rows(obs)


def write_files(df: DataFrame, folder: str, partition_by: list[str], source_partitions: SourceParts = None) -> int:
    """Write ``df`` to the new folder; nothing of it stays if that fails. Returns the rows written."""
    if _needs_clustering(partition_by, source_partitions):
        df = cluster_for_partitions(df, partition_by)
    observed, obs = _observed(df)
    try:
        observed.write.partitionBy(*partition_by).parquet(folder)
    except Exception:
        files.remove_path(df.sparkSession, folder)
        raise
    return _rows(obs)


def kept_partitions(partition_by: list[str], columns: list[str]) -> list[str]:
    """The partition columns of a replaced table that its new columns still hold, as these spell them."""
    names = {c.lower(): c for c in columns}
    return [names[c.lower()] for c in partition_by if c.lower() in names]


def refuse_stream_target(spark: SparkSession, target: str, location: str) -> None:
    if files.path_exists(spark, f"{location.rstrip('/')}/_spark_metadata"):
        raise CopyError(f"target {target} is written by a stream, whose readers would not see appended rows")


def write_table(
    df: DataFrame,
    target: str,
    *,
    mode: str = "truncate",
    detect_schema: bool = True,
    partition_by: list[str] | None = None,
    source_partitions: list[str] | None = None,
    source_table: str | None = None,
) -> WriteResult:
    """Write ``df`` into catalog table ``target`` (``db.table``); see the module table.

    ``source_partitions`` names the columns ``df``'s table is partitioned by
    (or ``source_table`` names that table, looked up only when the target is
    partitioned), so a partitioned target fed by a source partitioned the
    same way is written without re-clustering.
    """
    check_options(mode, detect_schema)
    spark = df.sparkSession
    if source_partitions is None and source_table is not None:

        def source_partitions() -> list[str]:
            return partition_columns(spark, source_table)

    if not table_exists(spark, target):
        if not detect_schema:
            raise TargetMissing(f"target table {target} does not exist and detect_schema is false")
        return WriteResult(target, mode, "created", _create(df, target, partition_by, source_partitions))

    info = table_info(spark, target)
    if info["type"] == "VIEW":
        raise CopyError(f"target {target} is a view")

    if mode == "truncate":
        parts = info["partition_by"]
        if detect_schema:
            parts = kept_partitions(parts, df.columns) if partition_by is None else partition_by
        else:
            df = conform_frame(df, spark.table(quote(target)).schema)
        folder = fresh_folder(info["location"], target)
        rows = write_files(df, folder, parts, source_partitions)
        replace_contents(spark, target, folder, df.schema, parts)
        return WriteResult(target, mode, "replaced", rows)

    conformed = conform_frame(df, spark.table(quote(target)).schema)
    refuse_stream_target(spark, target, info["location"])
    if _needs_clustering(info["partition_by"], source_partitions):
        conformed = cluster_for_partitions(conformed, info["partition_by"])
    return WriteResult(target, mode, "appended", _insert(conformed, target))
