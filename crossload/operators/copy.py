"""Copy jobs: one table, one table across locations, a whole dataset.

Names are Spark's own: ``db`` for a dataset and ``db.table`` for a table.
A direct copy is one scan-and-write stage; a copy between two locations goes
through staged files at both ends (``sources.staging``). Checks that can fail
run before the first file is written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from crossload.operators.publish import REPLACED
from crossload.operators.write import CopyError, WriteResult, check_options, quote, write_table
from crossload.sources import files
from crossload.sources.staging import export_table, load_table, transfer_files
from crossload.warehouse import Locations, create_dataset, database_exists, database_location


@dataclass(frozen=True)
class CopyResult:
    source: str
    target: str
    mode: str
    status: str  # copied | failed | cancelled
    rows_written: int | None
    error: str | None = None


def split_name(name: str) -> tuple[str, str]:
    db, dot, table = name.partition(".")
    if not dot or not db or not table:
        raise CopyError(f"{name!r} is not a table name of the form db.table")
    return db, table


def copyable_tables(spark: SparkSession, database: str) -> list[str]:
    """Tables of a dataset that hold rows; views and temporary views are skipped.

    ``SHOW TABLES`` and ``SHOW VIEWS`` read names only, where
    ``catalog.listTables`` fetches every table's full metadata.
    """
    tables = {r.tableName for r in spark.sql(f"SHOW TABLES IN {quote(database)}").collect() if not r.isTemporary}
    views = {r.viewName for r in spark.sql(f"SHOW VIEWS IN {quote(database)}").collect() if not r.isTemporary}
    return sorted(t for t in tables - views if not REPLACED.search(t))


def _locations_differ(spark: SparkSession, locations: Locations | None, src_db: str, tgt_db: str) -> bool:
    """Whether two databases lie under different known locations (unknown: copy directly)."""
    if locations is None:
        return False
    a = locations.of_uri(spark.catalog.getDatabase(src_db).locationUri)
    b = locations.of_uri(spark.catalog.getDatabase(tgt_db).locationUri)
    return a is not None and b is not None and a != b


def copy_across_locations(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    locations: Locations,
    mode: str = "truncate",
    detect_schema: bool = True,
    target_location: str | None = None,
    staging_id: str | None = None,
    partition_by: list[str] | None = None,
) -> WriteResult:
    """Export in the source's location, move the files, load in the target's location.

    The staging folders are this copy's own (``<staging>/export/<id>`` and
    ``<staging>/import/<id>``) and are removed after a successful load; after
    a failure they are kept for inspection.
    """
    src_db, _ = split_name(source)
    tgt_db, _ = split_name(target)
    src_loc = database_location(spark, locations, src_db)
    tgt_loc = locations.normalise(target_location) if target_location else database_location(spark, locations, tgt_db)
    sid = staging_id or uuid.uuid4().hex
    exported = export_table(spark, source, locations.staging_uri(src_loc, "export"), sid)
    moved = transfer_files(spark, exported.path, locations.staging_uri(tgt_loc, "import"), sid)
    if moved.rows != exported.rows:
        raise CopyError(f"{moved.rows} of {exported.rows} rows of {source} arrived; {target} is as before")
    result = load_table(spark, moved.path, target, mode=mode, detect_schema=detect_schema, partition_by=partition_by)
    if result.rows_written != moved.rows:
        raise CopyError(f"{result.rows_written} of {moved.rows} rows were loaded into {target}; the staged files are kept")
    files.remove_path(spark, exported.path)
    files.remove_path(spark, moved.path)
    return result


def export_in_place(spark: SparkSession, source: str, locations: Locations, run_id: str | None = None):
    """Export ``source`` under the staging area of its own location; returns the staged folder."""
    loc = database_location(spark, locations, split_name(source)[0])
    return export_table(spark, source, locations.staging_uri(loc, "export"), run_id)


def copy_checked(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    mode: str,
    detect_schema: bool,
    locations: Locations | None,
    staged: bool,
    partition_by: list[str] | None = None,
) -> WriteResult:
    """Copy one table whose copy was already checked and whose staging is decided."""
    if staged:
        return copy_across_locations(
            spark, source, target, locations=locations, mode=mode, detect_schema=detect_schema, partition_by=partition_by
        )
    return write_table(
        spark.table(quote(source)),
        target,
        mode=mode,
        detect_schema=detect_schema,
        partition_by=partition_by,
        source_table=source,
    )


def staging_needed(spark: SparkSession, locations: Locations | None, source: str, target: str) -> bool:
    """Whether a copy between these two tables or datasets crosses locations."""
    return _locations_differ(spark, locations, source.split(".")[0], target.split(".")[0])


def copy_table(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    mode: str = "truncate",
    detect_schema: bool = True,
    target_location: str | None = None,
    locations: Locations | None = None,
    staged: bool | None = None,
    partition_by: list[str] | None = None,
) -> WriteResult:
    """Copy catalog table ``source`` to ``target``; the table name may differ.

    ``target_location`` creates the target dataset there first (refused if it
    exists). ``staged=None`` stages only when the two datasets lie in
    different locations; that needs ``locations``. ``partition_by`` lays
    out a target the copy creates (a direct copy keeps an existing target's
    layout).
    """
    check_options(mode, detect_schema)
    if source.strip().lower() == target.strip().lower():
        raise CopyError(f"source and target are the same table: {source}")
    tgt_db, _ = split_name(target)
    split_name(source)
    if not spark.catalog.tableExists(source):
        raise CopyError(f"source table {source} does not exist")
    if target_location is not None:
        if locations is None:
            raise CopyError("a target location needs the known locations")
        if not detect_schema:
            raise CopyError("detect_schema false needs an existing target table, which a new dataset cannot hold")
        locations.get(target_location)
        create_dataset(spark, locations, tgt_db, target_location)
    elif not database_exists(spark, tgt_db):
        raise CopyError(f"target dataset {tgt_db} does not exist and no location was given")
    if staged is None:
        staged = staging_needed(spark, locations, source, target)
    return copy_checked(
        spark,
        source,
        target,
        mode=mode,
        detect_schema=detect_schema,
        locations=locations,
        staged=staged,
        partition_by=partition_by,
    )


def copy_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    mode: str = "truncate",
    detect_schema: bool = True,
    target_location: str | None = None,
    locations: Locations | None = None,
    staged: bool | None = None,
    composite: bool = False,
    max_parallel: int = 4,
) -> list[CopyResult]:
    """Copy every table of dataset ``source`` to the same name in dataset ``target``.

    Views are skipped and tables found only in the target are left alone.
    The whole copy is checked first and refused with every reason; the
    target dataset is created at most once, before any table is copied.
    Tables copy concurrently; a failed table is reported and the others go
    on, unless ``composite``, where the first failure cancels the rest and
    raises ``CopyRunFailed``.
    """
    from crossload.operators.runner import Copy, run_copies

    copy = Copy(source, target, mode=mode, detect_schema=detect_schema, target_location=target_location, staged=staged)
    outcomes = run_copies(spark, [copy], locations=locations, composite=composite, max_parallel=max_parallel)
    rejected = [o for o in outcomes if o.status == "rejected"]
    if rejected:
        raise CopyError(f"dataset copy {source} -> {target} refused: {', '.join(rejected[0].reasons)}")
    return [CopyResult(o.source_table, o.target_table, mode, o.status, o.rows_written, o.error) for o in outcomes]
