"""Writes several tables so that afterwards either all of them show their new rows or none does.

All rows are first written to pending tables beside their targets, which no reader knows. One
change of the run's record, a small catalog table, then decides that the run has succeeded, and
the targets take over the pending files one after another without rewriting them. A run stopped
before the decision is undone when it is started again; one stopped later is finished. So
each append arrives exactly once. Readers may meet some targets before others while they change
over, which takes catalog changes and, for appends, one rename a file.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crossload.operators.copy import copy_checked, staging_needed
from crossload.operators.publish import CatalogEntry, partition_folders, sql_text
from crossload.operators.runner import Copy, check_copies, expand, resolve
from crossload.operators.write import (
    CopyError,
    TargetMissing,
    WriteResult,
    check_options,
    kept_partitions,
    quote,
    refuse_stream_target,
    table_exists,
    table_info,
    write_table,
)
from crossload.sources import files
from crossload.warehouse import Locations, create_dataset

STATE, RUN, TARGET, DATASET = "run.state", "run.id", "run.target.", "run.dataset."


@dataclass(frozen=True)
class TableWrite:
    """Rows for one target: ``fill`` appends them to the table it is given and returns their number."""

    target: str
    schema: StructType
    fill: Callable[[str], int]
    mode: str = "truncate"
    detect_schema: bool = True
    partition_by: list[str] | None = None


def frame_write(df: DataFrame, target: str, **options) -> TableWrite:
    """A write of the rows of ``df``."""
    return TableWrite(
        target, df.schema, lambda pending: write_table(df, pending, mode="append", detect_schema=False).rows_written, **options
    )


def _pending(target: str, run: str) -> str:
    return f"{target}__pending_{run}"


def _replaced(target: str, run: str) -> str:
    return f"{target}__replaced_{run}"


def _read_record(spark: SparkSession, record: str) -> dict[str, str]:
    notes = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quote(record)}").collect()}
    if STATE not in notes:
        raise CopyError(f"{record} is a table, but not the record of a run")
    return notes


def _note(spark: SparkSession, record: str, notes: dict[str, str]) -> None:
    """Changes the record in one step."""
    pairs = ", ".join(f"{sql_text(k)} = {sql_text(v)}" for k, v in notes.items())
    spark.sql(f"ALTER TABLE {quote(record)} SET TBLPROPERTIES ({pairs})")


def _values(notes: dict[str, str], prefix: str) -> list[str]:
    found = {int(k.removeprefix(prefix)): v for k, v in notes.items() if k.startswith(prefix)}
    return [found[i] for i in sorted(found)]


def _results(notes: dict[str, str]) -> list[WriteResult]:
    return [WriteResult(**json.loads(v)) for v in _values(notes, TARGET)]


def _create_pending(spark: SparkSession, write: TableWrite, action: str, pending: str) -> None:
    # Empty at first, so that the catalog owns the files of a write that never finishes.
    if action == "appended":
        spark.sql(f"CREATE TABLE {quote(pending)} LIKE {quote(write.target)}")
        return
    schema, parts = write.schema, write.partition_by or []
    if action == "replaced":
        own = table_info(spark, write.target)["partition_by"]
        if not write.detect_schema:
            schema, parts = spark.table(quote(write.target)).schema, own
        elif write.partition_by is None:
            parts = kept_partitions(own, schema.names)
    columns = spark._jvm.org.apache.spark.sql.types.DataType.fromJson(schema.json()).asNullable().toDDL()
    by = f"PARTITIONED BY ({', '.join(quote(c) for c in parts)})" if parts else ""
    spark.sql(f"CREATE TABLE {quote(pending)} ({columns}) USING parquet {by}")


def _action(spark: SparkSession, write: TableWrite) -> str:
    check_options(write.mode, write.detect_schema)
    if not table_exists(spark, write.target):
        if not write.detect_schema:
            raise TargetMissing(f"target table {write.target} does not exist and detect_schema is false")
        return "created"
    info = table_info(spark, write.target)
    if info["type"] == "VIEW":
        raise CopyError(f"target {write.target} is a view")
    if write.mode == "append":
        refuse_stream_target(spark, write.target, info["location"])
        return "appended"
    return "replaced"


def _write_pending(spark: SparkSession, jobs: list[tuple[TableWrite, str]], max_parallel: int) -> list[int]:
    """Fills the pending tables side by side; the first failure cancels the others."""
    group, sc = f"write-together-{uuid.uuid4().hex}", spark.sparkContext
    failures: list[Exception] = []

    def fill(job: tuple[TableWrite, str]) -> int:
        try:
            sc.setJobGroup(group, f"write {job[0].target}", interruptOnCancel=True)
            return job[0].fill(job[1])
        except Exception as error:
            failures.append(error)
            sc.cancelJobGroup(group)
            raise

    with ThreadPoolExecutor(max(1, max_parallel)) as pool:
        waiting = [pool.submit(fill, job) for job in jobs]
        try:
            return [w.result() for w in waiting]
        except Exception:
            pool.shutdown(cancel_futures=True)
            # Writes listed earlier may have failed later, by being cancelled.
            raise failures[0] from None


def _append_files(spark: SparkSession, pending: str, target: str, run: str) -> None:
    """Moves the pending files into the target's folders; those moved before a stop are there already."""
    folder, info = table_info(spark, pending)["location"], table_info(spark, target)
    folder_name, moves = f"{folder.rstrip('/').rpartition('/')[2]}/", []
    if info["partition_by"]:
        entry = CatalogEntry(spark, target)
        if not entry.records_partitions():
            entry.record_partitions()
        places = entry.partition_places(info["partition_by"])
        for spec, own in partition_folders(spark, folder).items():
            if spec not in places:
                # Not the partition's usual folder, where files of a dropped one may still lie.
                places[spec] = f"{info['location'].rstrip('/')}/_added_{run}/{own.partition(folder_name)[2]}"
                spark.sql(f"ALTER TABLE {quote(target)} ADD PARTITION ({spec}) LOCATION '{places[spec]}'")
            moves += [(f, places[spec]) for f in files.list_data_files(spark, own)]
    else:
        moves = [(f, info["location"]) for f in files.list_data_files(spark, folder)]
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda move: files.move_file(spark, *move), moves))
    spark.catalog.refreshTable(quote(target))


def _show(spark: SparkSession, target: str, action: str, run: str) -> None:
    """Gives the pending rows to their target. After a stop at any step, calling it again goes on from there."""
    pending, replaced = _pending(target, run), _replaced(target, run)
    if table_exists(spark, pending):
        if action == "appended":
            _append_files(spark, pending, target, run)
            spark.sql(f"DROP TABLE {quote(pending)}")
        else:
            new, info = CatalogEntry(spark, pending), table_info(spark, pending)
            if not table_exists(spark, target):
                new.copy_to(target, tracksPartitionsInCatalog=False)
            elif table_info(spark, target)["location"] != info["location"]:
                old = CatalogEntry(spark, target)
                if old.owns_files() and not table_exists(spark, replaced):
                    old.copy_to(replaced)
                old.point_to(info["location"], spark.table(quote(pending)).schema, info["partition_by"])
            if info["partition_by"]:
                CatalogEntry(spark, target).record_partitions()
            new.forget()
    spark.sql(f"DROP TABLE IF EXISTS {quote(replaced)}")


def _undo(spark: SparkSession, record: str) -> None:
    """Removes everything that an undecided run has made, its record last."""
    notes = _read_record(spark, record)
    for result in _results(notes):
        if spark.catalog.databaseExists(result.target.rpartition(".")[0]):
            spark.sql(f"DROP TABLE IF EXISTS {quote(_pending(result.target, notes[RUN]))}")
    for dataset in _values(notes, DATASET):
        if not spark.catalog.databaseExists(dataset):
            continue
        # The session's temporary views are listed with every dataset, but belong to none.
        if spark.sql(f"SHOW TABLES IN {quote(dataset)}").filter("NOT isTemporary").isEmpty():
            spark.sql(f"DROP DATABASE {quote(dataset)}")
    spark.sql(f"DROP TABLE {quote(record)}")


def recover(spark: SparkSession, record: str) -> list[WriteResult] | None:
    """Finish or undo the stopped run that ``record`` describes, while it is not running elsewhere.

    Returns the results of a run whose targets now all show their new rows, and None if there is
    no such run or all targets are as they were before it.
    """
    if not table_exists(spark, record):
        return None
    notes = _read_record(spark, record)
    if notes[STATE] == "writing":
        _undo(spark, record)
        return None
    results = _results(notes)
    if notes[STATE] == "decided":
        for result in results:
            _show(spark, result.target, result.action, notes[RUN])
        _note(spark, record, {STATE: "done"})
    return results


def write_together(
    spark: SparkSession,
    writes: list[TableWrite],
    record: str,
    *,
    new_datasets: dict[str, str] | None = None,
    locations: Locations | None = None,
    max_parallel: int = 4,
) -> list[WriteResult]:
    """Write all of ``writes`` or none; see the module's description.

    ``record`` names the catalog table that stands for this run. It must not exist, except when the
    same run is started again: then the stopped run is finished or redone, and one that had
    finished is not repeated. It holds no rows and may be dropped when the run won't be started
    again. ``new_datasets`` are created first, each in its location, and dropped if the run fails.
    Each target may be written once. Sources are read as they were before the run.
    """
    done = recover(spark, record)
    if done is not None:
        return done
    targets = [w.target.lower() for w in writes]
    if twice := sorted({t for t in targets if targets.count(t) > 1}):
        raise CopyError(f"written more than once: {', '.join(twice)}")
    results = [WriteResult(w.target, w.mode, _action(spark, w), 0) for w in writes]
    run = uuid.uuid4().hex[:10]

    def told(results: list[WriteResult]) -> dict[str, str]:
        return {f"{TARGET}{i}": json.dumps(asdict(r)) for i, r in enumerate(results)}

    made = {f"{DATASET}{i}": d for i, d in enumerate(new_datasets or {})}
    notes = {STATE: "writing", RUN: run, **made, **told(results)}
    pairs = ", ".join(f"{sql_text(k)} = {sql_text(v)}" for k, v in notes.items())
    spark.sql(f"CREATE TABLE {quote(record)} (note string) USING parquet TBLPROPERTIES ({pairs})")
    try:
        for dataset, location in (new_datasets or {}).items():
            create_dataset(spark, locations, dataset, location)
        for write, result in zip(writes, results, strict=True):
            _create_pending(spark, write, result.action, _pending(write.target, run))
        rows = _write_pending(spark, [(w, _pending(w.target, run)) for w in writes], max_parallel)
    except Exception:
        _undo(spark, record)
        raise
    results = [WriteResult(r.target, r.mode, r.action, n) for r, n in zip(results, rows, strict=True)]
    _note(spark, record, {STATE: "decided", **told(results)})
    return recover(spark, record)


def publish_copies(
    spark: SparkSession,
    copies: list[Copy],
    record: str,
    *,
    defaults: dict | None = None,
    locations: Locations | None = None,
    max_parallel: int = 4,
) -> list[WriteResult]:
    """Run a copy list whose targets belong together: all of them show the new data, or none does.

    Takes the same lists as ``run_copies``, and a ``record`` as ``write_together`` does. An invalid
    list is refused with every reason. Returns the rows written to each table.
    """
    done = recover(spark, record)
    if done is not None:
        return done
    copies = [resolve(c, defaults) for c in copies]
    reasons = check_copies(spark, copies, locations)
    if any(reasons):
        refused = [f"{c.source} -> {c.target}: {', '.join(r)}" for c, r in zip(copies, reasons, strict=True) if r]
        raise CopyError(f"copy list refused: {'; '.join(refused)}")

    def write(copy: Copy, source: str, target: str) -> TableWrite:
        def fill(pending: str) -> int:
            staged = staging_needed(spark, locations, source, target) if copy.staged is None else copy.staged
            done = copy_checked(spark, source, pending, mode="append", detect_schema=False, locations=locations, staged=staged)
            return done.rows_written

        return TableWrite(target, spark.table(quote(source)).schema, fill, copy.mode, copy.detect_schema)

    writes = [write(*planned) for planned in expand(spark, copies)]
    new = {c.target.split(".")[0].lower(): c.target_location for c in copies if c.target_location is not None}
    return write_together(spark, writes, record, new_datasets=new, locations=locations, max_parallel=max_parallel)
