"""Copies a dataset as it stood at one moment, while loads go on adding rows to it.

Table files never change once written, so the names of all files at one moment stand for all rows at
that moment. They are noted for every table before the first copy, and only they are read.
"""

from __future__ import annotations

import re
import time
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crossload.operators.copy import copyable_tables
from crossload.operators.together import TableWrite, write_together
from crossload.operators.write import CopyError, WriteResult, quote, table_info, write_table
from crossload.sources import files
from crossload.sources.staging import stage_rows, transfer_files
from crossload.warehouse import Locations, database_location

FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class PinnedTable:
    """A table's files, schema and layout at one moment."""

    name: str
    format: str
    schema: StructType
    partition_by: list[str]
    files: frozenset[str]

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows as of that moment. Fails if a file has gone since."""
        # Partitions may lie in several folders; each tells its values below that folder.
        folders, tail = defaultdict(list), re.compile(r"(/[^/=]+=[^/]*){%d}/[^/]+$" % len(self.partition_by))
        for path in sorted(self.files):
            folders[tail.sub("", path) if self.partition_by else ""].append(path)
        reader = spark.read.format(self.format).schema(self.schema).option("ignoreMissingFiles", "false")
        parts = [(reader.option("basePath", base) if base else reader).load(paths) for base, paths in folders.items()]
        names = [quote(c) for c in self.schema.names]
        if not parts:
            return spark.createDataFrame([], self.schema)
        return reduce(DataFrame.unionAll, [p.select(*names) for p in parts])


@dataclass(frozen=True)
class PinnedDataset:
    """All tables of a dataset at ``moment`` (UTC)."""

    name: str
    moment: datetime
    tables: list[PinnedTable]


def _pin_tables(spark: SparkSession, dataset: str) -> list[PinnedTable]:
    tables = []
    for table in copyable_tables(spark, dataset):
        name = f"{dataset}.{table}"
        info = table_info(spark, name)
        kind = (info["provider"] or "").lower()
        if kind not in FORMATS:
            raise CopyError(f"{name} is stored as {kind}; only files of {' and '.join(FORMATS)} can be noted")
        spark.catalog.refreshTable(quote(name))
        rows = spark.table(quote(name))
        tables.append(PinnedTable(name, kind, rows.schema, info["partition_by"], frozenset(map(unquote, rows.inputFiles()))))
    return tables


def pin_dataset(spark: SparkSession, dataset: str, *, most_tries: int = 20, pause: float = 1.0) -> PinnedDataset:
    """Note the files of all tables at one moment, which loads need not wait for.

    The tables are listed one after another, and again until two lists in a row are equal. Between
    those two nothing had changed, so every table was as listed at that one moment. If loads finish
    more often than the tables can be listed twice, this fails after ``most_tries``.
    """
    before = _pin_tables(spark, dataset)
    for _ in range(most_tries):
        moment = datetime.now(timezone.utc)
        now = _pin_tables(spark, dataset)
        if now == before:
            return PinnedDataset(dataset, moment, now)
        before = now
        time.sleep(pause)
    raise CopyError(f"dataset {dataset} changed during each of {most_tries} attempts to list it")


def copy_pinned(
    spark: SparkSession, pinned: PinnedDataset, target: str, location: str, locations: Locations, record: str
) -> list[WriteResult]:
    """Copy a dataset as it was pinned to the new dataset ``target`` in ``location``.

    The tables appear when all are written. If one fails, say because a source table was replaced and
    its old files are gone, the new dataset goes too. ``record`` names a catalog table outside the
    new dataset, as ``write_together`` takes it. Returns the rows written to each table.
    """
    old_place, new_place = database_location(spark, locations, pinned.name), locations.normalise(location)

    def write(table: PinnedTable) -> TableWrite:
        def fill(pending: str) -> int:
            rows, staged = table.read(spark), []
            if old_place != new_place:
                staged.append(stage_rows(rows, locations.staging_uri(old_place, "export"), None))
                staged.append(transfer_files(spark, staged[0].path, locations.staging_uri(new_place, "import")))
                rows = spark.read.schema(table.schema).parquet(staged[1].path)
            written = write_table(rows, pending, mode="append", detect_schema=False).rows_written
            if any(s.rows != written for s in staged):
                raise CopyError(f"{written} rows of {table.name} arrived, not {staged[0].rows}")
            for s in staged:
                files.remove_path(spark, s.path)
            return written

        return TableWrite(f"{target}.{table.name.partition('.')[2]}", table.schema, fill, partition_by=table.partition_by)

    writes = [write(table) for table in pinned.tables]
    return write_together(spark, writes, record, new_datasets={target: location}, locations=locations)
