"""Appends a source whose schema has grown, adding its new fields to the target."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crossload.operators.publish import CatalogEntry
from crossload.operators.schema import common_type, field_paths
from crossload.operators.write import TargetMissing, partition_columns, quote, table_exists, write_table


@dataclass(frozen=True)
class GrowthResult:
    target: str
    fields_added: list[str]
    rows_written: int


def append_growing(df: DataFrame, target: str) -> GrowthResult:
    """Append ``df`` to ``target``, whose schema first grows to hold the rows of both.

    Fields match by name at every depth, ignoring case. Those new to the target follow its own, and
    a field of two types takes the wider one; types without a lossless common type are refused
    before anything changes. Only the catalog entry changes for the old rows, no file is rewritten:
    they read NULL in new fields. If the append fails, the target gets its old schema back.
    """
    spark = df.sparkSession
    if not table_exists(spark, target):
        raise TargetMissing(f"target table {target} does not exist")
    old = spark.table(quote(target)).schema
    grown = common_type(old, df.schema)
    entry = CatalogEntry(spark, target)
    if grown != old:
        entry.change_schema(grown, partition_columns(spark, target))
    try:
        written = write_table(df, target, mode="append")
    except Exception:
        entry.restore()
        raise
    known = set(field_paths(old))
    return GrowthResult(target, [p for p in field_paths(grown) if p not in known], written.rows_written)
