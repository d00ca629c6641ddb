"""Sources: catalog tables and folders of Parquet tables.

``scan_table`` reads every row and column of one table exactly as stored: no
filter, projection or change, repeated rows kept. Parallelism comes from the
table's file splits (``spark.sql.files.maxPartitionBytes``), so a scan of a
very large table fans out over the whole cluster with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossload.operators.write import quote


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of catalog table ``name`` (``db.table``)."""
    return spark.table(quote(name))


def read_table_file(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def register_external(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register Parquet files as an external catalog table (never a copy target)."""
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(quote(name))
