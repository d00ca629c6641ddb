"""Batch jobs over a folder of tables, one function per report.

Each job takes a ``SparkSession`` and the folder holding the tables as
``<name>.parquet`` (the copy lists, the copy log, the catalog snapshot and
the known locations), and returns a DataFrame; nothing is collected. Run
them from a scheduler, or write their output where a dashboard reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossload.operators import fidelity
from crossload.plans import catalog as cat
from crossload.plans import copylist as plan
from crossload.plans import origins, partitions
from crossload.reports import capacity
from crossload.reports import copylog as log
from crossload.sources.tables import read_table_file


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table_file(spark, tables_dir, name)


# Copy lists: options, expansion, checks and plans.


def resolve_copy_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each copy entry's effective options: entry, else run, else built-in default."""
    return plan.resolve_copy_options(_t(spark, tables_dir, "copy_entries"), _t(spark, tables_dir, "copy_defaults"))


def expand_dataset_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry as table copies; dataset entries become one copy per table."""
    return plan.expand_dataset_copies(
        _t(spark, tables_dir, "copy_entries"), _t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "catalog_tables")
    )


def validate_copy_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reason each copy-list entry must be rejected, checked against the catalog."""
    return plan.validate_copy_list(
        _t(spark, tables_dir, "copy_entries"),
        _t(spark, tables_dir, "copy_defaults"),
        _t(spark, tables_dir, "datasets"),
        _t(spark, tables_dir, "catalog_tables"),
        _t(spark, tables_dir, "location_roots"),
    )


def plan_target_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and target dataset: use it, create it in a location, or stop."""
    return plan.plan_target_datasets(
        _t(spark, tables_dir, "copy_entries"),
        _t(spark, tables_dir, "copy_defaults"),
        _t(spark, tables_dir, "datasets"),
        _t(spark, tables_dir, "location_roots"),
    )


def plan_target_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table copy: create, replace or append to the target, or stop."""
    return plan.plan_target_tables(
        _t(spark, tables_dir, "copy_entries"),
        _t(spark, tables_dir, "copy_defaults"),
        _t(spark, tables_dir, "datasets"),
        _t(spark, tables_dir, "catalog_tables"),
    )


def dataset_copy_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset entry: what happens to each table of source and target."""
    return plan.dataset_copy_diff(
        _t(spark, tables_dir, "copy_entries"),
        _t(spark, tables_dir, "copy_defaults"),
        _t(spark, tables_dir, "datasets"),
        _t(spark, tables_dir, "catalog_tables"),
    )


def schedule_copy_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waves of each run's table copies, so copies touching one table keep list order."""
    return plan.schedule_copy_waves(
        _t(spark, tables_dir, "copy_entries"), _t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "catalog_tables")
    )


def check_schema_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source fields a kept target schema cannot take by name without loss."""
    return cat.check_schema_compatibility(
        _t(spark, tables_dir, "copy_entries"),
        _t(spark, tables_dir, "copy_defaults"),
        _t(spark, tables_dir, "datasets"),
        _t(spark, tables_dir, "catalog_tables"),
    )


def copy_volume_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies, rows and bytes all submitted copies would move per location pair."""
    return cat.copy_volume_by_route(
        _t(spark, tables_dir, "copy_entries"),
        _t(spark, tables_dir, "copy_defaults"),
        _t(spark, tables_dir, "datasets"),
        _t(spark, tables_dir, "catalog_tables"),
    )


def incremental_copy_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per truncate copy between partitioned tables: partitions to copy, to drop and to keep."""
    return partitions.incremental_copy_plan(
        _t(spark, tables_dir, "copy_entries"),
        _t(spark, tables_dir, "copy_defaults"),
        _t(spark, tables_dir, "datasets"),
        _t(spark, tables_dir, "catalog_tables"),
        _t(spark, tables_dir, "table_partitions"),
    )


def trace_data_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations that each table's data has come from through finished copies."""
    return origins.trace_data_origins(
        _t(spark, tables_dir, "copy_entries"),
        _t(spark, tables_dir, "copy_events"),
        _t(spark, tables_dir, "datasets"),
        _t(spark, tables_dir, "catalog_tables"),
    )


# Catalog and locations.


def resolve_dataset_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dataset's normalised location, whether it is known and its storage root."""
    return cat.resolve_dataset_locations(_t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "location_roots"))


def location_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets, tables, views, rows and bytes per location."""
    return cat.location_inventory(
        _t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "catalog_tables"), _t(spark, tables_dir, "location_roots")
    )


def case_collision_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects of one dataset whose names clash once letter case is ignored."""
    return cat.case_collision_tables(_t(spark, tables_dir, "catalog_tables"))


def detect_source_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every catalog object at any depth, with its Spark type."""
    return cat.detect_source_schema(_t(spark, tables_dir, "catalog_tables"))


# The copy log.


def copy_deadline_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late runs and copies by route and hour of submission."""
    return capacity.copy_deadline_misses(
        _t(spark, tables_dir, "copy_entries"),
        _t(spark, tables_dir, "copy_defaults"),
        _t(spark, tables_dir, "copy_events"),
        _t(spark, tables_dir, "datasets"),
    )


def peak_worker_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most workers that copies may occupy at one moment, per zone and day."""
    return capacity.peak_worker_demand(
        _t(spark, tables_dir, "copy_entries"), _t(spark, tables_dir, "copy_defaults"), _t(spark, tables_dir, "copy_events")
    )


def copy_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every copy entry from the copy log."""
    return log.copy_run_status(_t(spark, tables_dir, "copy_events"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: entries by state, rows written and the last event time."""
    return log.run_summary(
        _t(spark, tables_dir, "copy_defaults"), _t(spark, tables_dir, "copy_entries"), _t(spark, tables_dir, "copy_events")
    )


def copy_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 copy durations per month."""
    return log.copy_duration_percentiles(_t(spark, tables_dir, "copy_events"))


def slowest_copies_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty slowest finished copy attempts."""
    return log.slowest_copies_top_k(_t(spark, tables_dir, "copy_events"), 20)


def stale_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copied tables whose source changed after their last successful copy."""
    return log.stale_targets(_t(spark, tables_dir, "copy_events"), _t(spark, tables_dir, "catalog_tables"))


def failed_copy_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts grouped by kind of error."""
    return log.failed_copy_errors(_t(spark, tables_dir, "copy_events"))


def reconcile_rows_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each finished copy reported against the catalog row count of its source."""
    return log.reconcile_rows_written(_t(spark, tables_dir, "copy_events"), _t(spark, tables_dir, "catalog_tables"))


# Table contents: fingerprints, repeats and profiles.

CHECKED_TABLES = (
    "location_roots",
    "datasets",
    "catalog_tables",
    "copy_defaults",
    "copy_entries",
    "copy_events",
    "series_definitions",
    "indicator_values",
)


def table_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and order-insensitive content fingerprint of each table."""
    return fidelity.union_reports(
        [fidelity.table_fingerprint(_t(spark, tables_dir, n), n) for n in CHECKED_TABLES]
    )


def count_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of each table."""
    return fidelity.union_reports(
        [fidelity.count_duplicate_rows(_t(spark, tables_dir, n), n) for n in CHECKED_TABLES]
    )


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact NULL counts and approximate distinct counts per column of indicator_values."""
    return fidelity.approx_column_profile(_t(spark, tables_dir, "indicator_values"))


def copy_retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: entries done at the first try, after a retry, or still failing."""
    return log.copy_retry_outcomes(_t(spark, tables_dir, "copy_events"))


def copy_log_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: copy events, late arrivals and the longest arrival delay."""
    return log.copy_log_lateness(_t(spark, tables_dir, "copy_events"))


JOBS = (
    "resolve_copy_options",
    "expand_dataset_copies",
    "validate_copy_list",
    "plan_target_datasets",
    "plan_target_tables",
    "dataset_copy_diff",
    "schedule_copy_waves",
    "check_schema_compatibility",
    "copy_volume_by_route",
    "resolve_dataset_locations",
    "location_inventory",
    "case_collision_tables",
    "detect_source_schema",
    "copy_run_status",
    "run_summary",
    "copy_duration_percentiles",
    "slowest_copies_top_k",
    "stale_targets",
    "failed_copy_errors",
    "reconcile_rows_written",
    "copy_retry_outcomes",
    "copy_log_lateness",
    "table_fingerprint",
    "count_duplicate_rows",
    "approx_column_profile",
)


def main(argv: list[str] | None = None) -> None:
    """``spark-submit crossload/jobs.py JOB TABLES_DIR OUTPUT``: run one job, write Parquet."""
    import argparse

    parser = argparse.ArgumentParser(prog="crossload.jobs", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="new folder for the job's result (must not exist)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"crossload-{args.job}").getOrCreate()
    globals()[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
