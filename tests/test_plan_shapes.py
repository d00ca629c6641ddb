"""The physical plans keep the shapes that make these jobs scale."""

import re


from crossload import jobs
from crossload.operators import fidelity
from crossload.operators.schema import conform_frame
from crossload.operators.write import cluster_for_partitions

PYTHON = r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count(pattern: str, text: str) -> int:
    return len(re.findall(pattern, text))


def test_by_name_projection_is_one_jvm_stage(spark, sf):
    df = spark.read.parquet(f"{sf}/series_definitions.parquet")
    target = "updated_at timestamp_ntz, source struct<url:string,revision:int,organization:string>, " \
             "notes array<struct<refs:array<string>,text:string,lang:string,seq:int>>, description string, " \
             "series_code string, country_code string, def_id bigint, extra string"
    p = plan(conform_frame(df, spark.createDataFrame([], target).schema))
    assert count("Exchange", p) == 0 and count(PYTHON, p) == 0


def test_fidelity_check_shuffles_once(spark, sf):
    df = spark.read.parquet(f"{sf}/indicator_values.parquet")
    p = plan(fidelity.verify_copy_fidelity(df, df))
    assert count(r"Exchange hashpartitioning", p) == 1 and count("Join", p) == 0


def test_fingerprint_and_profile_exchange_only_partial_results(spark, sf):
    df = spark.read.parquet(f"{sf}/indicator_values.parquet")
    for p in (plan(fidelity.table_fingerprint(df, "t")), plan(fidelity.approx_column_profile(df))):
        assert count(r"Exchange hashpartitioning", p) == 0
        assert count(r"Exchange SinglePartition", p) == 1


def test_partitioned_layout_is_dealt_by_measured_size(spark, sf):
    df = spark.read.parquet(f"{sf}/indicator_values.parquet").repartition(4)
    p = plan(cluster_for_partitions(df, ["country_code"]))
    assert count(r"hashpartitioning\(country_code.*REBALANCE", p) == 1


def test_reports_stay_in_the_jvm(spark, sf):
    for name in ("copy_run_status", "run_summary", "validate_copy_list", "expand_dataset_copies",
                 "detect_source_schema", "copy_volume_by_route", "failed_copy_errors", "location_inventory"):
        assert count(PYTHON, plan(getattr(jobs, name)(spark, sf))) == 0, name


def test_log_reports_do_not_deduplicate_with_a_shuffle(spark, sf):
    # Repeated events are absorbed by idempotent aggregates: one exchange per grouping level.
    p = plan(jobs.copy_run_status(spark, sf))
    assert count(r"Exchange hashpartitioning", p) == 2
    assert count(r"hashpartitioning\(event_id", p) == 0
