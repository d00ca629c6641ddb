"""Copy lists stored as tables, run end to end against a small warehouse built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crossload.operators.copylists import LOG_SCHEMA, resume_copy_list, run_copy_list
from crossload.operators.runner import CopyRunFailed
from crossload.operators.write import write_table
from crossload.warehouse import spark_database, spark_name

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ENTRY = (
    "entry_id bigint, run_id bigint, seq_no int, source string, target string, write_disposition string, "
    "detect_schema string, target_dataset_location string, num_workers int, max_num_workers int, "
    "worker_machine_type string, zone string, given_keys array<string>"
)
DEFAULTS = (
    "run_id bigint, project string, runner string, write_disposition string, detect_schema string, "
    "target_dataset_location string, composite string, num_workers int, max_num_workers int, "
    "worker_machine_type string, zone string, given_keys array<string>, submitted_at timestamp"
)


def entry(eid, run, seq, src, tgt, mode=None, loc=None):
    keys = ["source", "target"] + (["writeDisposition"] if mode else []) + (["targetDatasetLocation"] if loc else [])
    return (eid, run, seq, src, tgt, mode, None, loc, None, None, None, None, keys)


@pytest.fixture
def world(spark, wh):
    prefix = f"w{wh.tag}_"
    def naming(spec):
        return spark_name(spec, prefix)

    roots = spark.createDataFrame(
        [("us", "MULTI_REGIONAL", f"{wh.base}/us/warehouse", f"{wh.base}/us/staging"),
         ("eu", "MULTI_REGIONAL", f"{wh.base}/eu/warehouse", f"{wh.base}/eu/staging")],
        "location string, storage_class string, root_uri string, staging_bucket string",
    )
    datasets = spark.createDataFrame(
        [(1, "p", "src", "US ", T0, None, []), (2, "p", "dst", "eu", T0, "", [])],
        "dataset_id bigint, project string, dataset string, location string, created_at timestamp, "
        "description string, labels array<struct<key:string,value:string>>",
    )
    catalog = spark.createDataFrame(
        [(1, 1, "p", "src", "a", "TABLE"), (2, 1, "p", "src", "v", "VIEW"), (3, 2, "p", "dst", "keep", "TABLE")],
        "table_uid bigint, dataset_id bigint, project string, dataset string, table_name string, table_type string",
    )
    # The live catalog mirrors the snapshot.
    for ds, loc in (("src", "us"), ("dst", "eu")):
        db = spark_database("p", ds, prefix)
        spark.sql(f"CREATE DATABASE {db} LOCATION '{wh.locations.database_uri(loc, db)}'")
    write_table(spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "id bigint, s string"), naming("p:src.a"))
    spark.sql(f"CREATE VIEW {naming('p:src.v')} AS SELECT * FROM {naming('p:src.a')}")
    write_table(spark.createDataFrame([(9,)], "k bigint"), naming("p:dst.keep"))
    entries = spark.createDataFrame(
        [
            entry(1, 1, 0, "p:src", "p:dst"),
            entry(2, 1, 1, "p:src.a", "p:newds.a", mode="append", loc="EU"),
            entry(3, 2, 0, "p:src.a", "p:dst.b"),
            entry(4, 2, 1, "p:src.a", "p:dst.c", mode="truncate"),
            entry(5, 3, 0, "p:src.a", "p:dst.d"),
            entry(6, 3, 1, "p:src.a", "p:dst.e"),
            entry(7, 4, 0, "p:src.a", "p:nowhere.a"),
            entry(8, 4, 1, "p:src.a", "p:dst.f", mode="Append"),
        ],
        ENTRY,
    )
    defaults = spark.createDataFrame(
        [(r, "p", "local", None, None, None, None, None, None, None, None, [], T0) for r in (1, 2, 3, 4)], DEFAULTS
    )
    args = dict(entries=entries, defaults=defaults, datasets=datasets, catalog=catalog, roots=roots,
                locations=wh.locations, naming=naming)
    return args, naming


def statuses(report):
    return [(r.entry_id, r.source_table, r.status, r.rows_written) for r in report.collect()]


def test_list_expands_datasets_and_creates_new_dataset(spark, world):
    args, naming = world
    rep = statuses(run_copy_list(spark, 1, **args))
    assert rep == [(1, "p:src.a", "copied", 3), (2, "p:src.a", "copied", 3)]
    assert spark.table(naming("p:dst.a")).count() == 3
    assert spark.table(naming("p:newds.a")).count() == 3
    assert spark.table(naming("p:dst.keep")).count() == 1  # target-only table untouched
    assert not spark.catalog.tableExists(naming("p:dst.v"))  # views are not copied


def test_truncate_only_list_twice_equals_once(spark, world):
    args, naming = world
    run_copy_list(spark, 2, **args)
    first = sorted(spark.table(naming("p:dst.b")).collect()) + sorted(spark.table(naming("p:dst.c")).collect())
    run_copy_list(spark, 2, **args)
    again = sorted(spark.table(naming("p:dst.b")).collect()) + sorted(spark.table(naming("p:dst.c")).collect())
    assert first == again and len(first) == 6


def test_invalid_entry_stops_the_whole_list(spark, world):
    args, naming = world
    rep = statuses(run_copy_list(spark, 4, **args))
    assert [s for _, _, s, _ in rep] == ["rejected", "rejected"]
    assert not spark.catalog.tableExists(naming("p:dst.f"))


def test_resume_skips_done_entries_and_logs_attempts(spark, world, wh):
    args, naming = world
    log_table = f"{wh.db('log')}.copy_events"
    done = [(100, 3, 5, 1, "p:src.a", "p:dst.d", "DONE", T0, T0, 3, None, None, "w")]
    write_table(spark.createDataFrame(done, LOG_SCHEMA), log_table)
    rep = statuses(resume_copy_list(spark, 3, log_table=log_table, **args))
    assert rep == [(5, "p:src.a", "skipped_done", None), (6, "p:src.a", "copied", 3)]
    assert not spark.catalog.tableExists(naming("p:dst.d"))
    log = spark.table(log_table).filter("entry_id = 6").orderBy("event_id").select("attempt", "state", "rows_written")
    assert [tuple(r) for r in log.collect()] == [(1, "SUBMITTED", None), (1, "DONE", 3)]
    again = statuses(resume_copy_list(spark, 3, log_table=log_table, **args))
    assert [s for _, _, s, _ in again] == ["skipped_done", "skipped_done"]
    assert spark.table(log_table).filter(F.col("event_id") > 100).count() == 2


def test_resume_appends_only_the_tables_that_are_missing(spark, world, wh):
    args, naming = world
    more = [(4, 1, "p", "src", "b", "TABLE"), (5, 1, "p", "src", "c", "TABLE")]
    args["catalog"] = args["catalog"].union(spark.createDataFrame(more, args["catalog"].schema))
    args["entries"] = spark.createDataFrame([entry(1, 1, 0, "p:src", "p:dst", mode="append")], ENTRY)
    for t in "bc":
        write_table(spark.range(4), naming(f"p:src.{t}"))
    write_table(spark.createDataFrame([("x",)], "other string"), naming("p:dst.b"))  # takes no ids
    log_table = f"{wh.db('log')}.copy_events"
    write_table(spark.createDataFrame([], LOG_SCHEMA), log_table)
    first = statuses(resume_copy_list(spark, 1, log_table=log_table, **args))
    assert [s for _, _, s, _ in first] == ["copied", "failed", "copied"]
    spark.sql(f"DROP TABLE {naming('p:dst.b')}")
    second = statuses(resume_copy_list(spark, 1, log_table=log_table, **args))
    assert [s for _, _, s, _ in second] == ["skipped_done", "copied", "skipped_done"]
    assert [spark.table(naming(f"p:dst.{t}")).count() for t in "abc"] == [3, 4, 4]
    last = spark.table(log_table).orderBy(F.desc("event_id")).first()
    assert (last.state, last.attempt, last.source, last.rows_written) == ("DONE", 2, "p:src", 11)
    assert [s for _, _, s, _ in statuses(resume_copy_list(spark, 1, log_table=log_table, **args))] == ["skipped_done"] * 3


def test_resume_accepts_the_dataset_that_its_run_made(spark, world, wh):
    args, naming = world
    args["entries"] = spark.createDataFrame([entry(1, 1, 0, "p:src.a", "p:made.a", mode="append", loc="EU")], ENTRY)
    db = naming("p:made.a").split(".")[0]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{wh.locations.database_uri('eu', db)}'")
    assert [s for _, _, s, _ in statuses(run_copy_list(spark, 1, **args))] == ["rejected"]
    log_table = f"{wh.db('log')}.copy_events"
    begun = [(1, 1, 1, 1, "p:src.a", "p:made.a", "SUBMITTED", T0, T0, None, None, None, "w")]
    write_table(spark.createDataFrame(begun, LOG_SCHEMA), log_table)
    assert statuses(resume_copy_list(spark, 1, log_table=log_table, **args)) == [(1, "p:src.a", "copied", 3)]


@pytest.mark.parametrize("setting, stops", [("TRUE", True), (None, True), ("false", False)])
def test_list_stops_at_a_failure_as_its_own_setting_says(spark, world, setting, stops):
    args, naming = world
    # The target has none of the source's columns, so the append fails once it runs; replacing it works.
    args["entries"] = spark.createDataFrame(
        [entry(1, 1, 0, "p:src.a", "p:dst.keep", mode="append"), entry(2, 1, 1, "p:src.a", "p:dst.keep")], ENTRY
    )
    args["defaults"] = args["defaults"].withColumn("composite", F.lit(setting).cast("string"))
    if stops:
        with pytest.raises(CopyRunFailed) as failed:
            run_copy_list(spark, 1, **args)
        report = failed.value.report
    else:
        report = run_copy_list(spark, 1, **args)
    assert [s for _, _, s, _ in statuses(report)] == ["failed", "cancelled" if stops else "copied"]
    assert spark.table(naming("p:dst.keep")).columns == (["k"] if stops else ["id", "s"])
