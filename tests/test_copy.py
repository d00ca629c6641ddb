"""Copy jobs: one table, across locations, into a new dataset, whole datasets."""

import pytest

from crossload.operators.copy import copy_dataset, copy_table
from crossload.operators.write import CopyError, write_table
from crossload.sources import files
from crossload.sources.staging import export_table, load_table
from crossload.warehouse import database_location, table_location


def same_multiset(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def source(spark, wh, sf):
    db = wh.db("src", "eu")
    spark.catalog.createTable(f"{db}.indicator_values", path=f"{sf}/indicator_values.parquet", source="parquet")
    spark.catalog.createTable(f"{db}.series_definitions", path=f"{sf}/series_definitions.parquet", source="parquet")
    return db


def test_direct_copy_is_exact_and_source_unchanged(spark, wh, source):
    src = f"{source}.indicator_values"
    before = spark.table(src).count()
    r = copy_table(spark, src, f"{wh.db('dst', 'eu')}.copy", locations=wh.locations)
    assert r.rows_written == before
    assert spark.table(f"{wh.db('dst', 'eu')}.copy").schema == spark.table(src).schema
    assert same_multiset(spark.table(f"{wh.db('dst', 'eu')}.copy"), spark.table(src))
    # copying the copy again gives the same rows
    copy_table(spark, f"{wh.db('dst', 'eu')}.copy", f"{wh.db('dst', 'eu')}.copy2")
    assert same_multiset(spark.table(f"{wh.db('dst', 'eu')}.copy2"), spark.table(src))
    assert spark.table(src).count() == before


def test_staged_and_direct_copies_agree_and_staging_is_removed(spark, wh, source):
    src = f"{source}.series_definitions"
    staged = f"{wh.db('dst_us', 'us')}.defs"
    direct = f"{wh.db('dst_eu', 'eu')}.defs"
    copy_table(spark, src, staged, locations=wh.locations)  # different locations: staged
    copy_table(spark, src, direct, locations=wh.locations, staged=False)
    assert same_multiset(spark.table(staged), spark.table(direct))
    assert table_location(spark, wh.locations, staged) == "us"
    for loc in ("us", "eu"):
        assert files.list_data_files(spark, wh.locations.staging_uri(loc)) == []


def test_export_is_self_describing_and_each_run_has_its_own_folder(spark, wh, source):
    src = f"{source}.indicator_values"
    folder = wh.locations.staging_uri("eu", "export", "t1")
    first = export_table(spark, src, folder)
    again = export_table(spark, src, folder)
    assert first.path != again.path and first.path.startswith(folder)
    back = spark.read.parquet(again.path)
    assert first.rows == again.rows == back.count()
    assert back.schema == spark.table(src).schema
    assert same_multiset(back, spark.table(src))
    assert files.path_exists(spark, first.path)  # an earlier export is never deleted


def test_load_appends_and_leaves_files(spark, wh, source):
    src = f"{source}.series_definitions"
    path = export_table(spark, src, wh.locations.staging_uri("us", "import", "t2")).path
    before = files.list_data_files(spark, path)
    target = f"{wh.db('us_ds', 'us')}.defs"
    load_table(spark, path, target)
    load_table(spark, path, target, mode="append")
    assert spark.table(target).count() == 2 * spark.table(src).count()
    assert files.list_data_files(spark, path) == before


def test_empty_staged_folder_loads_zero_rows(spark, wh):
    path = wh.locations.staging_uri("us", "import", "empty")
    spark.createDataFrame([], "a bigint, b string").write.parquet(path)
    target = f"{wh.db('us_ds', 'us')}.empty"
    assert load_table(spark, path, target).rows_written == 0
    assert spark.table(target).columns == ["a", "b"]


def test_new_dataset_matrix(spark, wh, source):
    src = f"{source}.series_definitions"
    new = wh.name("new_ds")
    copy_table(spark, src, f"{new}.defs", target_location=" EU ", locations=wh.locations)
    assert database_location(spark, wh.locations, new) == "eu"
    assert same_multiset(spark.table(f"{new}.defs"), spark.table(src))
    with pytest.raises(CopyError):  # exists, even in the same location
        copy_table(spark, src, f"{new}.defs2", target_location="eu", locations=wh.locations)
    with pytest.raises(CopyError):  # missing, no location given
        copy_table(spark, src, f"{wh.name('nowhere')}.defs", locations=wh.locations)
    with pytest.raises(CopyError):  # unknown location
        copy_table(spark, src, f"{wh.name('mars')}.defs", target_location="mars-1", locations=wh.locations)
    with pytest.raises(CopyError):  # detect_schema false cannot hold in a new dataset
        copy_table(spark, src, f"{wh.name('nd')}.defs", target_location="eu", detect_schema=False, locations=wh.locations)
    assert not spark.catalog.databaseExists(wh.name("mars")) and not spark.catalog.databaseExists(wh.name("nd"))


def test_same_source_and_target_refused(spark, wh, source):
    with pytest.raises(CopyError):
        copy_table(spark, f"{source}.series_definitions", f"{source}.SERIES_DEFINITIONS")


def test_copy_dataset_skips_views_and_keeps_target_only_tables(spark, wh, source):
    spark.sql(f"CREATE VIEW {source}.v AS SELECT * FROM {source}.series_definitions")
    spark.range(3).createOrReplaceTempView(f"tmp_{wh.tag}")
    dst = wh.db("dst", "eu")
    write_table(spark.range(3), f"{dst}.keep_me")
    write_table(spark.range(9).withColumnRenamed("id", "x"), f"{dst}.series_definitions")
    results = copy_dataset(spark, source, dst, locations=wh.locations)
    assert sorted(r.target for r in results) == [f"{dst}.indicator_values", f"{dst}.series_definitions"]
    assert all(r.status == "copied" for r in results)
    names = {t.name: t.tableType for t in spark.catalog.listTables(dst) if not t.isTemporary}
    assert names == {"indicator_values": "MANAGED", "series_definitions": "MANAGED", "keep_me": "MANAGED"}
    assert spark.table(f"{dst}.keep_me").count() == 3
    assert same_multiset(spark.table(f"{dst}.series_definitions"), spark.table(f"{source}.series_definitions"))
    spark.catalog.dropTempView(f"tmp_{wh.tag}")


def test_copy_dataset_into_new_dataset_creates_it_once(spark, wh, source):
    new = wh.name("fresh")
    results = copy_dataset(spark, source, new, target_location="us", locations=wh.locations)
    assert len(results) == 2 and all(r.status == "copied" for r in results)


def test_empty_dataset_copies_nothing(spark, wh):
    empty = wh.db("empty", "us")
    dst = wh.db("dst2", "us")
    assert copy_dataset(spark, empty, dst, locations=wh.locations) == []
