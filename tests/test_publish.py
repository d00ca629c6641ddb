"""Truncates into tables of every kind: what readers see at each step, and what stays on disk."""

import pytest

from crossload.operators import publish
from crossload.operators.copy import copyable_tables
from crossload.operators.write import write_table
from crossload.sources import files


class Stopped(Exception):
    """Stands for the end of the job's process."""


def rows(spark, n, *extra):
    return spark.range(n).selectExpr("id AS a", "concat('k', id % 3) AS k", *extra)


def folders(spark, db):
    uri = spark.catalog.getDatabase(db).locationUri
    base = uri.rstrip("/").rpartition("/")[2]
    return {p.partition(f"/{base}/")[2].split("/")[0] for p in files.list_data_files(spark, uri)}


@pytest.mark.parametrize("parts", [None, ["k"]])
def test_many_truncates_leave_one_folder(spark, wh, parts):
    db = wh.db("many")
    for n in range(1, 31):
        write_table(rows(spark, n), f"{db}.t", partition_by=parts)
    assert spark.table(f"{db}.t").count() == 30
    assert len(folders(spark, db)) == 1 and copyable_tables(spark, db) == ["t"]
    assert len(folders(spark, db).pop()) < 20
    spark.sql(f"DROP TABLE {db}.t")
    assert folders(spark, db) == set()


STEPS = ["point_to", "record_partitions", "drop_replaced"]


@pytest.mark.parametrize("kind", ["plain", "partitioned", "external"])
@pytest.mark.parametrize("step", STEPS)
@pytest.mark.parametrize("after", [False, True])
def test_a_stop_at_any_step_leaves_old_or_new_rows(spark, wh, monkeypatch, kind, step, after):
    db = wh.db("stops")
    parts = ["k"] if kind == "partitioned" else []
    writer = rows(spark, 5).write.partitionBy(*parts)
    (writer.option("path", f"{wh.base}/own") if kind == "external" else writer).saveAsTable(f"{db}.t")
    real = getattr(publish.CatalogEntry, step)

    def stopped(self, *args):
        if after:
            real(self, *args)
        raise Stopped

    monkeypatch.setattr(publish.CatalogEntry, step, stopped)
    try:
        write_table(rows(spark, 9, "true AS fresh"), f"{db}.t")
    except Stopped:
        pass
    monkeypatch.undo()
    new = step != "point_to" or after
    assert sorted(r.a for r in spark.table(f"{db}.t").collect()) == list(range(9 if new else 5))
    assert ("fresh" in spark.table(f"{db}.t").columns) == new
    assert copyable_tables(spark, db) == ["t"]
    write_table(rows(spark, 7), f"{db}.t")  # the next copy goes on as usual
    assert sorted(r.a for r in spark.table(f"{db}.t").collect()) == list(range(7))


def test_a_truncated_table_keeps_its_kind_and_properties(spark, wh):
    db = wh.db("kinds")
    write_table(rows(spark, 5), f"{db}.t", partition_by=["k"])
    spark.sql(f"ALTER TABLE {db}.t SET TBLPROPERTIES ('team' = 'data')")
    write_table(rows(spark, 4), f"{db}.t")
    write_table(rows(spark, 6), f"{db}.t", mode="append")
    found = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {db}.t").collect()}
    assert found["Type"] == "MANAGED" and "team=data" in found["Table Properties"]
    assert found["Partition Provider"] == "Catalog" and spark.table(f"{db}.t").count() == 10


def test_partition_folders_read_back_as_sql(spark, wh):
    odd = ["plain", "it's", "a/b=c", "back\\slash", "ünï %", None]
    spark.createDataFrame([(1, v) for v in odd], "a int, k string").write.partitionBy("k").parquet(f"{wh.base}/odd")
    found = publish.partition_folders(spark, f"{wh.base}/odd")
    assert set(found) == {publish.partition_spec({"k": v}) for v in odd}
