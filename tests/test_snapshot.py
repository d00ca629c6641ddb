"""A dataset's copy shows all tables as they were at one moment."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from crossload.operators import snapshot
from crossload.operators.write import write_table


@pytest.fixture
def live(spark, wh) -> str:
    db = wh.db("live", "eu")
    rows = spark.range(20).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("a=/ %"), F.col("id") % 3)).alias("k"), F.lit("x").alias("v"))
    write_table(rows, f"{db}.plain")
    write_table(rows, f"{db}.parts", partition_by=["k"])
    write_table(rows.limit(0), f"{db}.nothing")
    spark.sql(f"CREATE VIEW {db}.seen AS SELECT * FROM {db}.plain")
    return db


def contents(spark, db, table) -> list:
    return sorted(map(repr, spark.table(f"{db}.{table}").select("id", "k", "v").collect()))


def test_rows_added_later_are_in_no_copy(spark, wh, live):
    before = {t: contents(spark, live, t) for t in ("plain", "parts", "nothing")}
    pinned = snapshot.pin_dataset(spark, live)
    for table in ("plain", "parts"):
        write_table(spark.createDataFrame([(99, "new", "y"), (98, None, "y")], "id long, k string, v string"), f"{live}.{table}", mode="append")
    frozen = wh.name("frozen")
    done = snapshot.copy_pinned(spark, pinned, frozen, "us", wh.locations, f"{live}.run")
    assert {r.target.partition(".")[2]: r.rows_written for r in done} == {"plain": 20, "parts": 20, "nothing": 0}
    assert {t: contents(spark, frozen, t) for t in before} == before
    assert spark.table(f"{live}.plain").count() == 22


def test_a_table_replaced_meanwhile_fails_the_whole_copy(spark, wh, live):
    pinned = snapshot.pin_dataset(spark, live)
    write_table(spark.range(3).selectExpr("id", "'b' AS k", "'z' AS v"), f"{live}.plain")
    frozen = wh.name("frozen")
    with pytest.raises(Exception):
        snapshot.copy_pinned(spark, pinned, frozen, "us", wh.locations, f"{live}.run")
    assert not spark.catalog.databaseExists(frozen)


def test_listing_goes_on_until_nothing_changed_in_between(spark, live):
    pin, lists = snapshot._pin_tables, []

    def load_meanwhile(*args):
        lists.append(pin(*args))
        if len(lists) < 3:
            write_table(spark.table(f"{live}.plain").limit(1), f"{live}.plain", mode="append")
        return lists[-1]

    with mock.patch.object(snapshot, "_pin_tables", load_meanwhile):
        pinned = snapshot.pin_dataset(spark, live, pause=0)
    assert len(lists) == 4
    assert sum(t.read(spark).count() for t in pinned.tables if t.name.endswith(".plain")) == 22
