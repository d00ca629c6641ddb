"""Refreshing partitions, quarantining rows and relocating datasets: results and what failures leave."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crossload.operators import refresh, relocate, together
from crossload.operators.fidelity import verify_copy_fidelity
from crossload.operators.publish import CatalogEntry
from crossload.operators.quarantine import copy_with_quarantine
from crossload.operators.schema import SchemaMismatch
from crossload.operators.write import CopyError, partition_columns, write_table
from crossload.sources import files

SCHEMA = "a int, x double, k string, d date"
DAY = dt.date(2020, 2, 29)


def rows_of(spark, table):
    return sorted(map(str, spark.table(table).collect()))


@pytest.fixture
def pair(spark, wh):
    """A source, and a copy of it that has fallen behind, partitioned by two columns."""
    keys = ["same", "it's", "a/b", None, "new"]
    source = [(i, float(i), k, DAY if i % 2 else None) for i in range(40) for k in keys]
    old = [r for r in source if r[2] != "new" and not (r[2] == "it's" and r[0] == 3)]
    old += [r for r in source if r[2] == "a/b" and r[3]] + [(1, 1.0, "gone", DAY)]
    src, dst = f"{wh.db('src', 'eu')}.t", f"{wh.db('dst')}.t"
    write_table(spark.createDataFrame(source, SCHEMA), src)
    write_table(spark.createDataFrame(old, SCHEMA), dst, partition_by=["k", "d"])
    return src, dst


def test_only_differing_partitions_are_written(spark, pair):
    src, dst = pair
    before = {f for f in spark.table(dst).filter("k = 'same' OR k IS NULL").inputFiles()}
    found = {(r.k, r.d): (r.action, r.n_rows) for r in refresh.refresh_partitions(spark, src, dst).collect()}
    assert found == {
        **{(k, d): ("unchanged", 20) for k in ("same", None) for d in (DAY, None)},
        **{("new", d): ("created", 20) for d in (DAY, None)},
        ("it's", DAY): ("replaced", 20),
        ("it's", None): ("unchanged", 20),
        ("a/b", DAY): ("replaced", 20),
        ("a/b", None): ("unchanged", 20),
        ("gone", DAY): ("dropped", 0),
    }
    assert verify_copy_fidelity(spark.table(src), spark.table(dst)).isEmpty()
    assert before <= set(spark.table(dst).inputFiles()) and partition_columns(spark, dst) == ["k", "d"]
    again = refresh.refresh_partitions(spark, src, dst).collect()
    assert {r.action for r in again} == {"unchanged"} and len(again) == 10


def test_refreshed_tables_take_truncates_appends_and_drops(spark, wh, pair):
    src, dst = pair
    refresh.refresh_partitions(spark, src, dst)
    write_table(spark.createDataFrame([(7, 7.0, "same", DAY)], SCHEMA), dst, mode="append")
    assert spark.table(dst).count() == 201
    write_table(spark.createDataFrame([(7, 7.0, "same", DAY)], SCHEMA), dst)
    assert spark.table(dst).count() == 1
    assert {r.action for r in refresh.refresh_partitions(spark, src, dst).collect()} == {"created", "replaced"}
    assert verify_copy_fidelity(spark.table(src), spark.table(dst)).isEmpty()
    spark.sql(f"DROP TABLE {dst}")
    assert files.list_data_files(spark, spark.catalog.getDatabase(dst.split(".")[0]).locationUri) == []


def test_a_failed_refresh_leaves_whole_partitions(spark, pair, monkeypatch):
    src, dst = pair
    before = rows_of(spark, dst)

    def fail(df, folder, by):
        return real(df.withColumn("a", F.when(F.col("a") == 9, F.raise_error(F.lit("made up"))).otherwise(F.col("a"))), folder, by)

    real = refresh.write_files
    monkeypatch.setattr(refresh, "write_files", fail)
    with pytest.raises(Exception, match="made up"):
        refresh.refresh_partitions(spark, src, dst)
    assert rows_of(spark, dst) == before
    with pytest.raises(CopyError, match="not partitioned"):
        refresh.refresh_partitions(spark, dst, src)


def test_rows_that_do_not_fit_are_set_aside_with_every_reason(spark, wh):
    db = wh.db("strict")
    spark.sql(f"CREATE TABLE {db}.t (n int, x decimal(4,2), day date, s string, w bigint) USING parquet")
    good = (1, Decimal("12.340"), "2020-02-29", "a", 5)
    rows = [
        good,
        good,
        (None, None, None, None, None),
        (2**40, Decimal("0.001"), "2020-02-30", "", 1),
        (3, Decimal("-99.990"), "2020-2-3", "late", None),
    ]
    df = spark.createDataFrame(rows, "n bigint, x decimal(9,3), day string, s string, w int").repartition(3)
    done = copy_with_quarantine(df, f"{db}.t", f"{db}.aside", required=["s", "n"])
    assert (done.rows_written, done.rows_set_aside) == (2, 3)
    assert spark.table(f"{db}.t").collect() == [(1, Decimal("12.34"), DAY, "a", 5)] * 2
    aside = {r[:5]: r[5] for r in map(tuple, spark.table(f"{db}.aside").collect())}
    assert aside == {
        rows[2]: ["null:n", "null:s"],
        rows[3]: ["lossy:day", "lossy:n", "lossy:x"],
        rows[4]: ["lossy:day"],  # 2020-2-3 would come back as 2020-02-03
    }


def test_a_failed_quarantine_copy_leaves_neither_rows(spark, wh):
    db = wh.db("strict")
    spark.sql(f"CREATE TABLE {db}.t (a int) USING parquet")
    df = spark.range(9).select(F.when(F.col("id") == 8, None).otherwise(F.col("id")).alias("a"))
    # Fails only on the rows that fit, so after the others are written.
    bad = df.withColumn("a", F.when(F.col("a") == 5, F.raise_error(F.lit("made up")).cast("bigint")).otherwise(F.col("a")))
    for broken, reason in ((bad, "made up"), (df.withColumn("b", F.lit(1)), "missing_in_target")):
        with pytest.raises(Exception, match=reason):
            copy_with_quarantine(broken, f"{db}.t", f"{db}.aside", required=["a"])
        assert spark.table(f"{db}.t").count() == 0 and not spark.catalog.tableExists(f"{db}.aside")
    with pytest.raises(SchemaMismatch):
        copy_with_quarantine(df.select(F.array("a").alias("a")), f"{db}.t", f"{db}.aside", required=[])


def test_a_quarantine_copy_stopped_midway_is_finished_once(spark, wh, monkeypatch):
    db = wh.db("strict")
    spark.sql(f"CREATE TABLE {db}.t (a int) USING parquet")
    df = spark.range(9).select(F.when(F.col("id") > 5, None).otherwise(F.col("id")).alias("a"))

    class Stopped(BaseException):
        """Stands for the end of the job's process."""

    def show_and_stop(*args):
        real(*args)
        raise Stopped

    real = together._show
    monkeypatch.setattr(together, "_show", show_and_stop)
    with pytest.raises(Stopped):
        copy_with_quarantine(df, f"{db}.t", f"{db}.aside", required=["a"])
    monkeypatch.undo()
    done = copy_with_quarantine(df, f"{db}.t", f"{db}.aside", required=["a"])
    assert (done.rows_written, done.rows_set_aside) == (6, 3)
    assert spark.table(f"{db}.t").count() == 6 and spark.table(f"{db}.aside").count() == 3
    assert {r.tableName for r in spark.sql(f"SHOW TABLES IN {db}").collect()} == {"t", "aside"}


@pytest.fixture
def stats(spark, wh):
    db, other = wh.db("stats", "eu"), wh.db("other", "eu")
    write_table(spark.range(20).selectExpr("id", "id % 3 AS k", "'é' AS s"), f"{db}.t", partition_by=["k"])
    write_table(spark.range(5), f"{other}.t")
    # Named so that the view on the view comes first in the alphabet.
    spark.sql(f"CREATE VIEW {db}.z (`the id`, k) AS SELECT id, k FROM {db}.t /* {db}.t */ WHERE '{db}.t' <> s")
    spark.sql(
        f"CREATE VIEW {db}.a AS WITH t AS (SELECT * FROM `{db}` . `z`) SELECT 'é🙂' AS e, t.k, (SELECT max(id) FROM {db}.t) AS m, "
        f"count(*) AS n FROM t JOIN {other}.t o ON o.id = t.k WHERE t.k IN (SELECT k FROM {db}.t) GROUP BY t.k"
    )
    spark.sql(f"USE {db}")
    spark.sql("CREATE VIEW bare AS SELECT count(*) AS n FROM t")
    spark.sql("USE default")
    return db


def test_a_relocated_dataset_needs_nothing_of_the_old_one(spark, wh, stats):
    before = {v: rows_of(spark, f"{stats}.{v}") for v in ("t", "z", "a", "bare")}
    new = wh.name("stats_us")
    relocate.relocate_dataset(spark, stats, new, "us", wh.locations)
    assert not spark.catalog.databaseExists(stats)
    assert {v: rows_of(spark, f"{new}.{v}") for v in before} == before
    assert spark.table(f"{new}.z").columns == ["the id", "k"] and partition_columns(spark, f"{new}.t") == ["k"]
    assert f"'{stats}.t' <> s" in CatalogEntry(spark, f"{new}.z").table.viewText().get()  # texts aren't names


@pytest.mark.parametrize("step", ["copy_table", "verify_copy_fidelity", "_move_views"])
def test_a_failed_relocation_keeps_the_dataset_whole(spark, wh, stats, step, monkeypatch):
    def fail(*args, **kwargs):
        raise OSError("made up")

    before = {v: rows_of(spark, f"{stats}.{v}") for v in ("t", "z", "a", "bare")}
    new = wh.name("stats_us")
    monkeypatch.setattr(relocate, step, fail)
    with pytest.raises(OSError):
        relocate.relocate_dataset(spark, stats, new, "us", wh.locations)
    assert not spark.catalog.databaseExists(new)
    assert {v: rows_of(spark, f"{stats}.{v}") for v in before} == before
