"""Writing several tables together: results, failures, and stops at every step."""

import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from crossload.operators import together
from crossload.operators.publish import CatalogEntry
from crossload.operators.runner import Copy
from crossload.operators.write import CopyError, partition_columns, write_table
from crossload.sources import files

KEYS = ["it's", "a/b", None, "plain"]


class Stopped(BaseException):
    """Stands for the end of the job's process, after which nothing is cleaned up."""


def rows(spark, low, high):
    keys = F.array(*[F.lit(k) for k in KEYS])
    return spark.range(low, high, 1, 2).select("id", keys[(F.col("id") % 4).cast("int")].alias("k"))


@pytest.fixture
def targets(spark, wh):
    """Makes a dataset with tables to replace, to append to (plain and partitioned) and one to create."""

    def make(name):
        db = wh.db(name)
        for table, parts in (("old", ["k"]), ("plain", None), ("parted", ["k"])):
            write_table(rows(spark, 0, 2 if table == "parted" else 3), f"{db}.{table}", partition_by=parts)
        return db

    return make


def writes(spark, db):
    new = rows(spark, 10, 17)
    return [
        together.frame_write(new, f"{db}.old"),
        together.frame_write(new, f"{db}.plain", mode="append"),
        together.frame_write(new, f"{db}.parted", mode="append", detect_schema=False),
        together.frame_write(new, f"{db}.made", partition_by=["k"]),
    ]


def contents(spark, db):
    tables = [r.tableName for r in spark.sql(f"SHOW TABLES IN {db}").collect() if r.tableName != "run"]
    return {t: sorted((r.id, r.k) for r in spark.table(f"{db}.{t}").select("id", "k").collect()) for t in tables}


def expected(low, high):
    return [(i, KEYS[i % 4]) for i in range(low, high)]


NEW = {
    "old": expected(10, 17),
    "plain": expected(0, 3) + expected(10, 17),
    "parted": expected(0, 2) + expected(10, 17),
    "made": expected(10, 17),
}
OLD = {"old": expected(0, 3), "plain": expected(0, 3), "parted": expected(0, 2)}


def stored_files(spark, db):
    return set(files.list_data_files(spark, spark.catalog.getDatabase(db).locationUri))


def read_files(spark, db):
    return {f.replace("file:///", "file:/") for t in contents(spark, db) for f in spark.table(f"{db}.{t}").inputFiles()}


def test_all_targets_show_the_new_rows_once(spark, targets):
    db = targets("whole")
    for _ in range(2):  # starting a finished run again changes nothing
        done = together.write_together(spark, writes(spark, db), f"{db}.run")
        assert [(r.action, r.rows_written) for r in done] == [(a, 7) for a in ("replaced", "appended", "appended", "created")]
        assert contents(spark, db) == NEW
    assert partition_columns(spark, f"{db}.old") == partition_columns(spark, f"{db}.made") == ["k"]
    assert len(stored_files(spark, db)) == len(read_files(spark, db))
    write_table(rows(spark, 0, 1), f"{db}.made", mode="append")
    write_table(rows(spark, 0, 1), f"{db}.old")
    assert len(contents(spark, db)["made"]) == 8 and len(contents(spark, db)["old"]) == 1
    for table in [*NEW, "run"]:
        spark.sql(f"DROP TABLE {db}.{table}")
    assert stored_files(spark, db) == set()


def test_a_failed_write_changes_no_target(spark, targets):
    db = targets("failed")
    before = stored_files(spark, db)
    broken = rows(spark, 0, 9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("made up"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up"):
        together.write_together(spark, [*writes(spark, db), together.frame_write(broken, f"{db}.last")], f"{db}.run", max_parallel=1)
    assert contents(spark, db) == OLD and stored_files(spark, db) == before
    assert not spark.catalog.tableExists(f"{db}.run")
    with pytest.raises(CopyError, match="more than once"):
        together.write_together(spark, writes(spark, db) * 2, f"{db}.run")
    with pytest.raises(CopyError, match="not the record"):
        together.write_together(spark, writes(spark, db), f"{db}.old")


@pytest.fixture
def stop_at(monkeypatch):
    """Ends the job before its n-th change of the catalog or the files; says whether it came that far."""

    def run(n, job):
        count = 0

        def counted(real, changes=lambda *a: True):
            def call(*args, **kwargs):
                nonlocal count
                if changes(*args):
                    count += 1
                    if count >= n:  # other threads don't outlive the process either
                        raise Stopped
                return real(*args, **kwargs)

            return call

        changing = ("CREATE", "ALTER", "DROP")
        with monkeypatch.context() as m:
            m.setattr(SparkSession, "sql", counted(SparkSession.sql, lambda _, q, *a: q.startswith(changing)))
            for step in ("_alter", "copy_to"):
                m.setattr(CatalogEntry, step, counted(getattr(CatalogEntry, step)))
            m.setattr(files, "move_file", counted(files.move_file))
            try:
                job()
            except Stopped:
                return True
        return False

    return run


def test_a_run_stopped_at_any_step_is_undone_or_finished(spark, targets, stop_at):
    n, undone, finished = 1, 0, 0
    while True:
        db = targets(f"stop{n}")
        if not stop_at(n, lambda: together.write_together(spark, writes(spark, db), f"{db}.run", max_parallel=1)):
            break
        if together.recover(spark, f"{db}.run") is None:
            undone += 1
            assert contents(spark, db) == OLD, n
            together.write_together(spark, writes(spark, db), f"{db}.run")
        else:
            finished += 1
        assert contents(spark, db) == NEW, n
        assert len(stored_files(spark, db)) == len(read_files(spark, db)), n
        n += 1
    assert undone > 5 and finished > 15


def test_copy_lists_are_published_together(spark, wh, targets):
    src, db = wh.db("src", "eu"), targets("listed")
    write_table(rows(spark, 10, 17), f"{src}.made")
    write_table(rows(spark, 10, 17), f"{src}.plain")
    new = wh.name("new_eu")
    copies = [Copy(src, db, mode="append"), Copy(f"{src}.made", f"{new}.t", target_location="EU")]
    broken = [*copies, Copy(f"{src}.made", f"{db}.old", mode="append", detect_schema=False)]
    write_table(spark.range(3).selectExpr("id", "id AS k2"), f"{db}.old")
    with pytest.raises(Exception, match="missing_in_target"):
        together.publish_copies(spark, broken, f"{db}.run", locations=wh.locations)
    assert not spark.catalog.databaseExists(new) and not spark.catalog.tableExists(f"{db}.made")
    done = together.publish_copies(spark, copies, f"{db}.run", locations=wh.locations)
    assert {r.target: (r.action, r.rows_written) for r in done} == {
        f"{db}.made": ("created", 7),
        f"{db}.plain": ("appended", 7),
        f"{new}.t": ("created", 7),
    }
    assert sorted(r.id for r in spark.table(f"{new}.t").collect()) == list(range(10, 17))
    assert together.publish_copies(spark, copies, f"{db}.run", locations=wh.locations) == done
    with pytest.raises(CopyError, match="source_not_found"):
        together.publish_copies(spark, [Copy(f"{src}.none", f"{db}.x")], f"{db}.run2", locations=wh.locations)


def test_a_temporary_view_does_not_keep_the_new_dataset_of_an_undone_run(spark, wh, targets):
    src, db, new = wh.db("src", "eu"), targets("undone"), wh.name("undone_new")
    write_table(rows(spark, 10, 17), f"{src}.made")
    write_table(spark.range(3).selectExpr("id", "id AS k2"), f"{db}.old")
    copies = [
        Copy(f"{src}.made", f"{new}.t", target_location="EU"),
        Copy(f"{src}.made", f"{db}.old", mode="append", detect_schema=False),
    ]
    spark.range(3).createOrReplaceTempView(f"seen_{wh.tag}")
    try:
        with pytest.raises(Exception, match="missing_in_target"):
            together.publish_copies(spark, copies, f"{db}.run", locations=wh.locations)
        assert not spark.catalog.databaseExists(new)
    finally:
        spark.catalog.dropTempView(f"seen_{wh.tag}")


def test_the_failure_that_cancelled_the_others_is_raised():
    cancelled = threading.Event()

    def wait(pending):
        assert cancelled.wait(30)
        raise RuntimeError("cancelled")

    def fail(pending):
        raise ValueError("the cause")

    context = SimpleNamespace(setJobGroup=lambda *args, **options: None, cancelJobGroup=lambda group: cancelled.set())
    writes = [(SimpleNamespace(target=f.__name__, fill=f), "pending") for f in (wait, fail)]
    with pytest.raises(ValueError, match="the cause"):
        together._write_pending(SimpleNamespace(sparkContext=context), writes, 2)
