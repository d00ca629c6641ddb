"""Repairs of a differing copy: equal afterwards, and only differing ranges are sent."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from crossload.operators import repair
from crossload.operators.fidelity import verify_copy_fidelity
from crossload.operators.write import CopyError, write_table


def pair(spark, wh, source, target):
    names = f"{wh.db('src', 'eu')}.t", f"{wh.db('dst', 'us')}.t"
    write_table(source, names[0])
    write_table(target, names[1])
    return names


def differences(spark, names) -> int:
    return verify_copy_fidelity(*[spark.table(n) for n in names]).count()


def test_only_differing_ranges_are_sent(spark, wh):
    rows = spark.range(-50_000, 50_000).select("id", (F.col("id") / 7).alias("v"))
    changed = rows.filter("id NOT BETWEEN 100 AND 110").withColumn("v", F.when(F.col("id") != -40_000, F.col("v")))
    source, target = pair(spark, wh, rows.filter("id != 30000"), changed.unionAll(rows.filter("id = 7")))
    done = repair.repair_copy(spark, source, target, "id", wh.locations)
    assert differences(spark, (source, target)) == 0
    want = {-40_000: ("changed", 1), 7: ("changed", 1), 30_000: ("removed", 0)} | {i: ("added", 1) for i in range(100, 111)}
    assert {r.id: (r.action, r.n_rows) for r in done.changes.collect()} == want
    assert 0 < done.rows_sent < 6 * repair.RANGE_ROWS and done.rows_written == 99_999
    again = repair.repair_copy(spark, source, target, "id", wh.locations)
    assert (again.rows_sent, again.rows_written, again.changes.count()) == (0, 0, 0)


@pytest.mark.parametrize("key", ["k", "name"])
def test_keys_that_are_null_extreme_or_repeated(spark, wh, key):
    schema = "k bigint, name string, v double, tags array<string>"
    low, high = -(2**63), 2**63 - 1
    rows = [(None, None, 0.0, None), (low, "low", None, []), (high, "high", float("nan"), ["a"]), (1, "a", 1.0, None), (1, "a", 1.0, None)]
    old = [(None, None, -0.0, None), (low, "low", None, None), (high, "high", float("nan"), ["a"]), (1, "a", 1.0, None), (5, "b", 1.0, None)]
    names = pair(spark, wh, spark.createDataFrame(rows, schema), spark.createDataFrame(old, schema))
    found = {r[0]: tuple(r[1:]) for r in repair.repair_copy(spark, *names, key, wh.locations).changes.collect()}
    values = {"k": (None, low, 1, 5), "name": (None, "low", "a", "b")}[key]
    assert found == dict(zip(values, [("changed", 1), ("changed", 1), ("changed", 2), ("removed", 0)]))
    assert differences(spark, names) == 0


def test_empty_sides(spark, wh):
    rows = spark.range(10)
    source, target = pair(spark, wh, rows, rows.limit(0))
    assert repair.repair_copy(spark, source, target, "id", wh.locations).changes.filter("action = 'added'").count() == 10
    write_table(rows.limit(0), source)
    assert repair.repair_copy(spark, source, target, "id", wh.locations).changes.filter("action = 'removed'").count() == 10
    assert spark.table(target).count() == 0


def test_a_failed_repair_keeps_the_old_rows(spark, wh):
    source, target = pair(spark, wh, spark.range(10), spark.range(5))
    with mock.patch.object(repair, "write_files", side_effect=OSError("disk full")), pytest.raises(OSError):
        repair.repair_copy(spark, source, target, "id", wh.locations)
    assert sorted(r.id for r in spark.table(target).collect()) == [0, 1, 2, 3, 4]


def test_partitioned_targets_are_refused(spark, wh):
    rows = spark.range(5).withColumn("k", F.lit("a"))
    source, target = f"{wh.db('src', 'eu')}.t", f"{wh.db('dst', 'us')}.t"
    write_table(rows, source)
    write_table(rows, target, partition_by=["k"])
    with pytest.raises(CopyError):
        repair.repair_copy(spark, source, target, "id", wh.locations)
