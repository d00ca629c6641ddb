"""Streaming replication and live copy status survive restarts and redelivery."""

import datetime as dt
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crossload.operators.write import CopyError, write_table
from crossload.streaming import gather
from crossload.streaming.replicate import replicate_stream


def test_replication_with_restarts_is_exact(spark, wh):
    schema = "id bigint, v double, tags array<string>"
    src = f"{wh.base}/incoming"
    target = f"{wh.db('rep', 'us')}.t"
    ck = f"{wh.base}/ck"
    batches = [
        [(1, 0.5, ["a"]), (1, 0.5, ["a"])],  # a row repeated in the source stays repeated
        [(2, None, None)],
        [],
        [(3, -0.0, [])],
    ]
    everything = []
    for rows in batches:
        if rows:
            spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
            everything += rows
        q = replicate_stream(spark, src, spark.createDataFrame([], schema).schema, target, ck)
        q.awaitTermination()
        q2 = replicate_stream(spark, src, spark.createDataFrame([], schema).schema, target, ck)
        q2.awaitTermination()  # a restart with nothing new adds nothing
    got = spark.table(target)
    want = spark.createDataFrame(everything, schema)
    assert got.count() == 4 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replication_adds_to_a_table_that_others_write(spark, wh):
    schema = "id bigint, v double"
    target = f"{wh.db('rep2', 'us')}.t"
    write_table(spark.createDataFrame([(1, 0.5), (1, 0.5)], "id int, v double"), target)
    write_table(spark.createDataFrame([(1, 0.5), (1, 0.5)], schema), target)
    src, ck = f"{wh.base}/incoming2", f"{wh.base}/ck2"

    def land_and_run(i: int) -> None:
        spark.createDataFrame([(i, None)], schema).write.mode("append").parquet(src)
        replicate_stream(spark, src, spark.createDataFrame([], schema).schema, target, ck).awaitTermination()

    land_and_run(2)
    write_table(spark.createDataFrame([(3, -0.0)], schema), target, mode="append")
    land_and_run(4)
    replicate_stream(spark, src, spark.createDataFrame([], schema).schema, target, ck).awaitTermination()
    assert sorted(r.id for r in spark.table(target).collect()) == [1, 1, 2, 3, 4]
    assert sorted(r.id for r in spark.newSession().table(target).collect()) == [1, 1, 2, 3, 4]
    write_table(spark.createDataFrame([(9, 0.0)], schema), target)
    land_and_run(5)
    assert sorted(r.id for r in spark.table(target).collect()) == [5, 9]


def test_a_batch_repeated_after_a_stop_adds_nothing(spark, wh):
    schema = "id bigint"
    target = f"{wh.db('rep3', 'us')}.t"
    write_table(spark.createDataFrame([(0,)], schema), target)
    sources = [f"{wh.base}/region{i}" for i in range(2)]
    for i, src in enumerate(sources):
        for k in (1, 2, 2):
            spark.createDataFrame([(10 * i + k,)], schema).coalesce(1).write.mode("append").parquet(src)

    def start(i: int):
        shape = spark.createDataFrame([], schema).schema
        return replicate_stream(spark, sources[i], shape, target, f"{wh.base}/ck_region{i}", files_per_batch=1)

    add = gather.append_batch

    def add_and_stop(*args) -> None:
        add(*args)
        raise RuntimeError("the job stops after its batch is shown and before the stream notes it")

    with mock.patch.object(gather, "append_batch", add_and_stop), pytest.raises(StreamingQueryException):
        start(0).awaitTermination()
    assert spark.table(target).count() == 2
    running = [start(0), start(1)]
    for query in running:
        query.awaitTermination()
    assert sorted(r.id for r in spark.table(target).collect()) == [0, 1, 2, 2, 11, 12, 12]


def test_a_failed_batch_shows_nothing(spark, wh):
    target = f"{wh.db('rep4', 'us')}.t"
    write_table(spark.createDataFrame([(0,)], "id bigint"), target)
    rows = spark.range(100).repartition(4).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("unreadable"))).alias("id"))
    with pytest.raises(Exception, match="unreadable"):
        gather.append_batch(rows, target, "s", 0)
    assert spark.table(target).collect() == [(0,)]
    assert gather.append_batch(spark.range(3), target, "s", 0)
    assert not gather.append_batch(spark.range(3), target, "s", 0)
    assert spark.table(target).count() == 4


def test_batches_need_an_unpartitioned_target(spark, wh):
    target = f"{wh.db('rep5', 'us')}.t"
    write_table(spark.createDataFrame([(0, "a")], "id bigint, k string"), target, partition_by=["k"])
    with pytest.raises(CopyError):
        gather.accept_batches(spark, target)
