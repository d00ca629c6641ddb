"""Appending with a growing schema: which fields are added, and what old rows and failures look like."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crossload.operators.growth import append_growing
from crossload.operators.schema import SchemaMismatch
from crossload.operators.write import write_table

OLD = "i int, f float, d date, n decimal(5,2), r struct<b:int, a:string>, l array<struct<x:int>>, k string"


@pytest.fixture(params=[None, ["k"]])
def target(spark, wh, request):
    rows = [
        (1, 1.5, dt.date(2020, 1, 2), Decimal("1.25"), (5, "p"), [(1,), None], "A"),
        (2, None, None, None, None, None, "B"),
        (3, None, None, None, (None, None), [], "B"),
    ]
    write_table(spark.createDataFrame(rows, OLD), f"{wh.db('grow')}.t", partition_by=request.param)
    return f"{wh.db('grow')}.t"


def test_new_fields_are_added_and_types_widened(spark, target):
    new = "L array<struct<y:string, x:bigint>>, extra map<string,int>, R struct<a:string, c:double>, i bigint, f double, d timestamp_ntz, n decimal(20,4), k string"
    row = ([("q", 2**40)], {"m": 1}, ("z", 0.5), 2**40, 0.1, dt.datetime(2021, 1, 1, 5), Decimal("12345.6789"), "A")
    done = append_growing(spark.createDataFrame([row], new), target)
    assert done.fields_added == ["r.c", "l.y", "extra"] or done.fields_added == ["r.c", "l.y", "extra", "k"]
    assert done.rows_written == 1
    found = {r.i: r.asDict(recursive=True) for r in spark.table(target).collect()}
    assert found[1] == {
        "i": 1, "f": 1.5, "d": dt.datetime(2020, 1, 2), "n": Decimal("1.2500"), "r": {"b": 5, "a": "p", "c": None},
        "l": [{"x": 1, "y": None}, None], "extra": None, "k": "A",
    }
    assert found[2]["r"] is None and found[2]["l"] is None
    assert found[3]["r"] == {"b": None, "a": None, "c": None} and found[3]["l"] == []
    assert found[2**40] == {
        "i": 2**40, "f": 0.1, "d": dt.datetime(2021, 1, 1, 5), "n": Decimal("12345.6789"),
        "r": {"b": None, "a": "z", "c": 0.5}, "l": [{"x": 2**40, "y": "q"}], "extra": {"m": 1}, "k": "A",
    }


def test_refused_and_failed_appends_change_nothing(spark, target):
    before, schema = sorted(map(str, spark.table(target).collect())), spark.table(target).schema
    for bad in ("i string", "r struct<b:array<int>>", "l int"):
        with pytest.raises(SchemaMismatch):
            append_growing(spark.createDataFrame([], f"{bad}, more int"), target)
    failing = spark.range(5).select(
        F.when(F.col("id") == 4, F.raise_error(F.lit("made up")).cast("bigint")).otherwise(F.col("id")).alias("i"),
        F.lit(1).alias("more"),
    )
    with pytest.raises(Exception, match="made up"):
        append_growing(failing, target)
    assert spark.table(target).schema == schema and sorted(map(str, spark.table(target).collect())) == before
