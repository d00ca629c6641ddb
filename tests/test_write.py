"""The target-table matrix, schema rules and failure safety of ``write_table``."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossload.operators.schema import SchemaMismatch, compatibility_problems
from crossload.operators.write import CopyError, TargetMissing, write_table

FLAT = T.StructType(
    [
        T.StructField("i", T.LongType()),
        T.StructField("f", T.DoubleType()),
        T.StructField("n", T.DecimalType(38, 9)),
        T.StructField("b", T.BooleanType()),
        T.StructField("s", T.StringType()),
        T.StructField("y", T.BinaryType()),
        T.StructField("d", T.DateType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("dt", T.TimestampNTZType()),
    ]
)


def flat_rows():
    big = decimal.Decimal("99999999999999999999999999999.999999999")
    neg = decimal.Decimal("-99999999999999999999999999999.999999999")
    row = (
        2**63 - 1, float("nan"), big, True, "", bytes([0, 255]), dt.date(1, 1, 1),
        dt.datetime(2020, 1, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc), dt.datetime(2020, 1, 1, 0, 0, 0, 654321),
    )
    return [
        row,
        row,  # an exact repeat
        (-(2**63), float("-inf"), neg, False, "ünï ", b"", dt.date(9999, 12, 31), None, None),
        (0, -0.0, decimal.Decimal("0"), None, "x", None, None, None, None),
        (None, float("inf"), None, None, None, None, None, None, None),  # nearly all NULL
    ]


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and a.count() == b.count()


@pytest.fixture
def flat(spark):
    return spark.createDataFrame(flat_rows(), FLAT)


def test_created_target_keeps_every_value(spark, wh, flat):
    t = f"{wh.db('w')}.flat"
    r = write_table(flat, t)
    assert r.action == "created" and r.rows_written == 5
    back = spark.table(t)
    assert back.schema == flat.schema
    assert same_multiset(back, flat)
    # -0.0 survives as -0.0 (grouping would fold it into 0.0)
    assert back.filter("i = 0").select(F.col("f").cast("string")).first()[0] == "-0.0"


def test_truncate_replaces_and_is_idempotent(spark, wh, flat):
    t = f"{wh.db('w')}.flat"
    write_table(flat.filter("i = 0"), t)
    write_table(flat, t, mode="truncate")
    write_table(flat, t, mode="truncate")
    assert same_multiset(spark.table(t), flat)


def test_empty_source_truncates_to_empty_table(spark, wh, flat):
    t = f"{wh.db('w')}.flat"
    write_table(flat, t)
    r = write_table(flat.limit(0), t, mode="truncate")
    assert r.rows_written == 0 and spark.catalog.tableExists(t) and spark.table(t).count() == 0


def test_k_appends_add_k_times(spark, wh, flat):
    t = f"{wh.db('w')}.flat"
    write_table(flat, t)
    for _ in range(3):
        write_table(flat, t, mode="append")
    assert spark.table(t).count() == 4 * flat.count()
    assert same_multiset(spark.table(t), flat.unionAll(flat).unionAll(flat).unionAll(flat))


def test_detect_true_truncate_takes_new_schema(spark, wh):
    t = f"{wh.db('w')}.t"
    write_table(spark.createDataFrame([(1, "a")], "a bigint, b string"), t)
    write_table(spark.createDataFrame([(2.5,)], "c double"), t, mode="truncate")
    assert spark.table(t).columns == ["c"]


def test_declared_target_missing_is_refused(spark, wh):
    with pytest.raises(TargetMissing):
        write_table(spark.createDataFrame([(1,)], "a bigint"), f"{wh.db('w')}.absent", detect_schema=False)
    with pytest.raises(TargetMissing):
        write_table(spark.createDataFrame([(1,)], "a bigint"), f"{wh.db('w')}.absent", mode="append", detect_schema=False)


@pytest.mark.parametrize("mode", ["truncate", "append"])
def test_declared_target_matches_by_name(spark, wh, mode):
    t = f"{wh.db('w')}.swapped"
    spark.sql(f"CREATE TABLE {t} (a string, b string, extra string) USING parquet")
    src = spark.createDataFrame([("B", "A")], "b string, a string")
    write_table(src, t, mode=mode, detect_schema=False)
    assert spark.table(t).collect() == [("A", "B", None)]


def test_append_keeps_schema_and_widens(spark, wh):
    t = f"{wh.db('w')}.wide"
    spark.sql(f"CREATE TABLE {t} (k decimal(38,0), v double) USING parquet")
    write_table(spark.createDataFrame([(2**62, 1.5)], "k bigint, v float"), t, mode="append")
    assert spark.table(t).first()["k"] == decimal.Decimal(2**62)


@pytest.mark.parametrize("src,tgt", [("a double", "a bigint"), ("a bigint", "a int"), ("a string", "a bigint")])
def test_lossy_casts_are_refused_before_writing(spark, wh, src, tgt):
    t = f"{wh.db('w')}.lossy"
    spark.sql(f"CREATE TABLE {t} ({tgt}) USING parquet")
    with pytest.raises(SchemaMismatch):
        write_table(spark.createDataFrame([], src), t, mode="append", detect_schema=False)
    assert spark.table(t).count() == 0


def test_extra_source_column_is_refused(spark, wh):
    t = f"{wh.db('w')}.narrow"
    spark.sql(f"CREATE TABLE {t} (a bigint) USING parquet")
    with pytest.raises(SchemaMismatch):
        write_table(spark.createDataFrame([(1, 2)], "a bigint, b bigint"), t, mode="append")


def test_nested_fields_match_by_name_and_nulls_stay_distinct(spark, wh):
    # NULL struct vs struct of NULLs, NULL vs empty list, at two levels.
    src = spark.createDataFrame(
        [
            (1, None, None),
            (2, (None, None), []),
            (3, (7, ["p", None]), [("k", 1.0), None]),
            (4, (8, []), [(None, None)]),
        ],
        "id bigint, r struct<x:int, y:array<string>>, l array<struct<k:string, v:double>>",
    )
    t = f"{wh.db('w')}.nested"
    spark.sql(
        f"CREATE TABLE {t} (l array<struct<v:double, k:string, z:int>>, r struct<y:array<string>, x:bigint>, id bigint) "
        "USING parquet"
    )
    write_table(src, t, detect_schema=False)
    got = {r["id"]: r for r in spark.table(t).collect()}
    assert got[1]["r"] is None and got[1]["l"] is None
    assert got[2]["r"] is not None and got[2]["r"]["x"] is None and got[2]["l"] == []
    assert got[3]["r"]["y"] == ["p", None] and got[3]["l"][0]["k"] == "k" and got[3]["l"][0]["z"] is None
    assert got[3]["l"][1] is None
    assert got[4]["r"]["y"] == [] and got[4]["l"][0]["k"] is None


def test_missing_nested_target_field_is_refused(spark, wh):
    t = f"{wh.db('w')}.nested_narrow"
    spark.sql(f"CREATE TABLE {t} (r struct<x:int>) USING parquet")
    src = spark.createDataFrame([((1, 2),)], "r struct<x:int, y:int>")
    with pytest.raises(SchemaMismatch) as err:
        write_table(src, t, detect_schema=False)
    assert [p.field_path for p in err.value.problems] == ["r.y"]


def test_failed_truncate_keeps_old_rows(spark, wh):
    t = f"{wh.db('w')}.failing"
    old = spark.createDataFrame([(1, "old"), (2, "old")], "a bigint, b string")
    write_table(old, t)
    bad = spark.createDataFrame([(1, "x"), (2, "boom")], "a bigint, b string").select(
        "a", F.when(F.col("b") == "boom", F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("b")).alias("b")
    )
    for detect in (True, False):
        with pytest.raises(Exception):
            write_table(bad, t, mode="truncate", detect_schema=detect)
        assert sorted(spark.table(t).collect()) == [(1, "old"), (2, "old")]
    with pytest.raises(Exception):
        write_table(bad, t, mode="append")
    assert spark.table(t).count() == 2


def test_partitioned_truncate_drops_absent_partitions(spark, wh):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        t = f"{wh.db('w')}.parts"
        src = spark.createDataFrame([(1, "A"), (2, "b"), (3, "B")], "a bigint, k string")
        write_table(src, t, partition_by=["k"])
        write_table(src.filter("k <> 'A'"), t, mode="truncate")
        assert sorted(spark.table(t).collect()) == [(2, "b"), (3, "B")]
        assert sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {t}").collect()) == ["k=B", "k=b"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_external_target_truncate_keeps_rows_on_failure_and_old_files(spark, wh):
    t = f"{wh.db('w')}.ext"
    spark.createDataFrame([(1,)], "a bigint").write.parquet(f"{wh.base}/ext")
    spark.catalog.createTable(t, path=f"{wh.base}/ext", source="parquet")
    with pytest.raises(Exception):
        write_table(
            spark.range(3).select(F.raise_error(F.lit("made-up failure for the test")).cast("bigint").alias("a")),
            t,
            detect_schema=False,
        )
    assert spark.table(t).collect() == [(1,)]
    write_table(spark.createDataFrame([(5,), (6,)], "a bigint"), t, detect_schema=False)
    assert sorted(spark.table(t).collect()) == [(5,), (6,)]
    # files the library did not make are never deleted
    assert sorted(spark.read.parquet(f"{wh.base}/ext").collect()) == [(1,)]


def test_bad_options_are_refused(spark, wh):
    df = spark.createDataFrame([(1,)], "a bigint")
    with pytest.raises(CopyError):
        write_table(df, f"{wh.db('w')}.x", mode="merge")
    with pytest.raises(CopyError):
        write_table(df, f"{wh.db('w')}.x", detect_schema="true")


def test_lossless_widenings():
    ok = [(T.IntegerType(), T.LongType()), (T.FloatType(), T.DoubleType()), (T.LongType(), T.DecimalType(38, 9)),
          (T.DateType(), T.TimestampNTZType())]
    bad = [(T.LongType(), T.IntegerType()), (T.DoubleType(), T.LongType()), (T.LongType(), T.DecimalType(18, 0)),
           (T.TimestampType(), T.DateType())]
    for s, t in ok:
        assert compatibility_problems(s, t) == []
    for s, t in bad:
        assert compatibility_problems(s, t)


def test_append_into_partitioned_target_keeps_every_row(spark, wh):
    t = f"{wh.db('w')}.parts_append"
    src = spark.createDataFrame([(i, k) for i, k in enumerate("AAAAABBC")], "a bigint, k string").repartition(4)
    write_table(src, t, partition_by=["k"])
    write_table(src, t, mode="append")
    got = spark.table(t).groupBy("k").count().orderBy("k").collect()
    assert [tuple(r) for r in got] == [("A", 10), ("B", 4), ("C", 2)]
