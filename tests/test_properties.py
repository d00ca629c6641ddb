"""Laws of copies on generated tables: appends, truncates, by-name writes, fingerprints."""

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from crossload.operators import fidelity
from crossload.operators.write import write_table

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.StringType()),
        T.StructField("r", T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.ArrayType(T.StringType()))])),
        T.StructField("l", T.ArrayType(T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())]))),
    ]
)
# The same fields with the order reversed at every level: a by-name write must still pair them.
REVERSED = "l array<struct<v:double,k:string>>, r struct<b:array<string>,a:int>, s string, x double, id bigint"

text = st.one_of(st.none(), st.text(max_size=4))
floats = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))
row = st.tuples(
    st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
    floats,
    text,
    st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), st.one_of(st.none(), st.lists(text, max_size=2)))),
    st.one_of(st.none(), st.lists(st.one_of(st.none(), st.tuples(text, floats)), max_size=2)),
)
tables = st.lists(row, max_size=6)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def same(a, b):
    return fidelity.verify_copy_fidelity(a, b).count() == 0


@SETTINGS
@given(rows=tables, k=st.integers(1, 3))
def test_k_appends_add_k_times_and_truncate_is_idempotent(spark, wh, rows, k):
    df = spark.createDataFrame(rows, SCHEMA)
    t = f"{wh.db('p')}.t_{uuid.uuid4().hex[:6]}"
    write_table(df, t)
    for _ in range(k):
        write_table(df, t, mode="append")
    assert spark.table(t).count() == (k + 1) * len(rows)
    write_table(df, t, mode="truncate")
    write_table(df, t, mode="truncate")
    assert same(spark.table(t), df)


@SETTINGS
@given(rows=tables)
def test_by_name_write_into_reversed_target_is_lossless(spark, wh, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    t = f"{wh.db('p')}.rev_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE TABLE {t} ({REVERSED}) USING parquet")
    write_table(df, t, mode="append", detect_schema=False)
    back = spark.table(t).selectExpr(
        "id", "x", "s",
        "CASE WHEN r IS NULL THEN NULL ELSE named_struct('a', r.a, 'b', r.b) END AS r",
        "transform(l, e -> CASE WHEN e IS NULL THEN NULL ELSE named_struct('k', e.k, 'v', e.v) END) AS l",
    )
    assert same(back, df)


@SETTINGS
@given(rows=tables, seed=st.integers(0, 1000))
def test_fingerprint_ignores_row_order(spark, rows, seed):
    df = spark.createDataFrame(rows, SCHEMA)
    shuffled = spark.createDataFrame(sorted(rows, key=lambda r: hash((repr(r), seed))), SCHEMA).repartition(3)
    a = fidelity.table_fingerprint(df, "t").first()
    b = fidelity.table_fingerprint(shuffled, "t").first()
    assert a == b
