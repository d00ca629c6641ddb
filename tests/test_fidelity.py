"""Fingerprints, repeats, profiles and multiset differences of tables."""

import pytest
from pyspark.sql import functions as F

from crossload.operators import fidelity

SCHEMA = "id bigint, v double, s string, tags array<string>, p struct<a:int, b:string>, m map<string,int>"


@pytest.fixture
def base(spark):
    rows = [
        (1, 0.0, "a", ["x"], (1, "q"), {"k": 1}),
        (2, float("nan"), "", [], None, None),
        (3, None, None, None, (None, None), {}),
        (3, None, None, None, (None, None), {}),  # repeated row
    ]
    return spark.createDataFrame(rows, SCHEMA)


def fp(df):
    return fidelity.table_fingerprint(df, "t").first()


def variants(spark):
    # Each changes one value of ``base`` in a way plain equality might miss.
    return [
        [(1, -0.0, "a", ["x"], (1, "q"), {"k": 1})],  # -0.0 vs 0.0
        [(2, float("nan"), None, [], None, None)],  # NULL vs empty text
        [(2, float("nan"), "", None, None, None)],  # NULL vs empty list
        [(3, None, None, None, None, {})],  # NULL struct vs struct of NULLs
        [(3, None, None, [None], (None, None), {})],  # list with a NULL element
        [(1, 0.0, "a", ["x"], (1, "q"), {"k": 2})],  # a map value
    ]


def test_fingerprint_ignores_order_and_layout(spark, base):
    shuffled = base.repartition(3).orderBy(F.rand(7))
    assert fp(shuffled) == fp(base)
    assert fp(base.coalesce(1)).n_rows == 4


def test_fingerprint_sees_every_change(spark, base):
    f0 = fp(base)
    assert fp(base.unionAll(base.limit(1))) != f0  # a repeat
    assert fp(base.filter("id <> 2")) != f0  # a drop
    for change in variants(spark):
        key = change[0][0]
        changed = base.filter(F.col("id") != key).unionAll(
            spark.createDataFrame(change, SCHEMA).unionAll(base.filter(F.col("id") == key).limit(0))
        )
        if key == 3:
            changed = changed.unionAll(base.filter("id = 3").limit(1))
        assert fp(changed) != f0, change


def test_duplicates_law(spark, base):
    r = fidelity.count_duplicate_rows(base, "t").first()
    assert (r.n_rows, r.n_distinct_rows, r.n_repeats) == (4, 3, 1)
    r2 = fidelity.count_duplicate_rows(base.unionAll(base), "t").first()
    assert (r2.n_rows, r2.n_distinct_rows) == (8, 3)


def test_negative_zero_is_a_distinct_row(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),)], "v double")
    r = fidelity.count_duplicate_rows(df, "t").first()
    assert (r.n_rows, r.n_distinct_rows) == (4, 3)


def test_verify_copy_fidelity_and_swap_law(spark, base):
    target = base.filter("id <> 1").unionAll(spark.createDataFrame([(1, -0.0, "a", ["x"], (1, "q"), {"k": 1})], SCHEMA))
    target = target.unionAll(base.filter("id = 2"))
    d = {(r.id, r.side): r.n for r in fidelity.verify_copy_fidelity(base.drop("m"), target.drop("m")).collect()}
    assert d == {(1, "source_only"): 1, (1, "target_only"): 1, (2, "target_only"): 1}
    rev = {(r.id, r.side): r.n for r in fidelity.verify_copy_fidelity(target.drop("m"), base.drop("m")).collect()}
    swap = {"source_only": "target_only", "target_only": "source_only"}
    assert rev == {(k[0], swap[k[1]]): v for k, v in d.items()}
    assert fidelity.verify_copy_fidelity(base.drop("m"), base.drop("m").repartition(3)).count() == 0


def test_profile_counts(spark, sf):
    df = spark.read.parquet(f"{sf}/indicator_values.parquet")
    prof = {r.column_name: r for r in fidelity.approx_column_profile(df).collect()}
    assert list(prof) == df.columns
    n = df.count()
    for c in df.columns:
        assert prof[c].n_rows == n
        assert prof[c].n_nulls == df.filter(F.col(f"`{c}`").isNull()).count()
    # distinct counts: exact below 100, within 5% above
    for c in ("value_id", "country_code", "series_code", "year", "is_estimate", "tags", "provenance", "value"):
        key = fidelity.exact_key(F.col(c), df.schema[c].dataType)
        true = df.filter(F.col(c).isNotNull()).select(key.alias("k")).distinct().count()
        got = prof[c].approx_distinct
        if true < 100:
            assert got == true, c
        else:
            assert abs(got - true) <= 0.05 * true, c


def test_partition_diff(spark):
    schema = "k string, v double, t array<string>"
    src = spark.createDataFrame(
        [("a", 1.0, ["x"]), ("a", 2.0, None), ("b", 0.0, []), ("c", 3.0, ["y"]), (None, 4.0, None)], schema
    )
    tgt = spark.createDataFrame(
        [("a", 2.0, None), ("a", 1.0, ["x"]), ("b", -0.0, []), ("d", 5.0, None), (None, 4.0, None), (None, 4.0, None)],
        schema,
    )
    got = {r.k: (r.n_source, r.n_target, r.status) for r in fidelity.partition_diff(src, tgt, ["k"]).collect()}
    assert got == {
        "a": (2, 2, "same"),
        "b": (1, 1, "changed"),  # -0.0 is not 0.0
        "c": (1, 0, "source_only"),
        "d": (0, 1, "target_only"),
        None: (1, 2, "changed"),
    }


def test_fingerprint_ignores_column_order(spark, base):
    reordered = base.select(*reversed(base.columns))
    assert fp(reordered) == fp(base)


def test_profile_diff_flags_changed_columns(spark, sf):
    df = spark.read.parquet(f"{sf}/indicator_values.parquet")
    same = {r.column_name: r.suspect for r in fidelity.profile_diff(df, df.repartition(3)).collect()}
    assert set(same) == set(df.columns) and not any(same.values())
    changed = df.withColumn("footnote", F.lit(None).cast("string")).drop("payload")
    flags = {r.column_name: r.suspect for r in fidelity.profile_diff(df, changed).collect()}
    assert flags["footnote"] and flags["payload"] and not flags["value_id"]
