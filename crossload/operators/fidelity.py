"""Is a copy faithful? Multiset comparisons of tables, exact and cheap.

Rows compare as stored: NULL equals NULL, NaN equals NaN, -0.0 differs from
0.0, text compares exactly and nested values field by field and element by
element. Spark's own grouping and joins fold -0.0 into 0.0, so every
comparison goes through ``exact_key``, which spells floating-point values as
their shortest exact text and marks every NULL explicitly at every depth.

* ``verify_copy_fidelity``: rows whose count differs between two tables. One
  aggregation over the union of both sides (a +1/-1 tag), with map-side
  partial aggregation, instead of two aggregations and a join.
* ``table_fingerprint``: row count plus two 64-bit hashes summed over rows;
  order- and layout-independent, computed where the data lies.
* ``count_duplicate_rows``: rows and distinct rows per table.
* ``approx_column_profile``: exact NULL counts and sketch-based distinct
  counts for every column in a single pass.
* ``partition_diff``: which partition values differ between two tables, so
  only those need copying again.
* ``profile_diff``: two column profiles side by side, a cheap first check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.FloatType, T.DoubleType)


def _has_float(dt: T.DataType) -> bool:
    if isinstance(dt, _FLOATS):
        return True
    if isinstance(dt, T.StructType):
        return any(_has_float(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_float(dt.elementType)
    if isinstance(dt, T.MapType):
        return _has_float(dt.keyType) or _has_float(dt.valueType)
    return False


def exact_key(col: Column, dt: T.DataType) -> Column:
    """A value that groups, joins and hashes exactly as the stored value compares.

    Floats become their exact text ("-0.0", "NaN"); structs, lists and maps
    carry a NULL flag or their length at each level, so NULL versus empty and NULL versus a
    struct of NULLs stay apart; maps compare as sorted entry lists.
    """
    if isinstance(dt, _FLOATS):
        return col.cast("string")
    if isinstance(dt, T.StructType):
        return F.struct(
            col.isNull().alias("n"),
            *[exact_key(col.getField(f.name), f.dataType).alias(f"f{i}") for i, f in enumerate(dt.fields)],
        )
    if isinstance(dt, T.ArrayType):
        return F.struct(
            F.size(col).alias("n"),  # a hash of the values alone would not show where a list ends
            F.transform(col, lambda x: exact_key(x, dt.elementType)).alias("v"),
        )
    if isinstance(dt, T.MapType):
        entries = F.array_sort(
            F.transform(
                F.map_entries(col),
                lambda e: F.struct(
                    exact_key(e["key"], dt.keyType).alias("k"), exact_key(e["value"], dt.valueType).alias("v")
                ),
            )
        )
        return F.struct(F.size(col).alias("n"), entries.alias("v"))
    return F.struct(col.isNull().alias("n"), col.alias("v"))


def _needs_key(dt: T.DataType) -> bool:
    return _has_float(dt) or isinstance(dt, T.MapType)


def verify_copy_fidelity(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows whose count differs between ``source`` and ``target`` as multisets.

    Output: the row's columns, ``side`` ('source_only' or 'target_only') and
    ``n``, the absolute count difference. A faithful copy gives no rows.
    """
    target = target.select(*[F.col(f"`{c}`") for c in source.columns])
    tagged = source.withColumn("_s", F.lit(1)).unionByName(target.withColumn("_s", F.lit(-1)))
    keys, carried = [], []
    for f in source.schema.fields:
        c = F.col(f"`{f.name}`")
        if _needs_key(f.dataType):
            keys.append(exact_key(c, f.dataType).alias(f"_k_{f.name}"))
            carried.append(F.first(c).alias(f.name))
        else:
            keys.append(c.alias(f.name))
    grouped = tagged.groupBy(*keys).agg(
        *carried,
        F.sum(F.when(F.col("_s") > 0, 1).otherwise(0)).alias("_n_src"),
        F.sum(F.when(F.col("_s") < 0, 1).otherwise(0)).alias("_n_tgt"),
    )
    diff = F.col("_n_src") - F.col("_n_tgt")
    return grouped.filter(diff != 0).select(
        *[F.col(f"`{c}`") for c in source.columns],
        F.when(diff > 0, "source_only").otherwise("target_only").alias("side"),
        F.abs(diff).cast("bigint").alias("n"),
    )


def row_key(df: DataFrame) -> Column:
    """Exact key of a whole row (see ``exact_key``), columns taken in name order.

    Name order makes the key independent of column order, so a copy whose
    declared table lists the same columns differently still compares equal.
    """
    fields = sorted(df.schema.fields, key=lambda f: (f.name.lower(), f.name))
    return F.struct(*[exact_key(F.col(f"`{f.name}`"), f.dataType).alias(f"c{i}") for i, f in enumerate(fields)])


def table_fingerprint(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, n_rows and an order-insensitive content fingerprint.

    Neither row order, file layout nor column order changes it. Each row hashes to two independent 64-bit values that are summed as
    decimals (no overflow), so equal multisets give equal fingerprints and
    any change gives another one except with negligible probability.
    """
    key = row_key(df)
    h1 = F.xxhash64(key).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), key).cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(h1).alias("a"), F.sum(h2).alias("b"))
    return agg.select(
        F.lit(name).alias("table_name"),
        "n_rows",
        F.concat_ws(
            ":",
            F.col("n_rows").cast("string"),
            F.coalesce(F.col("a"), F.lit(0)).cast("string"),
            F.coalesce(F.col("b"), F.lit(0)).cast("string"),
        ).alias("fingerprint"),
    )


def count_duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, n_rows, n_distinct_rows, n_repeats (rows compared exactly)."""
    per_row = df.groupBy(row_key(df).alias("k")).agg(F.count(F.lit(1)).alias("c"))
    return per_row.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeats"),
    )


def approx_column_profile(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per column: n_rows, n_nulls (exact) and approx_distinct of non-NULL values.

    Distinct values are counted with an HLL sketch of each value's exact-key
    hash (``lg_config_k=14``: about 0.8% standard error; small counts are
    kept exactly in the sketch's list and set modes). All columns are
    profiled in one pass with partial aggregation, so no shuffle grows with
    the table.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append(
            F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(exact_key(c, f.dataType))), lg_config_k).alias(f"h{i}")
        )
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("n_nulls"),
            F.round(F.hll_sketch_estimate(F.col(f"h{i}"))).cast("bigint").alias("approx_distinct"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select("n_rows", F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name", "n_rows", "r.n_nulls", "r.approx_distinct"
    )


def union_reports(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def partition_diff(source: DataFrame, target: DataFrame, by: list[str]) -> DataFrame:
    """Per value of the partition columns ``by``: row counts on both sides and a status.

    status: 'same' (same multiset of rows), 'changed', 'source_only' or
    'target_only'. Each side is one grouped aggregation of row counts and
    two summed 64-bit row hashes (as in ``table_fingerprint``), partially
    aggregated before the shuffle, so a partition holding a large share of
    the rows costs no more than the others; the two sides then meet in a
    join with one row per partition value. Rows compare as in
    ``verify_copy_fidelity``, up to a negligible chance of equal hashes.
    """
    target = target.select(*[F.col(f"`{c}`") for c in source.columns])

    def side(df: DataFrame, tag: str) -> DataFrame:
        key = row_key(df)
        return df.groupBy(*[F.col(f"`{c}`").alias(f"_p{i}") for i, c in enumerate(by)]).agg(
            F.count(F.lit(1)).alias(f"n_{tag}"),
            F.sum(F.xxhash64(key).cast("decimal(38,0)")).alias(f"a_{tag}"),
            F.sum(F.xxhash64(F.lit("second"), key).cast("decimal(38,0)")).alias(f"b_{tag}"),
        )

    s, t = side(source, "source"), side(target, "target")
    cond = [s[f"_p{i}"].eqNullSafe(t[f"_p{i}"]) for i in range(len(by))]
    joined = s.join(t, cond, "full")
    status = (
        F.when(F.col("n_target").isNull(), "source_only")
        .when(F.col("n_source").isNull(), "target_only")
        .when(
            (F.col("n_source") == F.col("n_target"))
            & (F.col("a_source") == F.col("a_target"))
            & (F.col("b_source") == F.col("b_target")),
            "same",
        )
        .otherwise("changed")
    )
    return joined.select(
        *[F.coalesce(s[f"_p{i}"], t[f"_p{i}"]).alias(c) for i, c in enumerate(by)],
        F.coalesce(F.col("n_source"), F.lit(0)).alias("n_source"),
        F.coalesce(F.col("n_target"), F.lit(0)).alias("n_target"),
        status.alias("status"),
    )


def profile_diff(source: DataFrame, target: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Column profiles of a source and its copy side by side, with a ``suspect`` flag.

    Two single-pass profiles (see ``approx_column_profile``) joined on the
    column name, one row per column: a cheap first check before an exact
    ``verify_copy_fidelity``. A column is suspect when its row or NULL counts
    differ, or its distinct estimates differ by more than ``tolerance``
    (relative), or it exists on one side only.
    """
    s = approx_column_profile(source).select(
        "column_name",
        F.col("n_rows").alias("n_rows_source"),
        F.col("n_nulls").alias("n_nulls_source"),
        F.col("approx_distinct").alias("approx_distinct_source"),
    )
    t = approx_column_profile(target).select(
        "column_name",
        F.col("n_rows").alias("n_rows_target"),
        F.col("n_nulls").alias("n_nulls_target"),
        F.col("approx_distinct").alias("approx_distinct_target"),
    )
    j = s.join(t, "column_name", "full")
    a, b = F.col("approx_distinct_source"), F.col("approx_distinct_target")
    suspect = (
        F.col("n_rows_source").isNull()
        | F.col("n_rows_target").isNull()
        | (F.col("n_rows_source") != F.col("n_rows_target"))
        | (F.col("n_nulls_source") != F.col("n_nulls_target"))
        | (F.abs(a - b) > F.lit(tolerance) * F.greatest(a, b))
    )
    return j.withColumn("suspect", F.coalesce(suspect, F.lit(True)))
