"""Catalog questions asked before moving data between locations.

Jobs over the catalog snapshot (``datasets``, ``catalog_tables``) and the
known locations (``location_roots``): where each dataset lives, what each
location holds, how much a set of copies would move between locations,
which table names clash once case is ignored, and the Spark schema of every
catalog object, field by field.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossload.functions.specs import COPYABLE_TYPES, VIEW_TYPES, norm_location, spec_dataset, spec_project, spec_table
from crossload.functions.types import goes_deeper, schema_from_json, schema_json_type, spark_type_expr
from crossload.operators.schema import compatibility_problems
from crossload.plans.copylist import expand_dataset_copies, plan_target_tables, resolve_copy_options


def _known(roots: DataFrame) -> DataFrame:
    return roots.select(
        norm_location(F.col("location")).alias("location"),
        F.col("root_uri"),
        F.lit(True).alias("_known"),
    ).dropDuplicates(["location"])


def resolve_dataset_locations(datasets: DataFrame, roots: DataFrame) -> DataFrame:
    """Each dataset's normalised location, whether it is known, and its storage root."""
    d = datasets.select("dataset_id", "project", "dataset", norm_location(F.col("location")).alias("location"))
    return d.join(_known(roots), "location", "left").select(
        "dataset_id",
        "project",
        "dataset",
        "location",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        "root_uri",
    )


def location_inventory(datasets: DataFrame, catalog: DataFrame, roots: DataFrame) -> DataFrame:
    """Datasets, tables, views, rows and bytes held in each location."""
    per_ds = catalog.groupBy("dataset_id").agg(
        F.count_if(F.col("table_type").isin(*COPYABLE_TYPES)).alias("n_tables"),
        F.count_if(F.col("table_type").isin(*VIEW_TYPES)).alias("n_views"),
        F.sum("num_rows").alias("rows"),
        F.sum("num_bytes").alias("bytes"),
    )
    d = datasets.select("dataset_id", norm_location(F.col("location")).alias("location")).join(
        per_ds, "dataset_id", "left"
    )
    agg = d.groupBy("location").agg(
        F.countDistinct("dataset_id").alias("n_datasets"),
        F.coalesce(F.sum("n_tables"), F.lit(0)).cast("bigint").alias("n_tables"),
        F.coalesce(F.sum("n_views"), F.lit(0)).cast("bigint").alias("n_views"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )
    return agg.join(_known(roots).select("location", "_known"), "location", "left").select(
        "location",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        "n_datasets",
        "n_tables",
        "n_views",
        "total_rows",
        "total_bytes",
    )


def with_route(copies: DataFrame, datasets: DataFrame, source: str, target: str) -> DataFrame:
    """``copies`` with the source_location and target_location of the names in two of its columns.

    A target dataset that does not exist yet will lie where the column
    target_dataset_location says. An existing one stays where it is, even if
    that is not recorded.
    """
    ds = datasets.select("project", "dataset", norm_location(F.col("location")).alias("loc")).dropDuplicates(
        ["project", "dataset"]
    )
    sources = ds.withColumnsRenamed({"project": "_sp", "dataset": "_sd", "loc": "source_location"})
    targets = ds.withColumnsRenamed({"project": "_tp", "dataset": "_td", "loc": "_t_loc"}).withColumn("_exists", F.lit(True))
    named = copies.withColumns(
        {
            "_sp": spec_project(F.col(source)),
            "_sd": spec_dataset(F.col(source)),
            "_tp": spec_project(F.col(target)),
            "_td": spec_dataset(F.col(target)),
        }
    )
    target_location = F.when(F.col("_exists"), F.col("_t_loc")).otherwise(norm_location(F.col("target_dataset_location")))
    return (
        named.join(sources, ["_sp", "_sd"], "left")
        .join(targets, ["_tp", "_td"], "left")
        .withColumn("target_location", target_location)
        .drop("_sp", "_sd", "_tp", "_td", "_t_loc", "_exists")
    )


def copy_volume_by_route(entries: DataFrame, defaults: DataFrame, datasets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Copies, rows and bytes that all submitted copies would move per location pair."""
    opts = resolve_copy_options(entries, defaults).select("entry_id", "target_dataset_location")
    copies = expand_dataset_copies(entries, datasets, catalog).join(opts, "entry_id")
    sizes = catalog.select(
        F.col("project").alias("sp"),
        F.col("dataset").alias("sd"),
        F.col("table_name").alias("st"),
        "num_rows",
        "num_bytes",
    ).dropDuplicates(["sp", "sd", "st"])
    c = with_route(copies, datasets, "source_table", "target_table").select(
        "source_location",
        "target_location",
        spec_project(F.col("source_table")).alias("sp"),
        spec_dataset(F.col("source_table")).alias("sd"),
        spec_table(F.col("source_table")).alias("st"),
    )
    c = c.join(sizes, ["sp", "sd", "st"], "left")
    unknown = F.col("num_bytes").isNull()
    return (
        c.groupBy("source_location", "target_location")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_if(unknown).alias("n_unknown_size"),
            F.coalesce(F.sum(F.when(~unknown, F.col("num_rows"))), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum(F.when(~unknown, F.col("num_bytes"))), F.lit(0)).cast("bigint").alias("total_bytes"),
        )
    )


def case_collision_tables(catalog: DataFrame) -> DataFrame:
    """Objects of one dataset whose names are equal once letter case is ignored."""
    return (
        catalog.groupBy("project", "dataset", F.lower("table_name").alias("name_lower"))
        .agg(
            F.array_sort(F.collect_set("table_name")).alias("names"),
            F.count(F.lit(1)).alias("n_objects"),
        )
        .filter(F.col("n_objects") > 1)
    )


def _field_rows(field: Column, path: Column, ordinal: Column, depth: int, deepest: int) -> Column:
    """Rows (as an array of structs) for one parsed field and all of its sub-fields."""
    remaining = deepest - depth + 1
    me = F.array(
        F.struct(
            path.alias("field_path"),
            ordinal.cast("int").alias("ordinal"),
            F.lit(depth).cast("int").alias("depth"),
            field["type"].alias("warehouse_type"),
            field["mode"].alias("mode"),
            spark_type_expr(field, remaining).alias("spark_type"),
        )
    )
    if remaining <= 1:
        return me
    below = F.flatten(
        F.transform(
            F.coalesce(field["fields"], F.array()),
            lambda c, i: _field_rows(c, F.concat(path, F.lit("."), c["name"]), i + 1, depth + 1, deepest),
        )
    )
    return F.concat(me, below)


def detect_source_schema(catalog: DataFrame) -> DataFrame:
    """Every field of every catalog object at any depth, with its Spark type.

    Each schema is parsed once and all its fields, at every depth, come out
    of one explode, with no shuffle. How deep the schemas nest is looked up first.
    """
    schemas = catalog.filter(F.col("schema_json").isNotNull())
    deepest, parsed = 4, None
    while parsed is None or not parsed.filter(goes_deeper(F.col("fields"), deepest)).isEmpty():
        deepest += 0 if parsed is None else 4
        parsed = schemas.select("table_uid", F.from_json("schema_json", schema_json_type(deepest)).alias("fields"))
    rows = F.flatten(
        F.transform(F.coalesce(F.col("fields"), F.array()), lambda f, i: _field_rows(f, f["name"], i + 1, 1, deepest))
    )
    return parsed.select("table_uid", F.explode(rows).alias("r")).select(
        "table_uid", "r.field_path", "r.ordinal", "r.depth", "r.warehouse_type", "r.mode", "r.spark_type"
    )


_PROBLEMS = T.ArrayType(
    T.StructType([T.StructField("field_path", T.StringType()), T.StructField("problem", T.StringType())])
)


@F.pandas_udf(_PROBLEMS)
def _schema_problems(src: pd.Series, tgt: pd.Series) -> pd.Series:
    # Two JSON schemas per copy: parsed and compared field by field by the
    # same rules the writer enforces.
    out = []
    for s, t in zip(src, tgt):
        found = compatibility_problems(schema_from_json(s, strict=False), schema_from_json(t, strict=False))
        out.append([{"field_path": p.field_path, "problem": p.problem} for p in found if p.problem != "ambiguous_name"])
    return pd.Series(out)


def check_schema_compatibility(
    entries: DataFrame, defaults: DataFrame, datasets: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Source fields a kept target schema cannot take by name without loss."""
    keep = plan_target_tables(entries, defaults, datasets, catalog).filter(
        F.col("action").isin("append_keep_schema", "replace_rows_keep_schema")
    )
    schemas = catalog.filter(F.col("schema_json").isNotNull()).select("project", "dataset", "table_name", "schema_json")
    src = schemas.select(
        F.col("project").alias("sp"), F.col("dataset").alias("sd"), F.col("table_name").alias("st"),
        F.col("schema_json").alias("src_json"),
    ).dropDuplicates(["sp", "sd", "st"])
    tgt = schemas.select(
        F.col("project").alias("tp"), F.col("dataset").alias("td"), F.col("table_name").alias("tt"),
        F.col("schema_json").alias("tgt_json"),
    ).dropDuplicates(["tp", "td", "tt"])
    c = keep.select(
        "entry_id",
        "source_table",
        spec_project(F.col("source_table")).alias("sp"),
        spec_dataset(F.col("source_table")).alias("sd"),
        spec_table(F.col("source_table")).alias("st"),
        spec_project(F.col("target_table")).alias("tp"),
        spec_dataset(F.col("target_table")).alias("td"),
        spec_table(F.col("target_table")).alias("tt"),
    )
    c = c.join(src, ["sp", "sd", "st"]).join(tgt, ["tp", "td", "tt"])
    return c.select(
        "entry_id", "source_table", F.explode(_schema_problems("src_json", "tgt_json")).alias("p")
    ).select("entry_id", "source_table", "p.field_path", "p.problem")
