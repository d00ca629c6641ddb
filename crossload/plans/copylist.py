"""Planning a copy list before anything is written.

Users submit copy lists as two tables: job-wide settings per run
(``copy_defaults``) and the ordered entries of each run (``copy_entries``).
The catalog is read as two more (``datasets``, ``catalog_tables``). Every
function here is a DataFrame job over those tables, for all runs at once:

* ``resolve_copy_options``: entry value over run value over built-in default.
* ``expand_dataset_copies``: dataset entries become one copy per table.
* ``plan_target_datasets`` / ``plan_target_tables``: what each copy will do.
* ``validate_copy_list``: every reason an entry must be rejected.
* ``dataset_copy_diff``: the effect of a dataset copy, table by table.
* ``schedule_copy_waves``: copies touching one table run in list order.

Catalog lookups are equi-joins on exact names, so Spark chooses broadcast or
shuffle joins from the measured sizes (AQE); nothing is collected.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossload.functions.specs import (
    COPYABLE_TYPES,
    OPTION_COLUMNS,
    OPTION_DEFAULTS,
    VIEW_TYPES,
    WRITE_MODES,
    given,
    is_blank,
    is_table_spec,
    norm_location,
    spec_dataset,
    spec_project,
    spec_table,
    spec_target_dataset,
)

_OPTION_TYPES = {
    "writeDisposition": "string",
    "detectSchema": "string",
    "targetDatasetLocation": "string",
    "numWorkers": "int",
    "maxNumWorkers": "int",
    "workerMachineType": "string",
    "zone": "string",
}


def resolve_copy_options(entries: DataFrame, defaults: DataFrame) -> DataFrame:
    """Each entry's effective options: entry, else run, else built-in default.

    A key listed in ``given_keys`` wins even when its value is NULL (an
    explicit null). Values are passed on exactly as typed.
    """
    run = defaults.select(
        "run_id",
        F.col("given_keys").alias("_run_keys"),
        *[F.col(c).alias(f"_run_{c}") for c in OPTION_COLUMNS.values()],
    )
    e = entries.join(run, "run_id", "left")
    cols = []
    for key, col in OPTION_COLUMNS.items():
        default = F.lit(OPTION_DEFAULTS[key]).cast(_OPTION_TYPES[key])
        cols.append(
            F.when(given(F.col("given_keys"), key), F.col(col).cast(_OPTION_TYPES[key]))
            .when(given(F.col("_run_keys"), key), F.col(f"_run_{col}").cast(_OPTION_TYPES[key]))
            .otherwise(default)
            .alias(col)
        )
    return e.select("entry_id", "run_id", "seq_no", *cols)


def _split(df: DataFrame, col: str, prefix: str) -> DataFrame:
    c = F.col(col)
    return df.withColumns(
        {
            f"{prefix}_project": spec_project(c),
            f"{prefix}_dataset": spec_dataset(c),
            f"{prefix}_table": spec_table(c),
            f"{prefix}_is_table": is_table_spec(c),
        }
    )


def _dataset_keys(datasets: DataFrame, prefix: str) -> DataFrame:
    # One row per (project, dataset) even if the snapshot repeats one, so a
    # lookup never multiplies the rows it is joined to. De-duplicating before
    # renaming keeps the plans identical, so Spark computes the lookup once
    # however many roles it plays (source, target) and reuses its exchange.
    keys = datasets.select("project", "dataset", "location").dropDuplicates(["project", "dataset"])
    return keys.select(
        F.col("project").alias(f"{prefix}_project"),
        F.col("dataset").alias(f"{prefix}_dataset"),
        F.col("location").alias(f"{prefix}_ds_location"),
        F.lit(True).alias(f"{prefix}_ds_exists"),
    )


def _object_keys(catalog: DataFrame, prefix: str) -> DataFrame:
    keys = catalog.select("project", "dataset", "table_name").dropDuplicates()
    return keys.select(
        F.col("project").alias(f"{prefix}_project"),
        F.col("dataset").alias(f"{prefix}_dataset"),
        F.col("table_name").alias(f"{prefix}_table"),
        F.lit(True).alias(f"{prefix}_obj_exists"),
    )


def expand_dataset_copies(entries: DataFrame, datasets: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per table copy: table entries as they are, dataset entries per table.

    Views and materialized views are skipped. Entries with a NULL source or
    target, a missing source dataset, or a dataset paired with a table give
    no rows. Repeated entries each give their own rows.
    """
    e = _split(
        entries.filter(F.col("source").isNotNull() & F.col("target").isNotNull()).select(
            "run_id", "entry_id", "seq_no", "source", "target"
        ),
        "source",
        "s",
    )
    tables = e.filter("s_is_table").select(
        "run_id",
        "entry_id",
        "seq_no",
        F.col("source").alias("source_table"),
        F.col("target").alias("target_table"),
        F.lit(False).alias("from_dataset"),
    )
    objects = catalog.filter(F.col("table_type").isin(*COPYABLE_TYPES)).select(
        F.col("project").alias("s_project"), F.col("dataset").alias("s_dataset"), "table_name"
    )
    ds = (
        e.filter(~F.col("s_is_table") & ~is_table_spec(F.col("target")))
        .join(_dataset_keys(datasets, "s").select("s_project", "s_dataset"), ["s_project", "s_dataset"])
        .join(objects, ["s_project", "s_dataset"])
        .select(
            "run_id",
            "entry_id",
            "seq_no",
            F.concat(F.col("source"), F.lit("."), F.col("table_name")).alias("source_table"),
            F.concat(F.col("target"), F.lit("."), F.col("table_name")).alias("target_table"),
            F.lit(True).alias("from_dataset"),
        )
    )
    return tables.unionByName(ds)


def _target_dataset_rows(entries: DataFrame, defaults: DataFrame, opts: DataFrame | None = None) -> DataFrame:
    """Entries with a target, their target dataset and normalised location option."""
    if opts is None:
        opts = resolve_copy_options(entries, defaults)
    opts = opts.select("entry_id", "write_disposition", "detect_schema", "target_dataset_location")
    return (
        entries.filter(F.col("target").isNotNull())
        .select("run_id", "entry_id", "seq_no", "source", "target")
        .join(opts, "entry_id")
        .withColumns(
            {
                "target_dataset": spec_target_dataset(F.col("target")),
                "t_project": spec_project(F.col("target")),
                "t_dataset": spec_dataset(F.col("target")),
                "loc": norm_location(F.col("target_dataset_location")),
            }
        )
    )


def plan_target_datasets(
    entries: DataFrame, defaults: DataFrame, datasets: DataFrame, roots: DataFrame
) -> DataFrame:
    """Per run and target dataset: use it, create it in a location, or stop."""
    rows = _target_dataset_rows(entries, defaults)
    per = rows.groupBy("run_id", "target_dataset", "t_project", "t_dataset").agg(
        F.countDistinct("loc").alias("n_locs"), F.min("loc").alias("one_loc")
    )
    known = roots.select(norm_location(F.col("location")).alias("one_loc"), F.lit(True).alias("known"))
    ds = _dataset_keys(datasets, "t")
    p = per.join(ds, ["t_project", "t_dataset"], "left").join(known, "one_loc", "left")
    exists = F.coalesce(F.col("t_ds_exists"), F.lit(False))
    action = (
        F.when(exists & (F.col("n_locs") == 0), "use")
        .when(exists, "error_exists")
        .when(F.col("n_locs") == 0, "error_missing")
        .when(F.col("n_locs") > 1, "error_two_locations")
        .when(F.col("known").isNull(), "error_unknown_location")
        .otherwise("create")
    )
    location = F.when(exists, norm_location(F.col("t_ds_location"))).when(F.col("n_locs") == 1, F.col("one_loc"))
    return p.select("run_id", "target_dataset", action.alias("action"), location.alias("location"))


def _copies_with_options(entries: DataFrame, defaults: DataFrame, datasets: DataFrame, catalog: DataFrame) -> DataFrame:
    opts = resolve_copy_options(entries, defaults).select("entry_id", "write_disposition", "detect_schema")
    return expand_dataset_copies(entries, datasets, catalog).join(opts, "entry_id")


def plan_target_tables(entries: DataFrame, defaults: DataFrame, datasets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per table copy: create, replace or append to the target, or stop."""
    c = _copies_with_options(entries, defaults, datasets, catalog)
    c = c.filter(F.col("write_disposition").isin(*WRITE_MODES) & F.lower("detect_schema").isin("true", "false"))
    c = _split(c, "target_table", "t").join(_object_keys(catalog, "t"), ["t_project", "t_dataset", "t_table"], "left")
    exists = F.coalesce(F.col("t_obj_exists"), F.lit(False))
    detect = F.lower("detect_schema") == "true"
    mode = F.col("write_disposition")
    action = (
        F.when(detect & ~exists, "create")
        .when(detect & (mode == "truncate"), "replace_rows_and_schema")
        .when(mode == "append", F.when(exists, "append_keep_schema").otherwise("error_missing_table"))
        .when(exists, "replace_rows_keep_schema")
        .otherwise("error_missing_table")
    )
    return c.select(
        "entry_id",
        "source_table",
        "target_table",
        mode.alias("mode"),
        detect.alias("detect_schema"),
        action.alias("action"),
    )


def validate_copy_list(
    entries: DataFrame, defaults: DataFrame, datasets: DataFrame, catalog: DataFrame, roots: DataFrame
) -> DataFrame:
    """One row per entry with every reason to reject it (sorted codes) and ``valid``."""
    resolved = resolve_copy_options(entries, defaults)
    opts = resolved.select("entry_id", "write_disposition", "detect_schema", "target_dataset_location")
    known = roots.select(norm_location(F.col("location")).alias("loc"), F.lit(True).alias("loc_known"))
    e = entries.select("run_id", "entry_id", "source", "target").join(opts, "entry_id")
    e = e.withColumn("loc", norm_location(F.col("target_dataset_location"))).join(known, "loc", "left")
    e = _split(_split(e, "source", "s"), "target", "t")
    e = e.join(_dataset_keys(datasets, "s"), ["s_project", "s_dataset"], "left")
    e = e.join(_object_keys(catalog, "s"), ["s_project", "s_dataset", "s_table"], "left")
    e = e.join(_dataset_keys(datasets, "t"), ["t_project", "t_dataset"], "left")
    e = e.join(_object_keys(catalog, "t"), ["t_project", "t_dataset", "t_table"], "left")

    # Dataset entries with detect_schema false need every copyable source table in the target.
    tables = catalog.filter(F.col("table_type").isin(*COPYABLE_TYPES)).select(
        F.col("project").alias("s_project"), F.col("dataset").alias("s_dataset"), "table_name"
    )
    tgt_objects = _object_keys(catalog, "t").select(
        "t_project", "t_dataset", F.col("t_table").alias("table_name"), F.col("t_obj_exists").alias("present")
    )
    ds_missing = (
        e.filter(
            ~F.col("s_is_table")
            & ~F.col("t_is_table")
            & (F.lower("detect_schema") == "false")
            & ~is_blank(F.col("source"))
            & ~is_blank(F.col("target"))
        )
        .select("entry_id", "s_project", "s_dataset", "t_project", "t_dataset")
        .join(tables, ["s_project", "s_dataset"])
        .join(tgt_objects, ["t_project", "t_dataset", "table_name"], "left")
        .groupBy("entry_id")
        .agg(F.max(F.col("present").isNull()).alias("ds_target_missing"))
    )
    e = e.join(ds_missing, "entry_id", "left")

    two = (
        _target_dataset_rows(entries, defaults, resolved)
        .join(_dataset_keys(datasets, "t").select("t_project", "t_dataset", "t_ds_exists"), ["t_project", "t_dataset"], "left")
        .filter(F.col("t_ds_exists").isNull())
        .groupBy("run_id", "target_dataset")
        .agg((F.countDistinct("loc") > 1).alias("two_locations"))
        .filter("two_locations")
    )
    e = e.withColumn("target_dataset", spec_target_dataset(F.col("target"))).join(
        two, ["run_id", "target_dataset"], "left"
    )

    has_src = ~is_blank(F.col("source"))
    has_tgt = ~is_blank(F.col("target"))
    both = has_src & has_tgt
    src_exists = F.when(F.col("s_is_table"), F.col("s_obj_exists").isNotNull()).otherwise(
        F.col("s_ds_exists").isNotNull()
    )
    tgt_ds_exists = F.col("t_ds_exists").isNotNull()
    loc_set = F.col("target_dataset_location").isNotNull()
    detect_false = F.lower("detect_schema") == "false"
    tbl_missing = F.when(
        F.col("t_is_table"), F.col("t_obj_exists").isNull()
    ).otherwise(F.coalesce(F.col("ds_target_missing"), F.lit(False)))
    checks: list[tuple[str, Column]] = [
        ("missing_source", ~has_src),
        ("missing_target", ~has_tgt),
        ("bad_mode", ~F.coalesce(F.col("write_disposition").isin(*WRITE_MODES), F.lit(False))),
        ("bad_detect_schema", ~F.coalesce(F.lower("detect_schema").isin("true", "false"), F.lit(False))),
        ("unknown_location", loc_set & F.col("loc_known").isNull()),
        ("same_source_target", both & (F.col("source") == F.col("target"))),
        ("kind_mismatch", both & (F.col("s_is_table") != F.col("t_is_table"))),
        ("source_not_found", has_src & ~src_exists),
        ("target_dataset_missing", has_tgt & ~tgt_ds_exists & ~loc_set),
        ("target_dataset_exists", has_tgt & tgt_ds_exists & loc_set),
        ("target_table_missing", both & detect_false & tbl_missing),
        ("two_locations", has_tgt & F.coalesce(F.col("two_locations"), F.lit(False))),
    ]
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks])
    )
    return e.select(
        "run_id",
        "entry_id",
        (F.size(reasons) == 0).alias("valid"),
        F.array_sort(reasons).alias("reasons"),
    )


def dataset_copy_diff(entries: DataFrame, defaults: DataFrame, datasets: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each dataset entry, what happens to every table of source and target."""
    opts = resolve_copy_options(entries, defaults).select("entry_id", "write_disposition")
    e = _split(
        _split(
            entries.filter(F.col("source").isNotNull() & F.col("target").isNotNull()).select(
                "run_id", "entry_id", "source", "target"
            ),
            "source",
            "s",
        ),
        "target",
        "t",
    ).filter(~F.col("s_is_table") & ~F.col("t_is_table"))
    e = e.join(_dataset_keys(datasets, "s").select("s_project", "s_dataset"), ["s_project", "s_dataset"]).join(
        opts, "entry_id"
    )
    objs = catalog.select("project", "dataset", "table_name", "table_type")
    src = e.join(
        objs.withColumnsRenamed({"project": "s_project", "dataset": "s_dataset", "table_type": "src_type"}),
        ["s_project", "s_dataset"],
    ).select("run_id", "entry_id", "table_name", "src_type", "write_disposition")
    tgt = e.join(
        objs.withColumnsRenamed({"project": "t_project", "dataset": "t_dataset"}).select(
            "t_project", "t_dataset", "table_name", F.lit(True).alias("in_target")
        ),
        ["t_project", "t_dataset"],
    ).select("run_id", "entry_id", "table_name", "in_target").dropDuplicates(["entry_id", "table_name"])
    both = src.join(tgt, ["run_id", "entry_id", "table_name"], "full")
    in_target = F.coalesce(F.col("in_target"), F.lit(False))
    mode = F.col("write_disposition")
    status = (
        F.when(F.col("src_type").isNull(), "untouched")
        .when(F.col("src_type").isin(*VIEW_TYPES), "skipped_view")
        .when(~F.coalesce(mode.isin(*WRITE_MODES), F.lit(False)), "invalid_mode")
        .when(~in_target, "new")
        .when(mode == "truncate", "replaced")
        .otherwise("appended")
    )
    return both.select("run_id", "entry_id", "table_name", status.alias("status"))


def _waves(pdf: pd.DataFrame) -> pd.DataFrame:
    # One run, its copies in list order: a copy waits for earlier copies that
    # write its target, write its source, or read its target.
    pdf = pdf.sort_values(["seq_no", "source_table"], kind="stable")
    wrote: dict[str, int] = {}
    read: dict[str, int] = {}
    waves = []
    for s, t in zip(pdf["source_table"].str.lower(), pdf["target_table"].str.lower()):
        w = 1 + max(wrote.get(t, 0), wrote.get(s, 0), read.get(t, 0))
        waves.append(w)
        wrote[t] = max(wrote.get(t, 0), w)
        read[s] = max(read.get(s, 0), w)
    out = pdf[["run_id", "entry_id", "source_table", "target_table"]].copy()
    out["wave"] = pd.Series(waves, index=pdf.index, dtype="int32")
    return out


def schedule_copy_waves(entries: DataFrame, datasets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Wave number of each table copy; copies in one wave touch disjoint tables.

    The wave of a copy depends on every earlier copy of its run, so each run
    is one sequential sweep in list order: a grouped-map task per run, linear
    in the run's copies, with runs spread over the cluster.
    """
    copies = expand_dataset_copies(entries, datasets, catalog).select(
        "run_id", "entry_id", "seq_no", "source_table", "target_table"
    )
    return copies.groupBy("run_id").applyInPandas(
        _waves, "run_id bigint, entry_id bigint, source_table string, target_table string, wave int"
    )
