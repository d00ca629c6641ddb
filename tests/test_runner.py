"""Running copy lists: validate all first, write each target once, composite runs."""

import pytest

from crossload.operators.runner import Copy, CopyRunFailed, check_copies, run_copies, waves
from crossload.operators.write import write_table


@pytest.fixture
def dims(spark, wh, sf):
    db = wh.db("dims", "us")
    for t in ("region", "nation", "supplier"):
        spark.catalog.createTable(f"{db}.{t}", path=f"{sf}/{t}.parquet", source="parquet")
    wh.db("dims_copy", "eu")
    return db


def test_three_entry_list_writes_each_target_once(spark, wh, sf, dims):
    copies = [
        Copy(dims, wh.name("dims_copy")),
        Copy(f"{dims}.nation", f"{wh.name('new_us')}.nation", mode="append", target_location="US"),
        Copy(f"{dims}.nation", f"{wh.name('new_eu')}.nation", mode="append", target_location="EU"),
    ]
    outcomes = run_copies(spark, copies, locations=wh.locations)
    assert [o.status for o in outcomes] == ["copied"] * 5
    counts = {o.target_table: spark.table(o.target_table).count() for o in outcomes}
    n = {t: spark.read.parquet(f"{sf}/{t}.parquet").count() for t in ("region", "nation", "supplier")}
    assert counts == {
        f"{wh.name('dims_copy')}.nation": n["nation"],
        f"{wh.name('dims_copy')}.region": n["region"],
        f"{wh.name('dims_copy')}.supplier": n["supplier"],
        f"{wh.name('new_us')}.nation": n["nation"],
        f"{wh.name('new_eu')}.nation": n["nation"],
    }


def test_invalid_list_writes_nothing_and_reports_every_reason(spark, wh, dims):
    copies = [
        Copy(f"{dims}.nation", f"{wh.name('dims_copy')}.nation"),
        Copy(f"{dims}.nation", f"{wh.name('later')}.nation", mode="merge", detect_schema="yes", target_location="mars"),
        Copy(None, f"{wh.name('dims_copy')}.x"),
        Copy(dims, f"{wh.name('dims_copy')}.t"),
    ]
    outcomes = run_copies(spark, copies, locations=wh.locations)
    assert [o.status for o in outcomes] == ["not_run", "rejected", "rejected", "rejected"]
    assert set(outcomes[1].reasons) == {"bad_mode", "bad_detect_schema", "unknown_location"}
    assert outcomes[2].reasons == ("missing_source",)
    assert "kind_mismatch" in outcomes[3].reasons
    assert not spark.catalog.tableExists(f"{wh.name('dims_copy')}.nation")
    assert not spark.catalog.databaseExists(wh.name("later"))


def test_two_locations_for_one_new_dataset_rejected(spark, wh, dims):
    copies = [
        Copy(f"{dims}.nation", f"{wh.name('n')}.a", target_location="us"),
        Copy(f"{dims}.region", f"{wh.name('n')}.b", target_location="eu"),
    ]
    reasons = check_copies(spark, copies, wh.locations)
    assert all("two_locations" in r for r in reasons)


def test_copies_to_one_target_keep_list_order(spark, wh, dims):
    t = f"{wh.name('dims_copy')}.t"
    copies = [
        Copy(f"{dims}.region", t),
        Copy(f"{dims}.region", t, mode="append"),
        Copy(f"{dims}.region", t, mode="append"),
    ]
    planned = [(c, c.source, c.target) for c in copies]
    assert waves(planned) == [1, 2, 3]
    outcomes = run_copies(spark, copies, locations=wh.locations)
    assert all(o.status == "copied" for o in outcomes)
    assert spark.table(t).count() == 3 * spark.table(f"{dims}.region").count()


def test_composite_stops_at_first_failure_and_keeps_old_rows(spark, wh, dims):
    dst = wh.name("dims_copy")
    write_table(spark.createDataFrame([("old",)], "r_name string"), f"{dst}.region_old")
    # A declared target that cannot take the source: fails at run time.
    spark.sql(f"CREATE TABLE {dst}.narrow (n_nationkey int) USING parquet")
    copies = [
        Copy(f"{dims}.nation", f"{dst}.narrow", detect_schema=False),
        Copy(f"{dims}.region", f"{dst}.narrow2"),
        Copy(f"{dims}.region", f"{dst}.narrow2", mode="append"),
    ]
    with pytest.raises(CopyRunFailed) as err:
        run_copies(spark, copies, locations=wh.locations, composite=True, max_parallel=1)
    statuses = [o.status for o in err.value.outcomes]
    assert statuses[0] == "failed" and statuses[2] == "cancelled"
    assert spark.table(f"{dst}.narrow").count() == 0
    assert spark.table(f"{dst}.region_old").collect() == [("old",)]


def test_independent_run_reports_failure_and_goes_on(spark, wh, dims):
    dst = wh.name("dims_copy")
    spark.sql(f"CREATE TABLE {dst}.narrow (n_nationkey int) USING parquet")
    copies = [Copy(f"{dims}.nation", f"{dst}.narrow", detect_schema=False), Copy(f"{dims}.region", f"{dst}.r")]
    outcomes = run_copies(spark, copies, locations=wh.locations)
    assert [o.status for o in outcomes] == ["failed", "copied"]
    assert "missing_in_target" in outcomes[0].error or "does not fit" in outcomes[0].error


def test_list_defaults_fill_only_unset_options(spark, wh, dims):
    dst = wh.name("dims_copy")
    write_table(spark.table(f"{dims}.region"), f"{dst}.a")
    write_table(spark.table(f"{dims}.region"), f"{dst}.b")
    copies = [Copy(f"{dims}.region", f"{dst}.a"), Copy(f"{dims}.region", f"{dst}.b", mode="truncate")]
    outcomes = run_copies(spark, copies, defaults={"mode": "append"}, locations=wh.locations)
    n = spark.table(f"{dims}.region").count()
    assert [o.copy.mode for o in outcomes] == ["append", "truncate"]
    assert spark.table(f"{dst}.a").count() == 2 * n and spark.table(f"{dst}.b").count() == n


def test_composite_dataset_copy(spark, wh, dims):
    from crossload.operators.copy import copy_dataset

    results = copy_dataset(spark, dims, wh.name("fresh"), target_location="eu", locations=wh.locations, composite=True)
    assert sorted(r.status for r in results) == ["copied"] * 3
