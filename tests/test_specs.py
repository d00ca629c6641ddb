"""Name parsing: the Spark column functions and their Python twin agree on every name."""

from pyspark.sql import functions as F

from crossload.functions.specs import is_table_spec, parse_spec, spec_dataset, spec_project, spec_table, spec_target_dataset
from crossload.warehouse import Locations, spark_database, spark_name

EDGE = ["p:d", "p:d.t", "p:d.t.x", " p : d . t ", ":d.t", "p:", "p:.t", "d.t", "d", "", "a:b:c.d", "ü-x:Dä.Tä"]


def test_column_functions_match_python(spark, data_dir):
    entries = spark.read.parquet(f"{data_dir}/odd/copy_entries.parquet")
    names = {r.n for r in entries.select(F.explode(F.array("source", "target")).alias("n")).collect() if r.n is not None}
    names |= set(EDGE)
    df = spark.createDataFrame([(n,) for n in sorted(names)], "n string")
    c = F.col("n")
    got = df.select("n", spec_project(c), spec_dataset(c), spec_table(c), is_table_spec(c), spec_target_dataset(c)).collect()
    for n, project, dataset, table, is_table, target_dataset in got:
        p = parse_spec(n)
        assert (project, dataset, table, is_table) == (p.project, p.dataset, p.table, p.is_table), n
        assert target_dataset == (p.dataset_spec if p.is_table else n), n


def test_spark_names_are_distinct_for_distinct_warehouse_names():
    names = ["p:d.t", "p:d.T", "p:D.t", "P:d.t", "p-x:d.t", "p_x:d.t", "p:d.t_1", "p:d.t-1"]
    spark_names = [spark_name(n) for n in names]
    assert len({s.lower() for s in spark_names}) == len(names)
    assert spark_database("p", "d") == "p__d" and spark_name("p:d.t") == "p__d.t"
    assert spark_name("p:d.t", prefix="w1_") == "w1_p__d.t"


def test_location_names_ignore_case_and_spaces():
    assert Locations.normalise(" EU ") == Locations.normalise("eu") == "eu"
    assert Locations.normalise(None) is None
