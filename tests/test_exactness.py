"""Names inside maps, list borders in fingerprints, deep schemas and unknown types."""

import json

from pyspark.sql import functions as F

from crossload.functions.types import schema_from_json
from crossload.operators.fidelity import table_fingerprint
from crossload.operators.schema import compatibility_problems, conform_frame
from crossload.plans.catalog import detect_source_schema


def test_structs_inside_maps_match_by_name(spark):
    source = spark.sql("SELECT map('k', named_struct('a', 1, 'b', 2)) AS m")
    target = spark.sql("SELECT map('k', named_struct('b', 0, 'a', 0)) AS m").schema
    value = conform_frame(source, target).first().m["k"]
    assert (value.a, value.b) == (1, 2)


def test_fingerprints_tell_where_a_list_ends(spark):
    one = spark.sql("SELECT array(array(0), array()) AS x")
    other = spark.sql("SELECT array(array(), array(0)) AS x").select(F.col("x").cast(one.schema["x"].dataType))
    assert table_fingerprint(one, "t").collect() != table_fingerprint(other, "t").collect()


def test_fields_are_listed_ten_levels_deep(spark):
    field = {"name": "f10", "type": "INT64", "mode": "NULLABLE"}
    for level in range(9, 0, -1):
        field = {"name": f"f{level}", "type": "RECORD", "mode": "NULLABLE", "fields": [field]}
    catalog = spark.createDataFrame([(1, json.dumps([field]))], "table_uid long, schema_json string")
    rows = {r.depth: r for r in detect_source_schema(catalog).collect()}
    assert len(rows) == 10 and rows[10].spark_type == "bigint" and rows[1].spark_type.endswith("f10:bigint" + ">" * 9)


def test_an_unknown_type_hides_no_other_problem():
    fields = [{"name": "a", "type": "INTERVAL"}, {"name": "b", "type": "STRING"}]
    source = schema_from_json(json.dumps(fields), strict=False)
    target = schema_from_json(json.dumps(fields[:1]), strict=False)
    assert [(p.field_path, p.problem) for p in compatibility_problems(source, target)] == [("b", "missing_in_target")]
