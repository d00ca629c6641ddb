"""Warehouse column types and their Spark equivalents.

Catalog schemas arrive as JSON lists of fields ``{name, type, mode,
description?, fields?}`` in the warehouse's spelling (``INT64`` and
``INTEGER``, ``RECORD`` and ``STRUCT``; modes ``NULLABLE``, ``REQUIRED``,
``REPEATED``). ``spark_type_expr`` turns one parsed field into its Spark type
name as a column expression, so the whole catalog is read in parallel;
``schema_from_json`` is the same mapping in Python, for building a table
from a schema on the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Warehouse scalar type name (upper case) -> Spark type name.
SCALAR_TYPES = {
    "STRING": "string",
    "TIME": "string",
    "GEOGRAPHY": "string",
    "JSON": "string",
    "BIGNUMERIC": "string",
    "INT64": "bigint",
    "INTEGER": "bigint",
    "FLOAT64": "double",
    "FLOAT": "double",
    "NUMERIC": "decimal(38,9)",
    "BOOLEAN": "boolean",
    "BOOL": "boolean",
    "BYTES": "binary",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "TIMESTAMP": "timestamp",
}
RECORD_TYPES = ("RECORD", "STRUCT")

# Spark type name -> type object, for building schemas without a session.
_TYPE_OBJECTS = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "decimal(38,9)": T.DecimalType(38, 9),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}



class UnknownType(T.AtomicType):
    """A warehouse type without a Spark equivalent; it is only compatible with itself."""

    def __init__(self, name: str):
        self.name = name

    def simpleString(self) -> str:
        return self.name


def field_schema(depth: int) -> str:
    """DDL of one JSON field with ``depth`` levels of sub-fields; what lies deeper stays text."""
    base = "name STRING, type STRING, mode STRING"
    if depth <= 1:
        return f"STRUCT<{base}, fields: STRING>"
    return f"STRUCT<{base}, fields: ARRAY<{field_schema(depth - 1)}>>"


def schema_json_type(depth: int) -> str:
    return f"ARRAY<{field_schema(depth)}>"


def goes_deeper(fields: Column, depth: int) -> Column:
    """Whether any of the fields, parsed to ``depth`` levels, has text left unparsed."""
    if depth <= 1:
        return F.exists(fields, lambda f: f["fields"].rlike("[{]"))
    return F.exists(fields, lambda f: F.coalesce(goes_deeper(f["fields"], depth - 1), F.lit(False)))


def _scalar_expr(type_name: Column) -> Column:
    up = F.upper(type_name)
    expr = F.lit(None).cast("string")
    for wh, sp in reversed(list(SCALAR_TYPES.items())):
        expr = F.when(up == wh, F.lit(sp)).otherwise(expr)
    return expr


def spark_type_expr(field: Column, depth: int) -> Column:
    """Spark type name of a parsed field, e.g. ``array<struct<a:bigint,b:string>>``."""
    up = F.upper(field["type"])
    if depth > 1:
        inner = F.concat(
            F.lit("struct<"),
            F.array_join(
                F.transform(
                    F.coalesce(field["fields"], F.array()),
                    lambda f: F.concat(f["name"], F.lit(":"), spark_type_expr(f, depth - 1)),
                ),
                ",",
            ),
            F.lit(">"),
        )
        base = F.when(up.isin(*RECORD_TYPES), inner).otherwise(_scalar_expr(field["type"]))
    else:
        base = F.when(up.isin(*RECORD_TYPES), F.lit("struct<>")).otherwise(_scalar_expr(field["type"]))
    repeated = F.coalesce(F.upper(field["mode"]) == "REPEATED", F.lit(False))
    # The nested part stands here once: twice would double the expression at each level.
    return F.concat(F.when(repeated, "array<").otherwise(""), base, F.when(repeated, ">").otherwise(""))


def _python_type(field: dict, strict: bool) -> T.DataType:
    kind = (field.get("type") or "").upper()
    if kind in RECORD_TYPES:
        dt: T.DataType = T.StructType(
            [T.StructField(f["name"], _python_type(f, strict), True) for f in field.get("fields") or []]
        )
    elif kind in SCALAR_TYPES:
        dt = _TYPE_OBJECTS[SCALAR_TYPES[kind]]
    elif strict:
        raise ValueError(f"unknown warehouse type {field.get('type')!r}")
    else:
        dt = UnknownType(kind)
    if (field.get("mode") or "").upper() == "REPEATED":
        dt = T.ArrayType(dt, True)
    return dt


def schema_from_json(text: str, strict: bool = True) -> T.StructType:
    """Spark schema of a warehouse JSON schema, all nested fields included.

    A type without a Spark equivalent is an error, or if not strict a type of
    its own that schemas can be compared by.
    """
    return T.StructType([T.StructField(f["name"], _python_type(f, strict), True) for f in json.loads(text)])
