"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "location_roots",
    "datasets",
    "catalog_tables",
    "copy_defaults",
    "copy_entries",
    "copy_events",
    "table_partitions",
    "series_definitions",
    "indicator_values",
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)


def duck(tables_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def canon(v):
    """A hashable, comparable spelling of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return canon(float(v))
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else str(v)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "NaN"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        return tuple((k, canon(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=False) for r in df.collect()]


def multiset(rows: list[dict], columns: list[str]) -> Counter:
    return Counter(tuple(canon(r[c]) for c in columns) for r in rows)


def diff(spark_df, duck_rows: list[dict]) -> tuple[Counter, Counter]:
    cols = spark_df.columns
    a = multiset(spark_rows(spark_df), cols)
    b = multiset(duck_rows, cols)
    return a - b, b - a
