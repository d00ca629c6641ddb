"""Planning queries without a SQL definition, against plain-Python recomputations."""

import json
import math

import pyarrow.parquet as pq
import pytest

from crossload import jobs
from crossload.functions.specs import parse_spec

SCALAR = {
    "STRING": "string", "TIME": "string", "GEOGRAPHY": "string", "JSON": "string", "BIGNUMERIC": "string",
    "INT64": "bigint", "INTEGER": "bigint", "FLOAT64": "double", "FLOAT": "double", "NUMERIC": "decimal(38,9)",
    "BOOLEAN": "boolean", "BOOL": "boolean", "BYTES": "binary", "DATE": "date", "DATETIME": "timestamp_ntz",
    "TIMESTAMP": "timestamp",
}


def _type(f):
    kind = (f.get("type") or "").upper()
    if kind in ("RECORD", "STRUCT"):
        t = "struct<" + ",".join(f"{c['name']}:{_type(c)}" for c in f.get("fields") or []) + ">"
    else:
        t = SCALAR.get(kind)
    if t is not None and (f.get("mode") or "").upper() == "REPEATED":
        t = f"array<{t}>"
    return t


def _walk(fields, prefix, depth, out, uid):
    for i, f in enumerate(fields, 1):
        path = f"{prefix}.{f['name']}" if prefix else f["name"]
        out.append((uid, path, i, depth, f.get("type"), f.get("mode"), _type(f)))
        _walk(f.get("fields") or [], path, depth + 1, out, uid)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_detect_source_schema(spark, data_dir, tables):
    d = f"{data_dir}/{tables}"
    expected = []
    for r in pq.read_table(f"{d}/catalog_tables.parquet", columns=["table_uid", "schema_json"]).to_pylist():
        if r["schema_json"] is not None:
            _walk(json.loads(r["schema_json"]), "", 1, expected, r["table_uid"])
    got = [tuple(r) for r in jobs.detect_source_schema(spark, d).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def _waves(copies):
    out = {}
    for run in {c["run_id"] for c in copies}:
        rows = sorted((c for c in copies if c["run_id"] == run), key=lambda c: (c["seq_no"], c["source_table"]))
        done = []
        for b in rows:
            s, t = b["source_table"].lower(), b["target_table"].lower()
            deps = [
                w for (a_s, a_t, w) in done
                if a_t == t or a_t == s or a_s == t
            ]
            w = 1 + max(deps, default=0)
            done.append((s, t, w))
            out[(b["entry_id"], b["source_table"])] = w
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_schedule_copy_waves(spark, data_dir, tables):
    d = f"{data_dir}/{tables}"
    copies = [r.asDict() for r in jobs.expand_dataset_copies(spark, d).collect()]
    expected = _waves(copies)
    got = {(r.entry_id, r.source_table): r.wave for r in jobs.schedule_copy_waves(spark, d).collect()}
    assert got == expected


def _fits(src, tgt, path, out):
    by = {}
    for f in tgt:
        by.setdefault(f["name"].lower(), f)
    for f in src:
        p = f"{path}.{f['name']}" if path else f["name"]
        m = by.get(f["name"].lower())
        if m is None:
            out.append((p, "missing_in_target"))
            continue
        rec = lambda x: (x.get("type") or "").upper() in ("RECORD", "STRUCT")
        rep = lambda x: (x.get("mode") or "").upper() == "REPEATED"
        if rec(f) and rec(m) and rep(f) == rep(m):
            _fits(f.get("fields") or [], m.get("fields") or [], p, out)
        elif _type(f) != _type(m) and (_type(f), _type(m)) not in {
            ("bigint", "decimal(38,9)"), ("date", "timestamp_ntz")
        }:
            out.append((p, "lossy_type"))


def test_check_schema_compatibility(spark, sf):
    keep = [
        r for r in jobs.plan_target_tables(spark, sf).collect()
        if r.action in ("append_keep_schema", "replace_rows_keep_schema")
    ]
    cat = {}
    for r in pq.read_table(f"{sf}/catalog_tables.parquet").to_pylist():
        cat.setdefault((r["project"], r["dataset"], r["table_name"]), r["schema_json"])
    expected = set()
    for r in keep:
        s, t = parse_spec(r.source_table), parse_spec(r.target_table)
        sj, tj = cat.get((s.project, s.dataset, s.table)), cat.get((t.project, t.dataset, t.table))
        if sj is None or tj is None:
            continue
        out = []
        _fits(json.loads(sj), json.loads(tj), "", out)
        expected |= {(r.entry_id, r.source_table, p, k) for p, k in out}
    got = {tuple(r) for r in jobs.check_schema_compatibility(spark, sf).collect()}
    assert got == expected and got


def test_duration_percentiles_rank_condition(spark, sf):
    import datetime as dt

    ev = pq.read_table(f"{sf}/copy_events.parquet").to_pylist()
    seen, att = set(), {}
    for e in ev:
        if e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        a = att.setdefault((e["entry_id"], e["attempt"]), {})
        if e["state"] in ("SUBMITTED", "DONE"):
            a[e["state"]] = min(a.get(e["state"], e["event_time"]), e["event_time"])
    months = {}
    for a in att.values():
        if "SUBMITTED" in a and "DONE" in a:
            d = (a["DONE"] - a["SUBMITTED"]) / dt.timedelta(microseconds=1) / 1e6
            months.setdefault(a["SUBMITTED"].astimezone(dt.timezone.utc).strftime("%Y-%m"), []).append(d)
    got = {r.month: r for r in jobs.copy_duration_percentiles(spark, sf).collect()}
    assert set(got) == set(months)
    for m, ds in months.items():
        ds.sort()
        n = len(ds)
        assert got[m].n == n
        for q, v in ((0.5, got[m].p50_s), (0.9, got[m].p90_s), (0.99, got[m].p99_s)):
            ranks = [i + 1 for i, x in enumerate(ds) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)
