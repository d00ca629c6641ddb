"""Data origins equal a search from every table on its own, in chains and circles of copies."""

from collections import defaultdict

import pytest

from crossload import jobs
from crossload.functions.specs import parse_spec
from crossload.plans.origins import trace_data_origins


def recomputed(copies, locations):
    """The fewest copies from any table of a location to each table, by one search per table."""
    onward = defaultdict(set)
    for s, t in copies:
        if s != t:
            onward[s].add(t)
    found = {}
    for start in list(onward):
        spec = parse_spec(start)
        location = locations.get((spec.project, spec.dataset))
        level, seen, hops = onward[start], set(), 1
        while level:
            for t in level:
                found[t, location] = min(hops, found.get((t, location), hops))
            seen |= level
            level, hops = {n for t in level for n in onward.get(t, ())} - seen, hops + 1
    return sorted(((t, place or "", hops) for (t, place), hops in found.items()))


def result(df):
    return sorted((r.table_ref, r.origin_location or "", r.hops) for r in df.collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_origins_match_a_search_per_table(spark, data_dir, tables):
    d = f"{data_dir}/{tables}"
    done = {r.entry_id for r in spark.read.parquet(f"{d}/copy_events.parquet").filter("state = 'DONE'").collect()}
    copies = [
        (r.source_table, r.target_table) for r in jobs.expand_dataset_copies(spark, d).collect() if r.entry_id in done
    ]
    places = {
        (r.project, r.dataset): r.location and r.location.strip().lower()
        for r in spark.read.parquet(f"{d}/datasets.parquet").collect()
    }
    assert result(jobs.trace_data_origins(spark, d)) == recomputed(copies, places)


def test_chains_circles_and_unknown_locations(spark):
    # Copies made up for the test: a circle of three, a chain out of it, and a copy of a table onto itself.
    pairs = [("p:a.t", "p:b.t"), ("p:b.t", "p:c.t"), ("p:c.t", "p:a.t"), ("p:c.t", "p:d.t"), ("p:d.t", "p:d.t"),
             ("p:gone.t", "p:d.t"), ("p:d.t", "p:e.t"), ("p:e.t", "p:unfinished.t")]
    entries = spark.createDataFrame(
        [(i, 1, i, s, t) for i, (s, t) in enumerate(pairs)], "entry_id long, run_id long, seq_no int, source string, target string"
    )
    events = spark.createDataFrame([(i, "DONE") for i in range(7)] * 2 + [(7, "FAILED")], "entry_id long, state string")
    datasets = spark.createDataFrame(
        [("p", "a", " EU\t"), ("p", "b", "us"), ("p", "c", "eu"), ("p", "d", None)], "project string, dataset string, location string"
    )
    catalog = spark.createDataFrame([], "project string, dataset string, table_name string, table_type string")
    places = {("p", "a"): "eu", ("p", "b"): "us", ("p", "c"): "eu"}
    found = result(trace_data_origins(entries, events, datasets, catalog))
    assert found == recomputed(pairs[:7], places)
    assert ("p:a.t", "eu", 1) in found and ("p:e.t", "", 1) in found and ("p:e.t", "us", 3) in found
