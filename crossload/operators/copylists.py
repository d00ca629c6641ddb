"""Run a submitted copy list, and resume one after a stop.

A copy list is a run of ``copy_defaults`` plus its ``copy_entries``, with
warehouse names (``project:dataset[.table]``). ``run_copy_list`` plans the
run with the DataFrame jobs of ``plans.copylist`` (options, validation,
expansion), collects that plan (one run's entries: a bounded, small list)
and executes it with ``operators.runner``, mapping warehouse names to Spark
names with ``warehouse.spark_name``.

``resume_copy_list`` reads earlier attempts from a copy log table, skips the
entries already DONE and the single tables that an unfinished dataset copy got
through, runs the rest as above and appends each attempt's events to the log,
so a second resume finds everything done and writes nothing.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossload.operators.runner import Copy, CopyRunFailed, Outcome, run_copies
from crossload.operators.write import write_table
from crossload.plans import copylist as plan
from crossload.warehouse import Locations, create_dataset, database_exists, spark_name

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


class _Plan:
    """One run's entries, validation, options and table copies, collected."""

    def __init__(self, run_id, entries, defaults, datasets, catalog, roots):
        e = entries.filter(F.col("run_id") == run_id)
        d = defaults.filter(F.col("run_id") == run_id)
        self.entries = sorted(e.select("entry_id", "seq_no", "source", "target").collect(), key=lambda r: (r.seq_no, r.entry_id))
        self.valid = {r.entry_id: list(r.reasons) for r in plan.validate_copy_list(e, d, datasets, catalog, roots).collect()}
        self.options = {r.entry_id: r for r in plan.resolve_copy_options(e, d).collect()}
        copies: dict[int, list] = {}
        for r in plan.expand_dataset_copies(e, datasets, catalog).collect():
            copies.setdefault(r.entry_id, []).append(r)
        for v in copies.values():
            v.sort(key=lambda r: r.source_table)
        self.copies = copies

    def rows(self):
        """(entry row, source_table, target_table) in list order, one per copy or entry."""
        for e in self.entries:
            expanded = self.copies.get(e.entry_id)
            if expanded:
                for c in expanded:
                    yield e, c.source_table, c.target_table
            else:
                yield e, e.source, e.target


def _detect(value: str | None) -> object:
    low = None if value is None else value.lower()
    return {"true": True, "false": False}.get(low, value)


def stored_composite(defaults: DataFrame, run_id: int) -> bool:
    """A copy list's own composite setting: true, yes or 1 in any case, and true where it gives none."""
    stored = defaults.filter(F.col("run_id") == run_id).select("composite").first()
    given = (stored.composite or "").strip().lower() if stored else ""
    return given in ("", "true", "yes", "1")


def run_copy_list(
    spark: SparkSession,
    run_id: int,
    *,
    entries: DataFrame,
    defaults: DataFrame,
    datasets: DataFrame,
    catalog: DataFrame,
    roots: DataFrame,
    locations: Locations,
    composite: bool | None = None,
    done_entries: set[int] | None = None,
    done_copies: Collection[tuple[int, str, str]] = (),
    started: bool = False,
    on_event=None,
    max_parallel: int = 4,
    naming: Callable[[str], str] = spark_name,
) -> DataFrame:
    """Run one copy list end to end and return its report (one row per table copy).

    Status: copied, failed, cancelled (composite only), rejected (the entry
    failed validation), not_run (another entry failed validation) or
    skipped_done (already done, when resuming). ``naming`` maps a warehouse
    name to the Spark name it lives under. With ``composite`` a run-time
    failure cancels the rest and ``CopyRunFailed`` is raised after the report
    is built; it carries the report as ``report``. Left out, ``composite`` is
    the list's own setting.

    When resuming, ``done_copies`` names finished table copies by entry,
    source and target, and ``started`` says that an earlier attempt got as far
    as copying: it had made the list's new datasets, so they may exist.
    """
    p = _Plan(run_id, entries, defaults, datasets, catalog, roots)
    if composite is None:
        composite = stored_composite(defaults, run_id)
    done = done_entries or set()
    out: list[tuple] = []

    def row(e, s, t, status, rows=None):
        mode = p.options[e.entry_id].write_disposition if e.entry_id in p.options else None
        out.append((run_id, e.entry_id, s, t, mode, status, rows))

    if any(p.valid.get(e.entry_id) for e in p.entries):
        for e, s, t in p.rows():
            row(e, s, t, "rejected" if p.valid.get(e.entry_id) else "not_run")
        return spark.createDataFrame(out, REPORT_SCHEMA)

    copies: list[Copy] = []
    keyed: dict[tuple, tuple] = {}
    for e, s, t in p.rows():
        if e.entry_id in done or (e.entry_id, s, t) in done_copies:
            row(e, s, t, "skipped_done")
            continue
        if e.entry_id not in p.copies:
            # A dataset without tables: nothing to copy, but a new target dataset is still made.
            where = p.options[e.entry_id].target_dataset_location
            if where is not None and not database_exists(spark, naming(t)):
                create_dataset(spark, locations, naming(t), where)
            row(e, s, t, "copied", 0)
            if on_event:
                for state in ("SUBMITTED", "DONE"):
                    on_event(Copy(naming(s), naming(t), key=(e.entry_id, s, t)), s, t, state, 0, None)
            continue
        o = p.options[e.entry_id]
        made = started and database_exists(spark, naming(t).split(".")[0])
        c = Copy(
            source=naming(s),
            target=naming(t),
            mode=o.write_disposition,
            detect_schema=_detect(o.detect_schema),
            target_location=None if made else o.target_dataset_location,
            key=(e.entry_id, s, t),
        )
        copies.append(c)
        keyed[c.key] = (e, s, t)

    failure = None
    outcomes: list[Outcome] = []
    if hasattr(on_event, "expect"):
        counts: dict[int, int] = {}
        for c in copies:
            counts[c.key[0]] = counts.get(c.key[0], 0) + 1
        on_event.expect(counts)
    if copies:
        try:
            outcomes = run_copies(
                spark, copies, locations=locations, composite=composite, on_event=on_event, max_parallel=max_parallel
            )
        except CopyRunFailed as err:
            outcomes, failure = err.outcomes, err
    for o in outcomes:
        e, s, t = keyed[o.copy.key]
        row(e, s, t, o.status, o.rows_written if o.status == "copied" else None)
    order = {(e.entry_id, s): i for i, (e, s, _) in enumerate(p.rows())}
    out.sort(key=lambda r: order.get((r[1], r[2]), len(order)))
    report = spark.createDataFrame(out, REPORT_SCHEMA)
    if failure is not None:
        failure.report = report
        raise failure
    return report


LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("bytes_written", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("worker", T.StringType()),
    ]
)


class CopyLog:
    """Appends copy attempts' events to a log table shaped like ``copy_events``."""

    def __init__(self, spark: SparkSession, table: str, run_id: int, entries: DataFrame):
        self.spark = spark
        self._entries = {
            r.entry_id: (r.source, r.target)
            for r in entries.filter(F.col("run_id") == run_id).select("entry_id", "source", "target").collect()
        }
        self.table = table
        self.run_id = run_id
        log = spark.table(table)
        agg = log.agg(F.max("event_id").alias("e")).first()
        self._next = (agg.e or 0) + 1
        self._attempts = {
            r.entry_id: r.a
            for r in log.filter(F.col("run_id") == run_id).groupBy("entry_id").agg(F.max("attempt").alias("a")).collect()
        }
        # RUNNING events with a row count are table copies that a dataset copy got through.
        tables = log.filter((F.col("run_id") == run_id) & (F.col("state") == "RUNNING") & F.col("rows_written").isNotNull())
        self.copied = {(r.entry_id, r.source, r.target): r.rows_written for r in tables.collect()}
        self.started = bool(self._attempts)
        self._opened: dict[int, int] = {}
        self._left: dict[int, int] = {}
        self._failed: set[int] = set()
        self._lock = threading.Lock()

    def expect(self, counts: dict[int, int]) -> None:
        """Number of table copies of each entry; DONE is logged once all of them are."""
        self._left.update(counts)

    def done_entries(self) -> set[int]:
        log = self.spark.table(self.table)
        return {
            r.entry_id
            for r in log.filter((F.col("run_id") == self.run_id) & (F.col("state") == "DONE"))
            .select("entry_id")
            .distinct()
            .collect()
        }

    def __call__(self, copy: Copy, source: str, target: str, state: str, rows, error) -> None:
        # Events are per entry: SUBMITTED when its first table starts, DONE when
        # every table of it is copied, FAILED or CANCELLED at its first failure.
        # Tables before the last are logged as RUNNING, under their own names.
        entry_id = copy.key[0]
        with self._lock:
            names = self._entries.get(entry_id, (None, None))
            if state == "SUBMITTED":
                if entry_id in self._opened:
                    return
            elif state == "DONE":
                self.copied[copy.key] = rows or 0
                self._left[entry_id] = self._left.get(entry_id, 1) - 1
                if self._left[entry_id]:
                    state, names = "RUNNING", copy.key[1:]
                else:
                    rows = sum(n for key, n in self.copied.items() if key[0] == entry_id)
            elif entry_id in self._failed:
                return
            else:
                self._failed.add(entry_id)
            attempt = self._opened.setdefault(entry_id, self._attempts.get(entry_id, 0) + 1)
            event_id = self._next
            self._next += 1
            # Written while the lock is held: appends to one table can fail if they meet.
            now = dt.datetime.now(dt.timezone.utc)
            row = (
                event_id, self.run_id, entry_id, attempt, *names, state, now, now,
                rows, None, error, threading.current_thread().name,
            )
            write_table(self.spark.createDataFrame([row], LOG_SCHEMA), self.table, mode="append")


def resume_copy_list(
    spark: SparkSession,
    run_id: int,
    *,
    log_table: str,
    entries: DataFrame,
    defaults: DataFrame,
    datasets: DataFrame,
    catalog: DataFrame,
    roots: DataFrame,
    locations: Locations,
    naming: Callable[[str], str] = spark_name,
) -> DataFrame:
    """Redo only what the copy log does not show as copied: whole entries, or the rest of a dataset's tables.

    What is left runs as independent copies, whatever the list's composite setting.
    """
    log = CopyLog(spark, log_table, run_id, entries)
    return run_copy_list(
        spark,
        run_id,
        entries=entries,
        defaults=defaults,
        datasets=datasets,
        catalog=catalog,
        roots=roots,
        locations=locations,
        composite=False,
        done_entries=log.done_entries(),
        done_copies=set(log.copied),
        started=log.started,
        on_event=log,
        naming=naming,
    )
