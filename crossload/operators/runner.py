"""Running a list of copies: validate all, create datasets once, copy each table once.

``run_copies`` takes copies named the Spark way (``db`` or ``db.table``):

1. Every copy is checked against the live catalog before anything is
   written; if one is invalid, nothing runs and the report says why.
2. Each target dataset that needs creating is created once, in its location.
3. Dataset copies expand into one copy per table (views skipped).
4. Copies are put in waves: a copy waits for earlier copies that write its
   target, write its source or read its target (table names ignore case),
   so copies to one table run one after another in list order. Copies in a
   wave touch disjoint tables and run concurrently from a small thread pool;
   Spark shares the cluster between their jobs.
5. ``composite=True`` runs everything as one job group: the first failure
   cancels the group's running writes and every copy not yet started, and
   ``CopyRunFailed`` is raised carrying the full report. Without it, a
   failure is reported and the other copies go on.

A truncate that fails or is cancelled keeps the target's old rows
(``operators.write``). Nothing here is a transaction
across tables; ``operators.together`` publishes a list's targets all or none.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crossload.functions.specs import WRITE_MODES
from crossload.operators.copy import copy_checked, copyable_tables, staging_needed
from crossload.warehouse import Locations, create_dataset, database_exists

logger = logging.getLogger(__name__)


_UNSET = object()

# Built-in option values; a copy's own value beats the list's defaults, which beat these.
BUILT_IN = {"mode": "truncate", "detect_schema": True, "target_location": None, "staged": None}


@dataclass(frozen=True)
class Copy:
    """One copy of a list: a table or a dataset, and the options it sets itself."""

    source: str | None
    target: str | None
    mode: object = _UNSET
    detect_schema: object = _UNSET
    target_location: object = _UNSET
    staged: object = _UNSET
    key: tuple = field(default=())


def resolve(copy: Copy, defaults: dict | None = None) -> Copy:
    """The copy with every unset option taken from ``defaults``, else the built-in value."""
    d = {**BUILT_IN, **(defaults or {})}
    return replace(copy, **{k: d[k] for k in BUILT_IN if getattr(copy, k) is _UNSET})


@dataclass(frozen=True)
class Outcome:
    copy: Copy
    source_table: str | None
    target_table: str | None
    status: str  # copied | failed | cancelled | rejected | not_run
    rows_written: int | None = None
    error: str | None = None
    reasons: tuple[str, ...] = ()


class CopyRunFailed(RuntimeError):
    """A composite run stopped at a failure; ``outcomes`` is the full report."""

    def __init__(self, outcomes: list[Outcome]):
        self.outcomes = outcomes
        failed = [o for o in outcomes if o.status == "failed"]
        super().__init__(f"copy run stopped: {failed[0].target_table}: {failed[0].error}" if failed else "copy run stopped")


def _blank(name: str | None) -> bool:
    return name is None or not name.strip()


def _is_table(name: str) -> bool:
    return "." in name


def check_copies(spark: SparkSession, copies: list[Copy], locations: Locations | None) -> list[list[str]]:
    """Every reason each copy must be rejected, checked against the live catalog."""
    new_locations: dict[str, set[str]] = {}
    for c in copies:
        if not _blank(c.target) and c.target_location is not None and not database_exists(spark, c.target.split(".")[0]):
            new_locations.setdefault(c.target.split(".")[0].lower(), set()).add(Locations.normalise(c.target_location))
    out = []
    for c in copies:
        r: list[str] = []
        has_src, has_tgt = not _blank(c.source), not _blank(c.target)
        if not has_src:
            r.append("missing_source")
        if not has_tgt:
            r.append("missing_target")
        if c.mode not in WRITE_MODES:
            r.append("bad_mode")
        if not isinstance(c.detect_schema, bool):
            r.append("bad_detect_schema")
        if c.target_location is not None and (locations is None or not locations.knows(c.target_location)):
            r.append("unknown_location")
        if has_src and has_tgt:
            if c.source.strip().lower() == c.target.strip().lower():
                r.append("same_source_target")
            if _is_table(c.source) != _is_table(c.target):
                r.append("kind_mismatch")
        if has_src:
            found = spark.catalog.tableExists(c.source) if _is_table(c.source) else database_exists(spark, c.source)
            if not found:
                r.append("source_not_found")
        if has_tgt:
            tdb = c.target.split(".")[0]
            exists = database_exists(spark, tdb)
            if not exists and c.target_location is None:
                r.append("target_dataset_missing")
            if exists and c.target_location is not None:
                r.append("target_dataset_exists")
            if len(new_locations.get(tdb.lower(), ())) > 1:
                r.append("two_locations")
            if has_src and c.detect_schema is False:
                if _is_table(c.target):
                    missing = not spark.catalog.tableExists(c.target)
                elif exists and database_exists(spark, c.source):
                    missing = any(not spark.catalog.tableExists(f"{tdb}.{t}") for t in copyable_tables(spark, c.source))
                else:
                    missing = True
                if missing:
                    r.append("target_table_missing")
        out.append(sorted(set(r)))
    return out


def expand(spark: SparkSession, copies: list[Copy]) -> list[tuple[Copy, str, str]]:
    """Table copies in list order; a dataset copy becomes one per table it holds."""
    planned = []
    for c in copies:
        if _is_table(c.source):
            planned.append((c, c.source, c.target))
        else:
            for t in copyable_tables(spark, c.source):
                planned.append((c, f"{c.source}.{t}", f"{c.target}.{t}"))
    return planned


def waves(planned: list[tuple[Copy, str, str]]) -> list[int]:
    """Wave of each table copy (1-based) so conflicting copies keep list order."""
    wrote: dict[str, int] = {}
    read: dict[str, int] = {}
    out = []
    for _, s, t in planned:
        s, t = s.lower(), t.lower()
        w = 1 + max(wrote.get(t, 0), wrote.get(s, 0), read.get(t, 0))
        out.append(w)
        wrote[t] = max(wrote.get(t, 0), w)
        read[s] = max(read.get(s, 0), w)
    return out


def run_copies(
    spark: SparkSession,
    copies: list[Copy],
    *,
    defaults: dict | None = None,
    locations: Locations | None = None,
    composite: bool = False,
    max_parallel: int = 4,
    on_event: Callable[[Copy, str, str, str, int | None, str | None], None] | None = None,
) -> list[Outcome]:
    """Run every copy once; see the module docstring. Returns one outcome per table copy.

    ``defaults`` holds list-wide options (``mode``, ``detect_schema``,
    ``target_location``, ``staged``) for copies that do not set them.

    ``on_event(copy, source_table, target_table, state, rows, error)`` is
    called with SUBMITTED before each table copy and DONE or FAILED after,
    for a durable copy log. If it fails, that is reported to Python's logging.
    """
    copies = [resolve(c, defaults) for c in copies]
    reasons = check_copies(spark, copies, locations)
    if any(reasons):
        return [
            Outcome(c, c.source, c.target, "rejected" if r else "not_run", reasons=tuple(r))
            for c, r in zip(copies, reasons)
        ]

    created: set[str] = set()
    for c in copies:
        tdb = c.target.split(".")[0]
        if c.target_location is not None and tdb.lower() not in created:
            create_dataset(spark, locations, tdb, c.target_location)
            created.add(tdb.lower())

    planned = expand(spark, copies)
    wave_of = waves(planned)
    # Decided once per listed copy: all tables of a dataset copy share it.
    staged = {
        id(c): c.staged if c.staged is not None else staging_needed(spark, locations, c.source, c.target)
        for c in copies
    }
    results: dict[int, Outcome] = {}
    group = f"copy-run-{uuid.uuid4().hex}"
    stopped = threading.Event()
    sc = spark.sparkContext

    def tell(*event) -> None:
        # A log that cannot be written must not lose what was copied.
        if on_event:
            try:
                on_event(*event)
            except Exception:
                logger.exception("copy event not logged: %s", event[1:4])

    def one(i: int) -> Outcome:
        c, s, t = planned[i]
        if stopped.is_set():
            return Outcome(c, s, t, "cancelled")
        if composite:
            sc.setJobGroup(group, f"copy {s} -> {t}", interruptOnCancel=True)
        tell(c, s, t, "SUBMITTED", None, None)
        try:
            r = copy_checked(
                spark, s, t, mode=c.mode, detect_schema=c.detect_schema, locations=locations, staged=staged[id(c)]
            )
        except Exception as e:  # one copy's failure is reported, never lost
            if stopped.is_set():
                tell(c, s, t, "CANCELLED", None, "cancelled after another copy failed")
                return Outcome(c, s, t, "cancelled", error="cancelled after another copy failed")
            if composite:
                stopped.set()
                sc.cancelJobGroup(group)
            msg = f"{type(e).__name__}: {e}"
            tell(c, s, t, "FAILED", None, msg)
            return Outcome(c, s, t, "failed", error=msg)
        tell(c, s, t, "DONE", r.rows_written, None)
        return Outcome(c, s, t, "copied", r.rows_written)

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        for w in sorted(set(wave_of)):
            idx = [i for i, x in enumerate(wave_of) if x == w]
            if stopped.is_set():
                for i in idx:
                    c, s, t = planned[i]
                    results[i] = Outcome(c, s, t, "cancelled")
                continue
            for i, o in zip(idx, pool.map(one, idx)):
                results[i] = o
    outcomes = [results[i] for i in range(len(planned))]
    if composite and stopped.is_set():
        raise CopyRunFailed(outcomes)
    return outcomes


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def report_frame(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    """The outcomes as a DataFrame: one row per table copy (a few per list)."""
    rows = [
        (
            o.copy.source,
            o.copy.target,
            o.source_table,
            o.target_table,
            str(o.copy.mode),
            o.status,
            o.rows_written,
            o.error or (", ".join(o.reasons) if o.reasons else None),
        )
        for o in outcomes
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
