"""When copies run late and how many workers they need, to plan quotas and schedules.

All days and hours are UTC, whatever the session's time zone. Repeated events
and their order of arrival change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossload.plans.catalog import with_route
from crossload.plans.copylist import resolve_copy_options
from crossload.reports.copylog import FINAL_STATES

DEADLINE_MINUTES = 60

_DAY = 86_400_000_000  # microseconds


def copy_deadline_misses(
    entries: DataFrame,
    defaults: DataFrame,
    events: DataFrame,
    datasets: DataFrame,
    deadline_minutes: int = DEADLINE_MINUTES,
) -> DataFrame:
    """Runs and copies by route and hour of submission, and those done after the deadline.

    A copy is done at its first DONE event. Copies never done are left out.
    """
    done = (
        events.filter(F.col("state") == "DONE")
        .groupBy("entry_id")
        .agg(F.min(F.struct("event_time", "event_id", "bytes_written")).alias("first"))
        .select("entry_id", F.col("first.event_time").alias("done_at"), "first.bytes_written")
    )
    options = resolve_copy_options(entries, defaults).select("entry_id", "target_dataset_location")
    copies = (
        entries.select("entry_id", "run_id", "source", "target")
        .join(defaults.select("run_id", "submitted_at"), "run_id")
        .join(done, "entry_id")
        .join(options, "entry_id")
    )
    late = F.unix_micros("done_at") - F.unix_micros("submitted_at") > deadline_minutes * 60_000_000
    hour = F.pmod(F.floor(F.unix_seconds("submitted_at") / 3600), F.lit(24)).cast("int")
    return (
        with_route(copies, datasets, "source", "target")
        .withColumns({"late": late, "hour": hour})
        .groupBy("source_location", "target_location", "hour")
        .agg(
            F.countDistinct("run_id").alias("n_runs"),
            F.countDistinct(F.when(F.col("late"), F.col("run_id"))).alias("n_late_runs"),
            F.count(F.lit(1)).alias("n_copies"),
            F.count_if("late").alias("n_late_copies"),
            F.coalesce(F.sum(F.when(F.col("late"), F.col("bytes_written"))), F.lit(0)).cast("bigint").alias("late_bytes"),
        )
    )


def peak_worker_demand(entries: DataFrame, defaults: DataFrame, events: DataFrame) -> DataFrame:
    """Per zone and day, the most workers that running attempts may occupy at one moment, and the first such moment.

    An attempt counts from its first RUNNING event until its first final one.
    It is cut at midnight, so each day is summed on its own.
    """
    time = F.unix_micros("event_time")
    options = resolve_copy_options(entries, defaults).select(
        "entry_id", "zone", F.coalesce(F.col("max_num_workers"), F.lit(0)).cast("bigint").alias("workers")
    )
    spans = (
        events.groupBy("entry_id", "attempt")
        .agg(
            F.min(F.when(F.col("state") == "RUNNING", time)).alias("start"),
            F.min(F.when(F.col("state").isin(*FINAL_STATES), time)).alias("end"),
        )
        .filter("end > start")
        .join(options, "entry_id")
        .withColumn("day", F.explode(F.expr(f"sequence(start div {_DAY}, (end - 1) div {_DAY})")))
    )
    begins = spans.select(
        "zone", "day", F.greatest("start", F.col("day") * _DAY).alias("at"), "workers", F.lit(1).alias("attempts")
    )
    ends = spans.filter(F.col("end") < (F.col("day") + 1) * _DAY).select(
        "zone", "day", F.col("end").alias("at"), (-F.col("workers")).alias("workers"), F.lit(-1).alias("attempts")
    )
    changes = (
        begins.unionByName(ends)
        .groupBy("zone", "day", "at")
        .agg(F.sum("workers").alias("workers"), F.sum("attempts").alias("attempts"))
    )
    so_far = Window.partitionBy("zone", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.select("zone", "day", "at", *[F.sum(c).over(so_far).alias(c) for c in ("workers", "attempts")])
        .filter("attempts > 0")
        .groupBy("zone", "day")
        .agg(F.max(F.struct("workers", (-F.col("at")).alias("before"))).alias("peak"))
        .select(
            "zone",
            F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
            F.col("peak.workers").alias("peak_workers"),
            F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
        )
    )
