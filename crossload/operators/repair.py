"""Brings a large unpartitioned copy in another location back in step by sending only what differs.

Each location sums up its own rows by ranges of a key, once. The sums are compared as a tree: whole
stretches of the key first, then the parts of those that differ. Only rows in the smallest differing
ranges leave their location.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossload.operators.fidelity import partition_diff, row_key
from crossload.operators.publish import fresh_folder, replace_contents
from crossload.operators.schema import conform_frame
from crossload.operators.write import CopyError, quote, table_info, write_files
from crossload.sources import files
from crossload.sources.checkpoints import checkpointed
from crossload.sources.staging import stage_rows, transfer_files
from crossload.warehouse import Locations, database_location

#: Rows that one of the smallest ranges holds on average.
RANGE_ROWS = 1000
#: Each step down the tree cuts a range into 2 ** STEP parts.
STEP = 10
INTEGERS = ("tinyint", "smallint", "int", "bigint")
SUMS = ("n", "a", "b")


@dataclass(frozen=True)
class Repair:
    """What a repair did: one row per key that differed, and the rows sent and written."""

    changes: DataFrame
    rows_sent: int
    rows_written: int


def _position(df: DataFrame, key: str) -> Column:
    """Where a row stands in the order of ranges: at its key if that is a whole number, else at the key's hash."""
    column = F.col(f"`{key}`")
    return column.cast("bigint") if dict(df.dtypes)[key] in INTEGERS else F.xxhash64(column)


def _range_bits(source: DataFrame, key: str) -> tuple[int, int]:
    """How many low bits of a position the smallest and the largest ranges leave out."""
    position = _position(source, key)
    low, high, n = source.agg(F.min(position), F.max(position), F.count(position)).first()
    span = (high - low).bit_length() if n else 0
    return max(0, span - (n // RANGE_ROWS).bit_length()), min(63, span)


def range_sums(df: DataFrame, key: str, bits: int) -> DataFrame:
    """Row counts and summed row hashes of each range of ``key``; keys that are NULL make a range of their own."""
    row = row_key(df)
    return df.groupBy(F.shiftright(_position(df, key), bits).alias("range")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(row).cast("decimal(38,0)")).alias("a"),
        F.sum(F.xxhash64(F.lit("second"), row).cast("decimal(38,0)")).alias("b"),
    )


def differing_ranges(source: DataFrame, target: DataFrame, bits: int, top: int) -> DataFrame:
    """The smallest ranges whose sums differ, found from the largest ranges down."""
    found, above = None, top
    for level in [*range(top, bits, -STEP), bits]:
        sides = []
        for sums in (source, target):
            if found is not None:
                parent = F.shiftright("range", above - bits)
                sums = sums.join(found.withColumnRenamed("range", "parent"), parent.eqNullSafe(F.col("parent")), "left_semi")
            level_range = F.shiftright("range", level - bits).alias("range")
            sides.append(sums.groupBy(level_range).agg(*[F.sum(c).alias(c) for c in SUMS]))
        s, t = sides[0].alias("s"), sides[1].alias("t")
        same = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("range", *SUMS)]
        only_s, only_t = s.join(t, same, "left_anti"), t.join(s, same, "left_anti")
        found, above = checkpointed(only_s.select("range").union(only_t.select("range")).distinct()), level
    return found


def repair_copy(spark: SparkSession, source: str, target: str, key: str, locations: Locations) -> Repair:
    """Make the unpartitioned table ``target`` equal to ``source``, sending only ranges of ``key`` that differ.

    ``key`` should tell most rows apart; it may be NULL or repeat. The sent rows and the target's rows
    of all other ranges are written to a new folder in the target's own location, which then replaces
    the old one in one step: until then, and if anything fails, readers see the old rows. Tables that
    are equal already are only summed up.

    ``changes`` has a row per key whose rows differed as multisets: the key, ``action`` (added,
    removed or changed) and ``n_rows``, the target's rows with that key afterwards.
    """
    info = table_info(spark, target)
    if info["partition_by"]:
        raise CopyError(f"target {target} is partitioned; refresh its partitions instead")
    old = spark.table(quote(target))
    new = conform_frame(spark.table(quote(source)), old.schema)
    run = uuid.uuid4().hex
    bits, top = _range_bits(new, key)
    places = [database_location(spark, locations, name.split(".")[0]) for name in (source, target)]
    sums = []
    for df, place in zip((new, old), places, strict=True):
        sums.append(stage_rows(range_sums(df, key, bits), locations.staging_uri(place, "sums"), f"{run}-{len(sums)}"))
    ranges = differing_ranges(*[spark.read.parquet(s.path) for s in sums], bits, top)
    for s in sums:
        files.remove_path(spark, s.path)

    def within(df: DataFrame, how: str) -> DataFrame:
        sought = ranges.withColumnRenamed("range", "_range")
        return df.join(sought, F.shiftright(_position(df, key), bits).eqNullSafe(F.col("_range")), how)

    if ranges.isEmpty():
        nothing = old.limit(0).select(F.col(f"`{key}`"), F.lit("").alias("action"), F.lit(0).cast("bigint").alias("n_rows"))
        return Repair(nothing, 0, 0)
    staged = stage_rows(within(new, "left_semi"), locations.staging_uri(places[0], "export"), run)
    sent = transfer_files(spark, staged.path, locations.staging_uri(places[1], "import"), run)
    if sent.rows != staged.rows:
        raise CopyError(f"{sent.rows} of {staged.rows} rows arrived; {target} is as before")
    arrived = spark.read.schema(old.schema).parquet(sent.path)
    diff = partition_diff(arrived, within(old, "left_semi"), [key]).filter("status != 'same'")
    action = F.when(F.col("status") == "source_only", "added").when(F.col("status") == "target_only", "removed").otherwise("changed")
    changes = checkpointed(diff.select(F.col(f"`{key}`"), action.alias("action"), F.col("n_source").alias("n_rows")))
    folder = fresh_folder(info["location"], target)
    written = write_files(within(old, "left_anti").unionByName(arrived), folder, [])
    replace_contents(spark, target, folder, old.schema, [])
    for path in (staged.path, sent.path):
        files.remove_path(spark, path)
    return Repair(changes, sent.rows, written)
