"""Copies into a declared table whose schema is stricter than the source, setting aside rows that don't fit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossload.operators.schema import SchemaMismatch, compatibility_problems, conform_frame
from crossload.operators.together import TableWrite, frame_write, recover, write_together
from crossload.operators.write import CopyError, TargetMissing, quote, table_exists

REASONS = "quarantine_reasons"


@dataclass(frozen=True)
class QuarantineResult:
    target: str
    quarantine: str
    rows_written: int
    rows_set_aside: int


def misfits(source: T.StructType, target: T.StructType, required: list[str]) -> tuple[Column, dict[str, T.DataType]]:
    """Why a source row doesn't fit the target: a sorted list of ``null:column`` and ``lossy:column``.

    Also returns the columns whose values must be converted one by one, with their target types. A
    value fits if converting it there and back gives it again. What no value could satisfy (a
    field the target lacks, or differing nested fields) raises ``SchemaMismatch``.
    """
    by_name = {f.name.lower(): f for f in source.fields}
    reasons, narrowed, impossible = [], {}, []
    scalar = (T.StructType, T.ArrayType, T.MapType)
    for problem in compatibility_problems(source, target):
        own = by_name.get(problem.field_path.lower())
        goal = next((f.dataType for f in target.fields if own and f.name.lower() == own.name.lower()), None)
        if problem.problem != "lossy_type" or own is None or isinstance(own.dataType, scalar) or isinstance(goal, scalar):
            impossible.append(problem)
            continue
        value, kind = F.col(f"`{own.name}`"), own.dataType.simpleString()
        there = value.try_cast(goal)
        kept = there.isNotNull() & there.try_cast(kind).eqNullSafe(value)
        reasons.append((f"lossy:{own.name}", value.isNotNull() & ~kept))
        narrowed[own.name] = goal
    if impossible:
        raise SchemaMismatch(impossible)
    for name in required:
        own = by_name.get(name.lower())
        reasons.append((f"null:{name}", F.col(f"`{own.name}`").isNull() if own else F.lit(True)))
    found = [F.when(fails, F.lit(reason)) for reason, fails in sorted(reasons, key=lambda r: r[0])]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>"), narrowed


def copy_with_quarantine(df: DataFrame, target: str, quarantine: str, required: list[str]) -> QuarantineResult:
    """Append the rows of ``df`` that fit to the declared table ``target`` and the others to the new table ``quarantine``.

    Columns match by name. A row fits if no column named in ``required`` is NULL and every value can
    be stored in the target's type without loss. (Spark's Parquet tables don't keep NOT NULL, so the
    required columns are an argument.) The quarantine table has the source's columns with their
    original values, and ``quarantine_reasons``. Both tables take their rows together: if the copy
    fails, neither has any, and one whose process was stopped is finished or redone when it is
    started again. Each side is one scan with no shuffle.
    """
    spark = df.sparkSession
    record = f"{quarantine}__run"
    done = recover(spark, record)
    if done is None:
        done = write_together(spark, _both_sides(df, target, quarantine, required), record)
    spark.sql(f"DROP TABLE {quote(record)}")
    return QuarantineResult(target, quarantine, *[r.rows_written for r in done])


def _both_sides(df: DataFrame, target: str, quarantine: str, required: list[str]) -> list[TableWrite]:
    spark = df.sparkSession
    if not table_exists(spark, target):
        raise TargetMissing(f"target table {target} does not exist")
    if table_exists(spark, quarantine):
        raise CopyError(f"quarantine table {quarantine} already exists")
    declared = spark.table(quote(target)).schema
    if unknown := {c.lower() for c in required} - {c.lower() for c in declared.names}:
        raise CopyError(f"required columns {sorted(unknown)} are not in {target}")
    reasons, narrowed = misfits(df.schema, declared, required)
    fits = F.size(reasons) == 0
    wanted = df.filter(fits).withColumns({c: F.col(f"`{c}`").try_cast(kind) for c, kind in narrowed.items()})
    conform_frame(wanted, declared)  # refuses before anything is written
    set_aside = df.withColumn(REASONS, reasons).filter(F.size(REASONS) > 0)
    return [frame_write(wanted, target, mode="append", detect_schema=False), frame_write(set_aside, quarantine)]
