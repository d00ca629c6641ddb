"""Matching a source schema to a kept target schema by name, at every depth.

A copy that keeps the target's schema (append, or a declared target) writes
each source field under the target field of the same name. Order never pairs
values, a target field the source lacks becomes NULL, a source field the
target lacks is refused, and only lossless type widenings are allowed.

``conform`` builds the projection as one tree of built-in expressions
(``struct``, ``transform``, ``cast``), so the write stays a single
code-generated scan-and-write stage with no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
# Decimal digits needed to hold every value of an integral type.
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


class SchemaMismatch(ValueError):
    """The source cannot be written into the target's schema without loss."""

    def __init__(self, problems: list[Problem]):
        self.problems = problems
        text = "; ".join(f"{p.field_path}: {p.problem}" for p in problems)
        super().__init__(f"source does not fit the target schema: {text}")


@dataclass(frozen=True)
class Problem:
    field_path: str
    problem: str  # missing_in_target | lossy_type | ambiguous_name


def is_lossless(src: T.DataType, tgt: T.DataType) -> bool:
    """Whether every value of scalar type ``src`` survives a cast to ``tgt``."""
    if src == tgt:
        return True
    s, t = type(src), type(tgt)
    if s in _INTEGRAL_RANK and t in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[s] <= _INTEGRAL_RANK[t]
    if s in _INTEGRAL_RANK and t is T.DecimalType:
        return tgt.precision - tgt.scale >= _INTEGRAL_DIGITS[s]
    if s is T.DecimalType and t is T.DecimalType:
        return tgt.scale >= src.scale and tgt.precision - tgt.scale >= src.precision - src.scale
    if s is T.FloatType and t is T.DoubleType:
        return True
    if s is T.DateType and t in (T.TimestampNTZType,):
        return True
    return False


def _by_lower_name(fields: list[T.StructField]) -> dict[str, T.StructField]:
    out: dict[str, T.StructField] = {}
    for f in fields:
        out.setdefault(f.name.lower(), f)
    return out


def compatibility_problems(src: T.DataType, tgt: T.DataType, path: str = "") -> list[Problem]:
    """Every source field the target cannot take by name without loss."""
    if isinstance(src, T.StructType) and isinstance(tgt, T.StructType):
        problems: list[Problem] = []
        seen: set[str] = set()
        targets = _by_lower_name(tgt.fields)
        for f in src.fields:
            fpath = f"{path}.{f.name}" if path else f.name
            key = f.name.lower()
            if key in seen:
                problems.append(Problem(fpath, "ambiguous_name"))
                continue
            seen.add(key)
            match = targets.get(key)
            if match is None:
                problems.append(Problem(fpath, "missing_in_target"))
            else:
                problems.extend(compatibility_problems(f.dataType, match.dataType, fpath))
        return problems
    if isinstance(src, T.ArrayType) and isinstance(tgt, T.ArrayType):
        return compatibility_problems(src.elementType, tgt.elementType, path)
    if isinstance(src, T.MapType) and isinstance(tgt, T.MapType):
        return compatibility_problems(src.keyType, tgt.keyType, path) + compatibility_problems(
            src.valueType, tgt.valueType, path
        )
    if isinstance(src, (T.StructType, T.ArrayType, T.MapType)) or isinstance(
        tgt, (T.StructType, T.ArrayType, T.MapType)
    ):
        return [Problem(path, "lossy_type")]
    return [] if is_lossless(src, tgt) else [Problem(path, "lossy_type")]


def check_fits(source: T.StructType, target: T.StructType) -> None:
    """Raise ``SchemaMismatch`` listing every problem, before anything is written."""
    problems = compatibility_problems(source, target)
    if problems:
        raise SchemaMismatch(problems)


def conform(col: Column, src: T.DataType, tgt: T.DataType) -> Column:
    """Expression turning a ``src`` value into ``tgt`` by field name, NULL-filling gaps.

    A NULL struct stays NULL and a struct of NULLs stays a struct; NULL and
    empty lists stay distinct because ``transform`` keeps both as they are.
    """
    if src == tgt:
        return col
    if isinstance(src, T.StructType) and isinstance(tgt, T.StructType):
        sources = _by_lower_name(src.fields)
        parts = []
        for f in tgt.fields:
            m = sources.get(f.name.lower())
            if m is None:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
            else:
                parts.append(conform(col.getField(m.name), m.dataType, f.dataType).alias(f.name))
        return F.when(col.isNull(), F.lit(None).cast(tgt)).otherwise(F.struct(*parts))
    if isinstance(src, T.ArrayType) and isinstance(tgt, T.ArrayType):
        return F.transform(col, lambda x: conform(x, src.elementType, tgt.elementType))
    if isinstance(src, T.MapType) and isinstance(tgt, T.MapType):
        entries = F.transform(
            F.map_entries(col),
            lambda e: F.struct(conform(e["key"], src.keyType, tgt.keyType), conform(e["value"], src.valueType, tgt.valueType)),
        )
        return F.map_from_entries(entries)
    return col.cast(tgt)


def conform_frame(df: DataFrame, target: T.StructType) -> DataFrame:
    """Project ``df`` onto ``target``'s columns, order and types (checked first)."""
    check_fits(df.schema, target)
    sources = _by_lower_name(df.schema.fields)
    cols = []
    for f in target.fields:
        m = sources.get(f.name.lower())
        if m is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(conform(F.col(f"`{m.name}`"), m.dataType, f.dataType).alias(f.name))
    return df.select(*cols)


def common_type(tgt: T.DataType, src: T.DataType, path: str = "") -> T.DataType:
    """The type that holds every value of both: ``tgt`` with ``src``'s further fields after its own.

    Fields match by name at every depth, ignoring case, and take the wider of their two types.
    Raises ``SchemaMismatch`` where neither type holds the other's values.
    """
    if isinstance(tgt, T.StructType) and isinstance(src, T.StructType):
        if problems := [p for p in compatibility_problems(src, src, path) if p.problem == "ambiguous_name"]:
            raise SchemaMismatch(problems)
        sources = _by_lower_name(src.fields)
        fields = []
        for f in tgt.fields:
            m = sources.pop(f.name.lower(), None)
            kind = common_type(f.dataType, m.dataType, f"{path}.{f.name}" if path else f.name) if m else f.dataType
            fields.append(T.StructField(f.name, kind, f.nullable, f.metadata))
        return T.StructType([*fields, *sources.values()])
    if isinstance(tgt, T.ArrayType) and isinstance(src, T.ArrayType):
        return T.ArrayType(common_type(tgt.elementType, src.elementType, path))
    if isinstance(tgt, T.MapType) and isinstance(src, T.MapType):
        return T.MapType(common_type(tgt.keyType, src.keyType, path), common_type(tgt.valueType, src.valueType, path))
    nested = (T.StructType, T.ArrayType, T.MapType)
    if not isinstance(tgt, nested) and not isinstance(src, nested):
        for narrow, wide in ((src, tgt), (tgt, src)):
            if is_lossless(narrow, wide):
                return wide
    raise SchemaMismatch([Problem(path, "lossy_type")])


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Every field at every depth, such as ``notes.text``, in schema order."""
    if isinstance(kind, T.StructType):
        named = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in kind.fields]
        return [p for name, inner in named for p in (name, *field_paths(inner, name))]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path)
    if isinstance(kind, T.MapType):
        return field_paths(kind.keyType, path) + field_paths(kind.valueType, path)
    return []
