"""Moves a whole dataset to another location: tables, views and all, removing the original last."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from crossload.operators.copy import copy_table, copyable_tables
from crossload.operators.fidelity import verify_copy_fidelity
from crossload.operators.publish import CatalogEntry
from crossload.operators.write import CopyError, partition_columns, quote
from crossload.warehouse import Locations, create_dataset

PART = r"(?:`(?:[^`]|``)+`|\w+)"
NAME = re.compile(rf"{PART}(?:\s*\.\s*{PART})*")


@dataclass(frozen=True)
class View:
    """A view's query, the dataset that its bare names belong to, and its column names."""

    query: str
    dataset: str
    columns: list[str]


@dataclass(frozen=True)
class Reference:
    """A table or view that a query reads, and where its name stands in the query's text."""

    parts: tuple[str, ...]
    start: int
    end: int


def _items(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def references(spark: SparkSession, query: str) -> list[Reference]:
    """Everything a query reads by name, as Spark's parser sees it; the query's own WITH names don't count."""
    found, named = [], set()
    jvm = spark.sparkContext._jvm
    loader, catalyst = jvm.java.lang.Thread.currentThread().getContextClassLoader(), "org.apache.spark.sql.catalyst"
    plan = jvm.java.lang.Class.forName(f"{catalyst}.plans.logical.LogicalPlan", True, loader)
    subquery = jvm.java.lang.Class.forName(f"{catalyst}.expressions.PlanExpression", True, loader)
    waiting = [spark._jsparkSession.sessionState().sqlParser().parsePlan(query)]
    while waiting:
        node = waiting.pop()
        kind = node.getClass().getSimpleName()
        if kind == "UnresolvedRelation":
            start = node.origin().startIndex().get()  # in code points
            parts = tuple(str(p) for p in _items(node.multipartIdentifier()))
            found.append(Reference(parts, start, NAME.match(query, start).end()))
        if kind == "UnresolvedWith":
            for pair in _items(node.cteRelations()):
                named.add(pair.productElement(0).lower())
                waiting.append(pair.productElement(1))
        if plan.isInstance(node):
            waiting += _items(node.expressions())
        if subquery.isInstance(node):
            waiting.append(node.plan())
        waiting += _items(node.children())
    return [r for r in found if len(r.parts) > 1 or r.parts[0].lower() not in named]


def read_view(spark: SparkSession, name: str) -> View:
    table = CatalogEntry(spark, name).table
    namespace = [str(p) for p in _items(table.viewCatalogAndNamespace())]
    return View(table.viewText().get(), namespace[-1] if namespace else name.split(".")[0], spark.table(quote(name)).columns)


def moved_query(spark: SparkSession, view: View, source: str, target: str) -> tuple[str, set[str]]:
    """The view's query reading ``target`` wherever it read ``source``, and the names it reads there."""
    query, read = view.query, set()
    for r in sorted(references(spark, view.query), key=lambda r: -r.start):
        dataset = r.parts[-2] if len(r.parts) > 1 else view.dataset
        moves = dataset.lower() == source.lower()
        if moves:
            read.add(r.parts[-1].lower())
        if moves or len(r.parts) == 1:  # bare names would mean another dataset in the new view
            query = f"{query[: r.start]}{quote(f'{target if moves else dataset}.{r.parts[-1]}')}{query[r.end :]}"
    return query, read


def relocate_dataset(spark: SparkSession, source: str, target: str, location: str, locations: Locations) -> None:
    """Move dataset ``source`` to the new dataset ``target`` in ``location``.

    Tables are copied with their partitioning and compared row by row with their source. Views are
    recreated after whatever they read, and read the new dataset where they read the old one. Only
    then is the old dataset removed. If anything fails before that, it stays whole and the new
    dataset is removed again.
    """
    tables = copyable_tables(spark, source)
    views = {r.viewName: read_view(spark, f"{source}.{r.viewName}") for r in _views(spark, source)}
    create_dataset(spark, locations, target, location)
    try:
        for table in tables:
            old, new = f"{source}.{table}", f"{target}.{table}"
            copy_table(spark, old, new, locations=locations, partition_by=partition_columns(spark, old))
            if not verify_copy_fidelity(spark.table(quote(old)), spark.table(quote(new))).isEmpty():
                raise CopyError(f"the copy {new} differs from {old}")
        _move_views(spark, views, source, target)
    except Exception:
        spark.sql(f"DROP DATABASE {quote(target)} CASCADE")
        raise
    spark.sql(f"DROP DATABASE {quote(source)} CASCADE")


def _views(spark: SparkSession, database: str) -> list:
    return [r for r in spark.sql(f"SHOW VIEWS IN {quote(database)}").collect() if not r.isTemporary]


def _move_views(spark: SparkSession, views: dict[str, View], source: str, target: str) -> None:
    waiting = {name: moved_query(spark, view, source, target) for name, view in views.items()}
    while waiting:
        ready = [name for name, (_, read) in waiting.items() if not read & {w.lower() for w in waiting}]
        if not ready:
            raise CopyError(f"views read each other in a circle: {', '.join(sorted(waiting))}")
        for name in ready:
            query, _ = waiting.pop(name)
            columns = ", ".join(quote(c.replace(".", "\0")).replace("\0", ".") for c in views[name].columns)
            spark.sql(f"CREATE VIEW {quote(target)}.{quote(name)} ({columns}) AS {query}")
            if spark.table(f"{quote(target)}.{quote(name)}").dtypes != spark.table(f"{quote(source)}.{quote(name)}").dtypes:
                raise CopyError(f"view {target}.{name} differs from its original")
