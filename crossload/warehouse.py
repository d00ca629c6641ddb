"""Locations and datasets: where each dataset keeps its data.

A location is a region name (``us``, ``eu``, ...) with a storage root for
table data and a staging root for files in transit. A dataset is a Spark
database created under its location's root, so the location of any database
is found from its ``locationUri``. Location names compare trimmed and
lower-cased (``'US '``, ``'Eu'`` and ``'us'`` are the same); an unknown name
is an error, never a silent default.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crossload.operators.write import CopyError, quote
from crossload.sources.files import normalise_uri


@dataclass(frozen=True)
class Location:
    name: str
    root_uri: str
    staging_uri: str


class Locations:
    """The locations a job may read from and write to."""

    def __init__(self, locations: dict[str, Location] | list[Location]):
        items = locations.values() if isinstance(locations, dict) else locations
        self._by_name = {self.normalise(loc.name): loc for loc in items}

    @staticmethod
    def normalise(name: str | None) -> str | None:
        # The same white space as in functions.specs.norm_location: planning
        # and running must agree on which names are known.
        return None if name is None else name.strip(" \t\n\x0b\f\r").lower()

    @classmethod
    def from_frame(cls, roots: DataFrame, rewrite=None) -> Locations:
        """Build from a ``location_roots``-shaped table (location, root_uri, staging_bucket).

        The table holds one row per known location, a handful of rows, so it
        is collected. ``rewrite`` maps each stored URI to the one this cluster
        uses, for example to point a test at local folders.
        """
        rw = rewrite or (lambda u: u)
        rows = roots.select("location", "root_uri", "staging_bucket").collect()
        return cls([Location(r.location, rw(r.root_uri), rw(r.staging_bucket)) for r in rows])

    def names(self) -> list[str]:
        return sorted(self._by_name)

    def all(self) -> list[Location]:
        return list(self._by_name.values())

    def get(self, name: str | None) -> Location:
        key = self.normalise(name)
        if key not in self._by_name:
            raise CopyError(f"unknown location {name!r}; known: {', '.join(self.names())}")
        return self._by_name[key]

    def knows(self, name: str | None) -> bool:
        return self.normalise(name) in self._by_name

    def of_uri(self, uri: str) -> str | None:
        """Name of the location whose root holds ``uri``, or None."""
        u = normalise_uri(uri)
        for key, loc in self._by_name.items():
            root = normalise_uri(loc.root_uri)
            if u == root or u.startswith(root + "/"):
                return key
        return None

    def database_uri(self, location: str, database: str) -> str:
        return f"{normalise_uri(self.get(location).root_uri)}/{database}"

    def staging_uri(self, location: str, *parts: str) -> str:
        base = normalise_uri(self.get(location).staging_uri)
        return "/".join([base, *parts])


def database_exists(spark: SparkSession, database: str) -> bool:
    return spark.catalog.databaseExists(database)


def database_location(spark: SparkSession, locations: Locations, database: str) -> str:
    """Location name of an existing database, from where its files live."""
    uri = spark.catalog.getDatabase(database).locationUri
    name = locations.of_uri(uri)
    if name is None:
        raise CopyError(f"database {database} lies under no known location ({uri})")
    return name


def create_dataset(spark: SparkSession, locations: Locations, database: str, location: str) -> str:
    """Create ``database`` under ``location``'s root. Refuses an existing database."""
    loc = locations.get(location)
    if database_exists(spark, database):
        raise CopyError(f"target dataset {database} already exists; a location may only be given for a new one")
    uri = locations.database_uri(loc.name, database)
    spark.sql(f"CREATE DATABASE {quote(database)} LOCATION '{uri}'")
    return locations.normalise(loc.name)


def table_location(spark: SparkSession, locations: Locations, table: str) -> str | None:
    """Location whose root holds a table's files."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect()
    uri = next((r.data_type for r in rows if r.col_name == "Location"), None)
    return None if uri is None else locations.of_uri(uri)


def _encode(part: str) -> str:
    """A Spark-safe, case-proof identifier for a warehouse name part.

    Spark folds identifier case and rejects some characters, while warehouse
    names keep case and may differ only in case. Names that are already
    lower-case identifiers stay as they are; others get a short hash of the
    exact spelling so distinct names never collide.
    """
    safe = re.sub(r"[^a-z0-9_]", "_", part.lower())
    if safe == part and safe:
        return safe
    return f"{safe}_{hashlib.sha1(part.encode('utf-8')).hexdigest()[:8]}"


def spark_database(project: str | None, dataset: str, prefix: str = "") -> str:
    """Spark database holding warehouse dataset ``project:dataset``.

    ``prefix`` keeps several warehouses apart in one Spark catalog.
    """
    return f"{prefix}{_encode(project or '')}__{_encode(dataset)}"


def spark_name(spec: str, prefix: str = "") -> str:
    """Spark name of a warehouse name: ``db`` for a dataset, ``db.table`` for a table."""
    from crossload.functions.specs import parse_spec

    p = parse_spec(spec)
    db = spark_database(p.project, p.dataset, prefix)
    return f"{db}.{_encode(p.table)}" if p.is_table else db
