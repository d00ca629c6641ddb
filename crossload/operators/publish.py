"""Makes new rows visible by changing a table's catalog entry, never by moving files.

New rows are first written to a folder of their own. One change of the catalog entry then
points the table there, with its new schema, however many files and partitions it has. So a stop
at any moment leaves a table that shows either all old or all new rows.

While a table is pointed elsewhere its partitions are read from the folder's layout; afterwards
they are recorded in the catalog again, which lets Spark skip partitions without listing them.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from crossload.sources import files

#: Entries under which replaced files wait to be dropped, and new ones to be shown; no copy takes them for tables.
REPLACED = re.compile(r"__(replaced|pending)_[0-9a-f]{10}$")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote(name: str) -> str:
    """Backtick-quote each part of ``db.table`` (or a bare ``table``)."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def sql_text(value: object) -> str:
    """Spells a value as an SQL string."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogEntry:
    """A table's entry in Spark's session catalog, which SQL can change only piece by piece."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.jvm = spark.sparkContext._jvm
        self.catalog = spark._jsparkSession.sessionState().catalog()
        self.table = self.catalog.getTableMetadata(self._identifier(name))

    def _identifier(self, name: str):
        db, _, table = name.rpartition(".")
        database = db or self.spark.catalog.currentDatabase()
        return self.jvm.org.apache.spark.sql.catalyst.TableIdentifier(table, self._some(database))

    def _some(self, value):
        return self.jvm.scala.Option.apply(value)

    def _seq(self, values: list):
        return self.jvm.scala.jdk.javaapi.CollectionConverters.asScala(self.jvm.java.util.ArrayList(values)).toSeq()

    @staticmethod
    def _with(record, **fields):
        """A copy of a Scala record with some fields changed."""
        names = [record.productElementName(i) for i in range(record.productArity())]
        return record.copy(*[fields.get(name, record.productElement(i)) for i, name in enumerate(names)])

    def _schema(self, schema: StructType, partition_by: list[str]):
        data = [f for f in schema.fields if f.name not in partition_by]
        ordered = StructType([*data, *[schema[c] for c in partition_by]])
        return self.jvm.org.apache.spark.sql.types.DataType.fromJson(ordered.json()).asNullable()

    def _alter(self, changed) -> None:
        self.catalog.alterTable(changed)
        shown = self.catalog.getTableMetadata(self.table.identifier())
        if not shown.schema().equals(changed.schema()):  # a Hive metastore changes the schema in a step of its own
            db, table = self.table.identifier().database().get(), self.table.identifier().table()
            self.catalog.externalCatalog().alterTableSchema(db, table, changed.schema())
        self.spark.catalog.refreshTable(quote(self.name))

    def restore(self) -> None:
        """Puts the entry back as it was when read."""
        self._alter(self.table)

    def change_schema(self, schema: StructType, partition_by: list[str]) -> None:
        """Reads the present files under another schema; fields they lack are NULL."""
        self._alter(self._with(self.table, schema=self._schema(schema, partition_by), stats=self._some(None)))

    def point_to(self, folder: str, schema: StructType, partition_by: list[str]) -> None:
        """Shows the Parquet files under ``folder`` instead of the present ones, from one moment to the next."""
        is_parquet = self.table.provider().toString().lower() == "some(parquet)"
        storage = self.table.storage() if is_parquet else self.jvm.org.apache.spark.sql.catalyst.catalog.CatalogStorageFormat.empty()
        uri = self.jvm.org.apache.hadoop.fs.Path(folder).toUri()
        changed = self._with(
            self.table,
            storage=self._with(storage, locationUri=self._some(uri)),
            schema=self._schema(schema, partition_by),
            provider=self._some("parquet"),
            partitionColumnNames=self._seq(partition_by),
            bucketSpec=self._some(None),
            stats=self._some(None),
            tracksPartitionsInCatalog=False,
        )
        self._alter(changed)

    def _partitions(self) -> list:
        known = self.catalog.listPartitions(self.table.identifier(), self._some(None))
        return [known.apply(i) for i in range(known.size())]

    def partition_places(self, partition_by: list[str]) -> dict[str, str]:
        """For each recorded partition its SQL spec, as ``partition_spec`` gives it, and its folder."""
        found = {}
        for p in self._partitions():
            values = {c: p.spec().apply(c) for c in partition_by}
            spec = partition_spec({c: None if v == NULL_PARTITION else v for c, v in values.items()})
            found[spec] = self.jvm.org.apache.hadoop.fs.Path(p.location()).toString()
        return found

    def record_partitions(self) -> None:
        """Records the partitions found under the table's folder in the catalog, in place of any recorded before."""
        specs = self._seq([p.spec() for p in self._partitions()])
        self.catalog.dropPartitions(self.table.identifier(), specs, True, False, True)  # keeps all files
        self.spark.sql(f"ALTER TABLE {quote(self.name)} RECOVER PARTITIONS")

    def records_partitions(self) -> bool:
        return self.table.tracksPartitionsInCatalog()

    def option(self, name: str) -> str | None:
        """One of the options that readers of the table's files are given."""
        found = self.table.storage().properties().get(name)
        return found.get() if found.isDefined() else None

    def owns_files(self) -> bool:
        """Whether the catalog removes the table's files when the table is dropped."""
        return self.table.tableType().name() == "MANAGED"

    def copy_to(self, name: str, **fields) -> None:
        """Makes a second entry that shows the same files."""
        self.catalog.createTable(self._with(self.table, identifier=self._identifier(name), **fields), False, False)

    def forget(self) -> None:
        """Drops the entry and leaves its files to the table that shows them now."""
        external = self.jvm.org.apache.spark.sql.catalyst.catalog.CatalogTableType.EXTERNAL()
        self._alter(self._with(self.table, tableType=external))
        self.spark.sql(f"DROP TABLE {quote(self.name)}")

    def drop_replaced(self) -> None:
        """Has the catalog remove the files this entry showed when it was read, if they are the catalog's own."""
        if not self.owns_files():
            return
        name = f"{self.name}__replaced_{uuid.uuid4().hex[:10]}"
        self.copy_to(name)
        self.spark.sql(f"DROP TABLE {quote(name)}")


def replace_contents(spark: SparkSession, target: str, folder: str, schema: StructType, partition_by: list[str]) -> None:
    """Publishes the files under ``folder`` as the whole contents of ``target``.

    Files that the catalog owned go afterwards; an external table's old files stay with their owner.
    """
    before = CatalogEntry(spark, target)
    before.point_to(folder, schema, partition_by)
    if partition_by:
        CatalogEntry(spark, target).record_partitions()
    before.drop_replaced()


def fresh_folder(location: str, target: str) -> str:
    """A new folder beside a table's present one."""
    return f"{location.rstrip('/').rpartition('/')[0]}/{target.rpartition('.')[2]}__{uuid.uuid4().hex[:10]}"


def partition_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """For each partition with files under ``folder``, its SQL spec (``k='v'``) and its own folder."""
    found = {}
    for path in files.list_data_files(spark, folder):
        own = path.rpartition("/")[0]
        parts = [p.partition("=") for p in own[len(own) - len(own.partition(folder.rpartition("/")[2] + "/")[2]) :].split("/")]
        found[partition_spec({unquote(k): None if v == NULL_PARTITION else unquote(v) for k, _, v in parts})] = own
    return found


def partition_spec(values: dict[str, object]) -> str:
    """Spells a partition as SQL does: ``k='v', year='2020'``, with ``null`` for rows without a value."""
    return ", ".join(f"{quote(k)}={'null' if v is None else sql_text(v)}" for k, v in values.items())
