"""Copy-list names and option values as Spark column expressions.

A copy list names things the way the warehouse writes them:
``project:dataset`` for a dataset and ``project:dataset.table`` for a table.
A name with a dot after the colon is a table, anything else a dataset.
Names are used exactly as written: case and blanks count.

Every helper returns a ``Column`` so that planning queries stay inside
whole-stage code generation; ``parse_spec`` is the same rule in Python for
the few names the driver handles while it runs a copy list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Built-in defaults of a copy option, keyed by its name in a copy list.
OPTION_DEFAULTS = {
    "writeDisposition": "truncate",
    "detectSchema": "true",
    "targetDatasetLocation": None,
    "numWorkers": 1,
    "maxNumWorkers": 3,
    "workerMachineType": "n1-standard-1",
    "zone": "australia-southeast1-a",
}

# Copy-list option key -> column name in the copy_entries / copy_defaults tables.
OPTION_COLUMNS = {
    "writeDisposition": "write_disposition",
    "detectSchema": "detect_schema",
    "targetDatasetLocation": "target_dataset_location",
    "numWorkers": "num_workers",
    "maxNumWorkers": "max_num_workers",
    "workerMachineType": "worker_machine_type",
    "zone": "zone",
}

WRITE_MODES = ("truncate", "append")

# Object kinds that hold rows and are copied; views are skipped.
COPYABLE_TYPES = ("TABLE", "SNAPSHOT", "EXTERNAL")
VIEW_TYPES = ("VIEW", "MATERIALIZED_VIEW")


def spec_project(c: Column) -> Column:
    """Project part of a name (before the first colon), NULL without a colon."""
    return F.when(F.instr(c, ":") > 0, F.substring_index(c, ":", 1))


def spec_rest(c: Column) -> Column:
    """Part after the first colon: ``dataset`` or ``dataset.table``."""
    pos = F.instr(c, ":")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c))).otherwise(c)


def is_table_spec(c: Column) -> Column:
    """True when the name has a dot after its colon, i.e. names a table."""
    return F.instr(spec_rest(c), ".") > 0


def spec_dataset(c: Column) -> Column:
    """Dataset part: up to the first dot after the colon."""
    return F.substring_index(spec_rest(c), ".", 1)


def spec_table(c: Column) -> Column:
    """Table part after the first dot following the colon, NULL for a dataset."""
    rest = spec_rest(c)
    pos = F.instr(rest, ".")
    return F.when(pos > 0, rest.substr(pos + 1, F.length(rest)))


def spec_target_dataset(c: Column) -> Column:
    """``project:dataset`` of a name: the whole name for a dataset."""
    return F.when(is_table_spec(c), F.concat_ws(":", spec_project(c), spec_dataset(c))).otherwise(c)


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def norm_location(c: Column) -> Column:
    """Location names compare without surrounding white space and case; NULL stays NULL."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def given(keys: Column, key: str) -> Column:
    """Whether a ``given_keys`` array names ``key`` (an explicit NULL counts)."""
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


@dataclass(frozen=True)
class Spec:
    """A parsed copy-list name."""

    project: str | None
    dataset: str
    table: str | None

    @property
    def is_table(self) -> bool:
        return self.table is not None

    @property
    def dataset_spec(self) -> str:
        return self.dataset if self.project is None else f"{self.project}:{self.dataset}"


def parse_spec(name: str) -> Spec:
    """Python twin of the column helpers above, for driver-side bookkeeping."""
    if ":" in name:
        project, rest = name.split(":", 1)
    else:
        project, rest = None, name
    if "." in rest:
        dataset, table = rest.split(".", 1)
        return Spec(project, dataset, table)
    return Spec(project, rest, None)
