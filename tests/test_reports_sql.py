"""Every report with a SQL definition matches it, on the regular and the odd tables."""

from pathlib import Path

import pytest

from crossload import jobs
from tests import frames

ROOT = Path(__file__).resolve().parent.parent / "crossload"
SQL = {p.stem: p for p in ROOT.glob("**/sql/*.sql")}
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


def test_every_sql_definition_has_a_job():
    assert set(SQL) == set(NAMES)
    assert len(NAMES) >= 17


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_its_sql(spark, data_dir, tables, name):
    d = f"{data_dir}/{tables}"
    df = getattr(jobs, name)(spark, d)
    spark_only, duck_only = frames.diff(df, frames.duck(d, SQL[name].read_text()))
    assert not spark_only and not duck_only, (list(spark_only)[:3], list(duck_only)[:3])
