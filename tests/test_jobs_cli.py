"""The command line runs one job over a folder of tables and writes its result."""

import pyarrow.parquet as pq

from crossload import jobs


def test_cli_writes_the_job_result(spark, sf, wh):
    out = f"{wh.base}/reports/copy_retry_outcomes"
    jobs.main(["copy_retry_outcomes", sf, out])
    written = pq.read_table(out.replace("file:", "")).num_rows
    assert written == jobs.copy_retry_outcomes(spark, sf).count() > 0


def test_every_listed_job_exists():
    assert all(callable(getattr(jobs, name)) for name in jobs.JOBS)
