import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

from crossload.warehouse import Location, Locations, create_dataset


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("crossload-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.sparkContext.setCheckpointDir(d)
        session.conf.set("spark.checkpoint.dir", d)
    yield session


class Warehouse:
    """A fresh pair of locations (us, eu) under the checkpoint folder, unique database names."""

    def __init__(self, spark):
        self.spark = spark
        self.tag = uuid.uuid4().hex[:8]
        base = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/t-{self.tag}"
        self.base = base
        self.locations = Locations(
            [
                Location("us", f"{base}/us/warehouse", f"{base}/us/staging"),
                Location("eu", f"{base}/eu/warehouse", f"{base}/eu/staging"),
            ]
        )

    def db(self, name: str, location: str = "us") -> str:
        full = f"{name}_{self.tag}"
        if not self.spark.catalog.databaseExists(full):
            create_dataset(self.spark, self.locations, full, location)
        return full

    def name(self, name: str) -> str:
        return f"{name}_{self.tag}"


@pytest.fixture
def wh(spark) -> Warehouse:
    return Warehouse(spark)
