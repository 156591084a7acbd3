import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """The folder holding the ledger at three sizes (sf0.001, sf0.01, sf0.1)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    active = SparkSession.getActiveSession()
    if active is None or not active.conf.get("spark.checkpoint.dir", None):
        # A shared folder for checkpoints and stored tables, as a cluster names one.
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgerflow-ck-", dir="/tmp"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")
