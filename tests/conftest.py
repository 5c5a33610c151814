import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bookframe-tests-")
    session = (SparkSession.builder.master("local[4]").appName("bookframe-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    from bookframe.session import configure
    configure(session)
    yield session
    session.stop()


@pytest.fixture()
def out_dir(spark):
    return tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
