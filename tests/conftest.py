import os
import tempfile

import pytest
from pyspark import SparkConf

from parcelytics.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not SparkConf().get("spark.checkpoint.dir", None):
        # tests run on one machine, so a private folder can stand in for the
        # cluster's shared one
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="parcelytics-tests-")
    session = build_session("local[*]", app_name="parcelytics-tests", shuffle_partitions=8, extra_conf=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")
