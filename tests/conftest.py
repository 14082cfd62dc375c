import os
import tempfile

import pytest

from tiffin.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tiffin-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g",
                                        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tiffin-test-wh-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
