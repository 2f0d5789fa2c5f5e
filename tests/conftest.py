import os
import tempfile

import pytest

from tidemark.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="tidemark-tests", shuffle_partitions=8,
                            **{"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def sf01():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_DIR}/odd"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tidemark-test-")
