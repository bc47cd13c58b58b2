import os
import tempfile
from pathlib import Path

import pytest

from tidepool.session import build_session

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


def scale_dir(sf: str = "0.01") -> str:
    return str(DATA_DIR / f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidepool-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf01():
    return scale_dir("0.01")


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("0.001")


@pytest.fixture(scope="session")
def odd():
    return str(DATA_DIR / "odd")
