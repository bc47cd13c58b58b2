import tempfile

import pytest

from tidepool.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidepool-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session
