import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")
REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers start from the session's environment; let them import the package.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def spark():
    from cumulus.session import build_session

    session = build_session(master="local[*]", shuffle_partitions=8, app_name="cumulus-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
