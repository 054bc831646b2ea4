import os
import sys
import tempfile
import time

# Collected timestamps are naive datetimes in the process zone; read them as UTC.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers import the package from here as well.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pagetally.session import build_session

    session = build_session(
        "pagetally-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={"spark.sql.ansi.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pagetally-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pagetally-run-")
