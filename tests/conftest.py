import os
import tempfile
from collections import Counter

import pytest

from caseaudit.session import local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8, app="caseaudit-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caseaudit-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="caseaudit-out-")


def normalise(value):
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of plain tuples."""
    return Counter(tuple(normalise(v) for v in row) for row in rows)
