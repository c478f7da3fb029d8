import os

import pytest

from gridmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("gridmill-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_root(tables_root):
    """Small tables with nulls, repeated rows and repeated keys, when present beside the scale folders."""
    path = f"{tables_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.fixture(scope="session")
def sf001(tables_root):
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
