import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from partnerlake.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="partnerlake-tests")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request) -> str:
    root = _data_root()
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {request.param}")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="partnerlake-case-")
