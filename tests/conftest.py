import os
import tempfile

import pytest

from gridworks.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="gridworks-test-")
    session = build_session("local[4]", shuffle_partitions=4, app_name="gridworks-tests",
                            checkpoint_dir=os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gridworks-scratch-")
