import os
import tempfile

import pytest

from txnrisk.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="txnrisk-test-")
    session = local_session("txnrisk-tests", cores="4", shuffle_partitions=8, checkpoint_dir=ckpt)
    yield session
    session.stop()
