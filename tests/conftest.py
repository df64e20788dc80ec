import os
import tempfile

import pytest

from plinth.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="plinth-test-ckpt-")
    session = build_session("local[4]", "plinth-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def tmp_dir(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def sf_small_root() -> str:
    return os.path.join(data_root(), "sf0.001")
