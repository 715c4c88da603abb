import os
import shutil
import tempfile

import pytest

from wattlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="wattlens-test-")
    session = build_session(master="local[8]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()
    shutil.rmtree(ckpt, ignore_errors=True)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")
