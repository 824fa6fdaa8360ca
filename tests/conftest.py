import os
import tempfile

import pytest

from bosun.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bosun-tests-")
    session = build_session("local[4]", "bosun-tests", 4, {
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def tmp_folder(tmp_path):
    return str(tmp_path)
