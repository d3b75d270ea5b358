import os
import tempfile

import pytest

from lakelab.session import build_session, ensure_checkpoint_dir

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("lakelab-tests", master="local[4]", shuffle_partitions=8,
                      extra={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="lakelab-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd") if os.path.isdir(data_dir("odd")) else os.path.join(os.path.dirname(DATA_ROOT), "odd")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="lakelab-out-")
