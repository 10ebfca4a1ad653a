import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables; the parent folder comes from TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from orderflow.session import build_session

    ckpt = str(tmp_path_factory.mktemp("ckpt"))
    s = build_session(extra={"spark.checkpoint.dir": ckpt, "spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.path.dirname(data_root("sf0.01")), "odd")
