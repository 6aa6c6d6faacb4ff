import os
import tempfile

import pytest

from granary.session import ensure_checkpoint_dir, local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="granary-tests-")
    s = local_session(cores=4, shuffle_partitions=4,
                      extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    ensure_checkpoint_dir(s, os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def small():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def large():
    return sf_dir("sf0.1")


@pytest.fixture(scope="session")
def tiny():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_DIR, "odd")
