import os
from pathlib import Path

import pytest

from barworks.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="barworks-tests", shuffle_partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")
