import pytest

from knockwatch.session import create_session
from tests import awkward
from tests.support import get_env_dir_or_skip, write_inputs


@pytest.fixture(scope="session")
def spark():
    # A time zone far from UTC, with a fractional offset, exposes any dependence on local time.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = create_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(get_env_dir_or_skip("TEST_DATA_DIR") / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return str(get_env_dir_or_skip("TEST_DATA_DIR") / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
