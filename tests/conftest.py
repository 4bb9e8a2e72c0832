import os
from pathlib import Path

import pytest

from dimweave.session import get_local_session
from tests import made_up
from tests.brute_force.world import World


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session()
    session.sparkContext.setLogLevel("FATAL")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> World:
    return World(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[tuple]]:
    return made_up.generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd(odd_tables, tmp_path_factory) -> World:
    return World(
        made_up.write_data_folder(tmp_path_factory.mktemp("odd"), **odd_tables)
    )
