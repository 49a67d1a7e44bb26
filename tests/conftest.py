import os
from pathlib import Path

import pytest

from paxlake.operators.skew import MAX_GROUP_ROWS_KEY
from paxlake.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.rows import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "paxlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Small tasks would otherwise spend most of their time zeroing large memory pages.
            "spark.buffer.pageSize": "2m",
            # Use a zone far from UTC with daylight saving to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session configs for one test. ``None`` unsets a config."""
    original_conf = {}

    def set_conf(overrides: dict[str, str | None]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture
def tiny_groups(settings):
    """Lower the skew threshold so that any group of more than three rows is treated as skewed."""
    settings({MAX_GROUP_ROWS_KEY: "3"})
