import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tallydock.session import build_session
from tests.support.landing import LandingZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallydock tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as cleanup_stack:

        def apply_settings(settings: dict) -> None:
            for key, value in settings.items():
                previous = spark.conf.get(key, None)
                cleanup_stack.callback(
                    *(
                        (spark.conf.unset, key)
                        if previous is None
                        else (spark.conf.set, key, previous)
                    )
                )
                spark.conf.set(key, value)

        yield apply_settings


@pytest.fixture(scope="session")
def sample_tables():
    """Return a function that resolves a sample dataset name to its directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])

    def get_dataset_dir(name: str) -> str:
        if name == "odd" and not (root / name).is_dir():
            pytest.skip("the optional set of odd tables is not present")
        return str(root / name)

    return get_dataset_dir


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "in")
