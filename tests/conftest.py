import os
from pathlib import Path

import pytest

from tests import messy
from tests.building import write_tables
from tests.settings import CLUSTER_CONFIG
from tillsight.session import build_session
from tillsight.sources import storage


@pytest.fixture(scope="session")
def start_session(tmp_path_factory):
    """Return a factory that gets the active SparkSession or creates one with extra config."""
    base_config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }

    def get_or_create(extra_config: dict[str, str] | None = None):
        # Allow two attempts per task so that failures are retried, as on a cluster.
        return build_session("tests", "local[*,2]", base_config | (extra_config or {}))

    return get_or_create


@pytest.fixture(scope="module")
def spark(start_session):
    return start_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(messy.tables(), [])
    )


@pytest.fixture
def configure(spark):
    """Override Spark config for the duration of one test."""
    original_config = {}

    def apply_overrides(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    configure(CLUSTER_CONFIG)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the next commit to the named table fail after its data files have been written."""
    publish_text = storage.publish_text

    def inject_failure(table: str) -> None:
        def fail_once(spark, path, text):
            if f"/{table}/" not in path:
                return publish_text(spark, path, text)
            monkeypatch.setattr(storage, "publish_text", publish_text)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(storage, "publish_text", fail_once)

    return inject_failure


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Make a job fail right after its next commit, before it can record completion."""
    publish_text = storage.publish_text

    def publish_and_fail(spark, path, text):
        publish_text(spark, path, text)
        monkeypatch.setattr(storage, "publish_text", publish_text)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(storage, "publish_text", publish_and_fail)
