from __future__ import annotations

import os

import pytest

from tests import samples
from thermotill.session import build_session
from thermotill.storage.files import Files
from thermotill.storage.table import Table
from thermotill.storage.warehouse import Warehouse

# Fault injection points for `stop_once`: after an uncommitted write, and right after the commit.
AFTER_WRITE = (Table, "_write")
AFTER_COMMIT = (
    Files,
    "write_marker",
    lambda files, path, *content: "/_manifest/" in path,
)


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    """Path to the smallest provided test dataset."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to a provided test dataset large enough to measure model accuracy."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a generated dataset in which most rows are edge cases."""
    return samples.write_source(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a generated dataset whose tables are all empty."""
    return samples.write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["awkward", "empty", "medium"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that patches a method to raise once, after a matching call completes."""

    def inject_failure(target: type, method_name: str, when=lambda *args: True) -> None:
        original_method = getattr(target, method_name)

        def call_then_raise(*args):
            result = original_method(*args)
            if when(*args):
                monkeypatch.setattr(target, method_name, original_method)
                raise InterruptedError("stopped by the test")
            return result

        monkeypatch.setattr(target, method_name, call_then_raise)

    return inject_failure
