"""Test that the shuffle partition count scales with input size, keeping data per task bounded."""

from __future__ import annotations

import pytest

from tests import samples
from tests.samples import sale
from thermotill import session
from thermotill.sources.tables import read_table
from thermotill.storage.files import Files

N_SALES = 2000


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    sales = [
        sale(customer_id=f"C{n}", store_id=f"S{n % 200}", city=f"Town {n % 200}")
        for n in range(N_SALES)
    ]
    return samples.write_source(
        tmp_path_factory.mktemp("many"), samples.feeds(sales, sales[:5])
    )


@pytest.fixture
def narrow(spark):
    """Return a session with one shuffle partition and AQE coalescing effectively disabled."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", 1)
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return new_session


def simulate_large_input(spark, source: str, monkeypatch) -> None:
    n_bytes = Files(spark).size(f"{source}/sales_history.parquet")
    monkeypatch.setattr(
        session, "PARQUET_BYTES_PER_PARTITION", n_bytes // 12, raising=False
    )


def get_max_task_shuffle_rows(events: list[dict]) -> int:
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


def test_partition_count_never_decreases_and_respects_user_override(narrow):
    def scale_to(n_partitions: int) -> str | None:
        session.scale_shuffle_partitions(
            narrow, n_partitions * session.PARQUET_BYTES_PER_PARTITION
        )
        return narrow.conf.get(session.INITIAL_PARTITIONS, None)

    assert list(map(scale_to, (0, 1, 50, 7, 600))) == [None, None, "50", "50", "600"]
    narrow.conf.set(session.INITIAL_PARTITIONS, 5)
    assert scale_to(900) == "5"


def test_input_size_includes_feeds_matched_by_glob(narrow, source, monkeypatch):
    simulate_large_input(narrow, source, monkeypatch)
    assert read_table(narrow, f"{source}*", "sales_history").count() == N_SALES
    assert narrow.conf.get(session.INITIAL_PARTITIONS) == "12"
