"""Test that pre-filtering rows to reduce shuffling keeps results exact."""

from __future__ import annotations

import random

import pytest

from tests import samples
from tests.compare import assert_rows_equal, rows_of
from tests.samples import frame, sale
from thermotill.operators import screening
from thermotill.operators.conform import distinct_rows
from thermotill.plans.layers import Layers
from thermotill.session import TASK_SIZES

N_SALES, NOTE_LENGTH = 1000, 4000
NOTE_BYTES = N_SALES * NOTE_LENGTH


@pytest.fixture(scope="module")
def wide(tmp_path_factory) -> str:
    """Write sales with random, incompressible payment notes that stand out in shuffle metrics."""
    rng = random.Random(1)
    notes = (rng.randbytes(NOTE_LENGTH // 2).hex() for _ in range(N_SALES))
    sales = [
        sale(customer_id=f"C{n % 50}", payment_method=note)
        for n, note in enumerate(notes)
    ]
    tables = samples.feeds(sales[5:] + sales[-5:], sales[:10])
    tables["cities"] = [(sale()["city"], 0.0, 0.0)]
    return samples.write_source(tmp_path_factory.mktemp("wide"), tables)


@pytest.fixture(autouse=True)
def no_broadcast_joins(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_shuffle_write_bytes(events: list[dict]) -> int:
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


@pytest.mark.parametrize("max_words", [1, screening.MAX_WORDS])
def test_deduplication_is_exact_even_with_saturated_filter(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    rows = [
        row
        for n in range(400)
        for row in ((str(n), None), (None, str(n)), (str(n), ""))
    ]
    df = frame(spark, "x string, y string", rows + rows[:500] + [(None, None)] * 3)
    assert_rows_equal(distinct_rows(df, ["x", "y"]), [*rows, (None, None)])


def test_split_skewed_keys_isolates_hot_keys(spark):
    df = spark.range(12_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    regular_rows, skewed_rows = map(rows_of, screening.split_skewed_keys(df, ["key"]))
    assert_rows_equal(df, regular_rows + skewed_rows)
    assert len(regular_rows) > 3900 and not {(-1,), (None,)} & set(regular_rows)


def test_task_size_defaults_apply_only_when_unset(spark, wide):
    session, (explicit_key, unset_key) = spark.newSession(), TASK_SIZES
    session.conf.set(explicit_key, "1g")
    session.conf.unset(unset_key)
    Layers(session, wide)
    assert [session.conf.get(key) for key in TASK_SIZES] == [
        "1g",
        TASK_SIZES[unset_key],
    ]
