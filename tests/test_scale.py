"""Scalability tests based on task metrics from the Spark event log.

`SMALL_CLUSTER_CONFIG` simulates a large cluster on small data: broadcast joins are disabled,
and partition size thresholds are lowered to a few kilobytes.
"""

from __future__ import annotations

import json
import random
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests import samples
from tests.samples import sale
from thermotill.catalog import discover_entry_points
from thermotill.fields import HISTORY_LAYOUT
from thermotill.incremental.warehouse import merge_exports, initialize_empty_warehouse
from thermotill.sources.tables import SCHEMAS, read_table
from thermotill.storage import scratch

N_SALES = 24_000

SMALL_CLUSTER_CONFIG = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> str:
    """Write skewed sales: a third each from one duplicated row, one store-day and one customer."""
    rng = random.Random(6)
    folder = tmp_path_factory.mktemp("skewed")
    days = [str(date(2026, 8, 1) + timedelta(days=n)) for n in range(30)]
    sales = []
    for n in range(N_SALES // 3):
        store_day = {
            "store_id": f"S{n % 200}",
            "city": f"T{n % 200}",
            "sale_date": rng.choice(days),
        }
        sales += [
            sale(),
            sale(customer_id=f"C{n}", revenue=str(n)),
            sale(revenue=str(n), **store_day),
        ]
    rng.shuffle(sales)
    for part in range(4):
        for name, rows in samples.feeds(sales[part::8], sales[part + 4 :: 8]).items():
            samples.add_file(folder, name, rows)
    cities = ["Frio", *(f"T{n}" for n in range(200))]
    weather = [
        (city, day, rng.randrange(400) / 10, 0.0, 0.0)
        for city in cities
        for day in days
    ]
    samples.add_file(folder, "weather_snapshot", weather)
    return str(folder)


@contextmanager
def event_log(spark, folder: Path) -> Iterator[list[dict]]:
    """Capture Spark events from the `with` block. The yielded list is only populated on exit."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    events = []
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events") as log_file:
        events.extend(map(json.loads, log_file))


def count_io_rows(events: list[dict]) -> tuple[int, int]:
    """Return the number of rows read from and written to files across all tasks."""
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    n_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    return n_read, sum(task["Output Metrics"]["Records Written"] for task in tasks)


def test_exports_in_single_file_are_parsed_in_parallel(spark, warehouse, tmp_path):
    lines = samples.feeds([sale(customer_id=f"C{n}") for n in range(20)])[
        "sales_history"
    ]
    text = "\n".join(map(",".join, [HISTORY_LAYOUT, *lines]))
    exports = [
        {"file_id": n, "file_name": f"{n}.csv", "csv_text": text} for n in range(100)
    ]
    source = samples.write_source(tmp_path / "source", {})
    exports_df = spark.createDataFrame(exports, SCHEMAS["sales_files"])
    single_file_df = scratch.materialize(exports_df.coalesce(1))
    initialize_empty_warehouse(warehouse, read_table(spark, source, "weather_snapshot"))
    with event_log(spark, tmp_path) as events:
        merge_exports(warehouse, single_file_df, HISTORY_LAYOUT)

    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    assert warehouse.read("staging.sales").count() == 2000
    assert max(task["Output Metrics"]["Records Written"] for task in tasks) < 1000


@pytest.mark.parametrize(
    "name", ["temperature_effect", "store_catchment_groups", "inject_blanks"]
)
def test_intermediate_results_are_not_persisted_on_executors(spark, awkward, name):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    result_df = discover_entry_points()[name](spark, awkward)
    assert set(get_persistent_rdds()) <= initial_rdd_ids and not result_df.isEmpty()


def test_date_filter_on_staged_sales_uses_data_skipping(spark, warehouse, tmp_path):
    date_expr = "date_add(DATE'2026-06-01', int(id % 90)) AS sale_date"
    df = warehouse.replace(
        "staging.sales", spark.range(0, 900_000, 1, 1).selectExpr("id", date_expr)
    )
    with event_log(spark, tmp_path) as events:
        assert df.filter("sale_date = DATE'2026-07-04'").count() == 10_000
    assert count_io_rows(events)[0] <= 40_000
