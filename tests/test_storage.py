"""Test tables, the warehouse and scratch storage, including recovery from interrupted writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_rows_equal
from tests.conftest import AFTER_COMMIT, AFTER_WRITE
from tests.samples import frame
from thermotill.sources.csv_feeds import write_csv
from thermotill.storage import scratch
from thermotill.storage.files import Files
from thermotill.storage.saves import VersionedFolder
from thermotill.storage.table import MIN_UPSERTS, Table
from thermotill.storage.warehouse import Warehouse

SCHEMA = "key int, value string"
STORED_ROWS = [(1, "a"), (2, "b"), (11, "c"), (21, "d"), (None, "e")]


@pytest.fixture
def table(spark, warehouse) -> Table:
    warehouse.replace("mart.letters", frame(spark, SCHEMA, STORED_ROWS))
    return warehouse.table("mart.letters")


def reopen_table(table: Table) -> Table:
    return Warehouse(table.spark, table.manifest.folder).table("mart.letters")


def test_upsert_matches_null_keys_and_preserves_existing_files(spark, table):
    original_files = set(table.read().inputFiles())
    changes = [(2, "B"), (None, "E"), (31, "F")]
    for _ in range(2):
        table.upsert(frame(spark, SCHEMA, changes), ["key"])
        assert_rows_equal(table.read(), [(1, "a"), (11, "c"), (21, "d"), *changes])
    assert original_files < set(table.read().inputFiles())


def test_key_deleted_by_upsert_can_be_reinserted_by_append(spark, table):
    table.upsert(frame(spark, SCHEMA, []), ["key"], frame(spark, "key int", [[21]]))
    assert_rows_equal(
        reopen_table(table).read(), [row for row in STORED_ROWS if row[0] != 21]
    )
    table.append(frame(spark, "value string, key int", [("d", 21)]))
    assert_rows_equal(reopen_table(table).read(), STORED_ROWS)


def test_uncommitted_upsert_is_never_visible(spark, table, stop_once):
    stop_once(*AFTER_WRITE)
    with pytest.raises(InterruptedError):
        table.upsert(frame(spark, SCHEMA, [(2, "B")]), ["key"])
    assert_rows_equal(reopen_table(table).read(), STORED_ROWS)
    reopen_table(table).upsert(frame(spark, SCHEMA, [(11, "C")]), ["key"])
    assert_rows_equal(
        table.read(), [(1, "a"), (2, "b"), (11, "C"), (21, "d"), (None, "e")]
    )


def test_truncated_manifest_falls_back_to_previous_version(spark, table, stop_once):
    stop_once(*AFTER_COMMIT)
    with pytest.raises(InterruptedError):
        table.replace(frame(spark, SCHEMA, []))
    Files(spark).write_marker(
        f"{table.manifest.folder}/_manifest/even.json", '[2, {"mart/le'
    )
    assert_rows_equal(reopen_table(table).read(), STORED_ROWS)


def test_multi_table_transaction_is_atomic(spark, warehouse, table):
    with pytest.raises(Exception, match="lost"), warehouse.together():
        assert_rows_equal(table.replace(table.read().filter("key = 1")), [(1, "a")])
        assert_rows_equal(reopen_table(table).read(), STORED_ROWS)
        warehouse.replace(
            "mart.other", table.read().selectExpr("string(raise_error('lost')) AS x")
        )
    assert_rows_equal(table.read(), STORED_ROWS)
    assert warehouse.names() == ["mart.letters"]


def test_upserts_are_compacted_into_single_parquet_folder(spark, warehouse, table):
    original_df = table.read()
    for n in range(MIN_UPSERTS):
        table.upsert(frame(spark, SCHEMA, [(1, str(n))]), ["key"])
    (folder,) = {file.rpartition("/")[0] for file in table.read().inputFiles()}
    assert_rows_equal(
        spark.read.parquet(folder), [(1, str(MIN_UPSERTS - 1)), *STORED_ROWS[1:]]
    )
    assert len(warehouse.superseded()) == MIN_UPSERTS + 1
    assert_rows_equal(original_df, STORED_ROWS)


def test_replace_drops_previous_upserts_and_companion_tables(spark, table):
    table.upsert(frame(spark, SCHEMA, [(2, "B")]), ["key"])
    table.companion("notes").replace(table.read())
    assert_rows_equal(table.replace(frame(spark, SCHEMA, [(1, "z")])), [(1, "z")])
    assert not table.companion("notes").exists()


def test_only_committed_tables_are_listed_and_counted(spark, warehouse):
    assert_rows_equal(warehouse.row_counts(), [])
    warehouse.replace("raw.full", frame(spark, SCHEMA, STORED_ROWS))
    warehouse.replace("mart.none", frame(spark, SCHEMA, []))
    Path(warehouse.root, "raw", "half_written").mkdir()
    frame(spark, SCHEMA, STORED_ROWS).write.parquet(warehouse.work_folder("temporary"))

    assert_rows_equal(warehouse.row_counts(), [("raw", "full", 5), ("mart", "none", 0)])
    assert_rows_equal(warehouse.row_counts("raw"), [("raw", "full", 5)])
    with pytest.raises(FileNotFoundError):
        warehouse.read("raw.half_written")


@pytest.mark.parametrize("name", ["sales", "raw.", "raw.../x", ".", "a.b.c"])
def test_rejects_malformed_table_names_and_path_traversal(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_unmanaged_files_are_never_overwritten(spark, warehouse, tmp_path):
    user_files = [
        Path(warehouse.root, "raw", "weather", "notes.txt"),
        tmp_path / "history.csv",
    ]
    for file in user_files:
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("keep me")
    with pytest.raises(FileExistsError):
        warehouse.replace("raw.weather", frame(spark, SCHEMA, STORED_ROWS))
    with pytest.raises(FileExistsError):
        write_csv(frame(spark, SCHEMA, STORED_ROWS), str(tmp_path), "history")
    assert all(file.read_text() == "keep me" for file in user_files)


def test_latest_committed_version_is_current_and_all_are_retained(spark, warehouse):
    def write(folder: str) -> None:
        Path(folder).mkdir(parents=True)

    def write_then_fail(folder: str) -> None:
        write(folder)
        raise InterruptedError

    versions = VersionedFolder(spark, warehouse.work_folder("weather/answers"))
    assert versions.current() is None
    *previous, latest = [versions.add(write) for _ in range(11)]
    with pytest.raises(InterruptedError):
        versions.add(write_then_fail)
    assert versions.current() == latest
    superseded = warehouse.superseded()
    assert (
        len(superseded) == 11
        and set(previous) < set(superseded)
        and latest not in superseded
    )
    assert versions.add(write) == versions.current() not in [*superseded, latest]
    assert all(Path(folder).exists() for folder in [*superseded, latest])


def test_registered_views_refresh_after_replace_and_upsert(spark, warehouse):
    warehouse.replace(
        "mart.customers", frame(spark, "customer_id string", [["a"], ["b"]])
    )
    assert warehouse.register("trial_") == ["trial_mart.customers"]
    assert_rows_equal(spark.sql("SELECT * FROM trial_mart.customers"), [["a"], ["b"]])
    warehouse.replace("mart.customers", frame(spark, "customer_id string", [["c"]]))
    assert_rows_equal(spark.sql("SELECT * FROM trial_mart.customers"), [["c"]])
    warehouse.table("mart.customers").upsert(
        frame(spark, "customer_id string", [["c"], ["d"]]), ["customer_id"]
    )
    assert_rows_equal(spark.sql("SELECT * FROM trial_mart.customers"), [["c"], ["d"]])


def test_sql_reads_tables_and_dataframes_and_drops_temp_views(spark, warehouse, table):
    temp_views = {"wanted": frame(spark, "key int", [[2], [3]])}
    result_df = warehouse.sql(
        "SELECT value FROM mart.letters JOIN wanted USING (key)", temp_views
    )
    with pytest.raises(Exception, match="missing"):
        warehouse.sql("SELECT missing FROM wanted", temp_views)
    assert not spark.catalog.tableExists("wanted") and warehouse.names() == [
        "mart.letters"
    ]
    assert_rows_equal(result_df, [["b"]])


def test_scratch_data_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with scratch.held(spark, frame(spark, SCHEMA, STORED_ROWS)) as df:
        assert_rows_equal(df, STORED_ROWS)
        file = df.inputFiles()[0]
    assert scratch.shared_folder(spark).removeprefix("file:") in file
    assert not Files(spark).exists(file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
