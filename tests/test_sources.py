"""Test CSV I/O, landed files, the JSON snapshot and the HTTP transport on synthetic data."""

from __future__ import annotations

import csv
import gzip
import io
import json
import random
import urllib.request
from functools import partial
from itertools import product
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F
from tests.compare import assert_rows_equal
from tests.samples import frame
from thermotill.operators.conform import SchemaMismatchError
from thermotill.sources.csv_feeds import read_csv, write_csv
from thermotill.sources.snapshot import Snapshot
from thermotill.sources.tables import SCHEMAS
from thermotill.sources.transport import http_get

WEATHER = [
    (" São\n", "2026-06-01", 0.1 + 0.2, None, 0.0),
    ("", "2026-06-02", -1e-7, None, 12.0),
]


@pytest.fixture(params=["whole files", "in blocks"])
def read(spark, configure, request):
    """Return `read_csv`, parametrized to read each file as one block or as multiple blocks."""
    if request.param == "in blocks":
        configure({"spark.sql.files.maxPartitionBytes": "700"})
    return partial(read_csv, spark)


def test_csv_round_trip_preserves_special_characters(spark, read, tmp_path):
    special_chars = 'a ",\\\n\r#\0\ufeff'
    values = [
        "".join(chars) for n in (1, 2, 3) for chars in product(special_chars, repeat=n)
    ]
    rows = [(value, "NA", value) for value in values] + [(None, None, None)] * 2
    path = write_csv(
        frame(spark, "a string, b string, c string", rows), str(tmp_path), "cells"
    )
    assert_rows_equal(read(path, marks=()), rows)
    for file in Path(path).glob("*.csv"):
        assert file.read_bytes().startswith(b"a,b,c\n")


def test_second_export_supersedes_first_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    old_path = write_csv(
        frame(spark, "a string, b string", [("1", "2")] * 9), str(tmp_path), "sales"
    )
    new_path = write_csv(
        frame(spark, "a string, b string", [("3", "")]), str(tmp_path), "sales"
    )
    assert_rows_equal(read_csv(spark, new_path), [("3", None)])
    assert_rows_equal(read_csv(spark, str(tmp_path / "sales.csv")), [("3", None)])
    assert (tmp_path / "notes.txt").exists() and any(Path(old_path).glob("*.csv"))
    with pytest.raises(ValueError):
        write_csv(frame(spark, "a string", []), str(tmp_path), "../up")


def test_columns_are_resolved_by_per_file_header(read, tmp_path):
    files = {
        "plain.csv": "a,b\n1,2\n",
        "swapped [1] 50%+é.csv": '\ufeff"b",a\r\n"4\r\n4",3\r\n\r\nN/A,5',
        "renamed.csv": "\nb,old\n7,6\n",
        "header only.csv": "b,a",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"b,a\n9,8\nshort\n1,2,long\n")
    )
    expected = [("1", "2"), ("3", "4\r\n4"), ("5", None), ("6", "7")]
    expected += [("8", "9"), (None, "short"), ("2", "1")]
    assert_rows_equal(read(str(tmp_path), {"old": "a"}).select("a", "b"), expected)
    with pytest.raises(SchemaMismatchError, match="old"):
        read(str(tmp_path))


def test_quoted_field_with_embedded_csv_can_span_blocks(read, tmp_path):
    note = "a,b\n\n" * 400
    (tmp_path / "notes.csv").write_text(f'a,b\n1,"{note}"\na,b\n"{note}","{note}"\n')
    assert_rows_equal(read(str(tmp_path)), [("1", note), ("a", "b"), (note, note)])


def test_quote_in_unquoted_field_does_not_merge_records(read, tmp_path):
    (tmp_path / "inches.csv").write_text('a,b\n1,5" cone\n2,"two\nlines"\n3,7" cone\n')
    assert_rows_equal(
        read(str(tmp_path)), [("1", '5" cone'), ("2", "two\nlines"), ("3", '7" cone')]
    )


def test_single_line_records_are_read_in_parallel(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "big.csv").write_text(
        "a,b\r\n" + "".join(f'{n},"x,y"\r\n' for n in range(500))
    )
    result_df = read_csv(spark, str(tmp_path / "big.csv"))
    assert_rows_equal(result_df, [(str(n), "x,y") for n in range(500)])
    assert result_df.select(F.spark_partition_id()).distinct().count() > 3


def test_mixed_line_endings_blank_lines_and_long_headers_do_not_drop_rows(
    read, tmp_path
):
    cases = {
        "a,b\r\n1,2\n3,4\n5,6\n": [("1", "2"), ("3", "4"), ("5", "6")],
        "a,b\n1,2\r\n3,NA\r\n": [("1", "2"), ("3", None)],
        " \na,b\n7,8\n": [("7", "8")],
        "\n" * 20_000 + "a,b\n9,9\n": [("9", "9")],
        "b" * 20_000 + ",a\nx,y": [("y", "x")],
    }
    for i, text in enumerate(cases):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    assert_rows_equal(read(str(tmp_path), {"b" * 20_000: "b"}), sum(cases.values(), []))


@pytest.mark.parametrize("text", ['a,b\n1,"never closed\n2,3\n', '"a\nb",c\n1,2\n'])
def test_unterminated_quote_or_multiline_header_raises(read, tmp_path, text):
    (tmp_path / "cut.csv").write_text(text)
    with pytest.raises(ValueError, match="cut.csv"):
        read(str(tmp_path))


def test_multiline_records_are_read_in_parallel_when_split_size_changes(
    spark, tmp_path, configure
):
    rng = random.Random(3)
    rows = [
        [f"{n}", "x" + "".join(rng.choices('ab,"\n', k=n % 30))] for n in range(2000)
    ]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([["n", "note"], *rows])
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    result_df = read_csv(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    assert_rows_equal(result_df, rows)
    assert result_df.select(F.spark_partition_id()).distinct().count() > 20


def reference_parse_csv(files):
    for file_id, _, _, text in files:
        rows = [
            fields
            for fields in csv.reader(io.StringIO(text.removeprefix("\ufeff")))
            if fields
        ]
        for record_no, fields in enumerate(rows[1:], start=1):
            yield file_id, record_no, rows[0], fields


def test_snapshot_loads_only_latest_version(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path / "snapshot"))
    for rows in (WEATHER, WEATHER[:1], [], WEATHER):
        snapshot.save(frame(spark, SCHEMAS["weather_snapshot"], rows))
        assert_rows_equal(snapshot.load(), rows)


def test_failed_save_leaves_snapshot_unchanged(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path / "snapshot"))
    weather_df = frame(spark, SCHEMAS["weather_snapshot"], WEATHER)
    failing_df = weather_df.repartition(2).withColumn(
        "data", F.expr("string(raise_error('lost'))")
    )
    with pytest.raises(Exception, match="lost"):
        snapshot.save(failing_df)
    with pytest.raises(FileNotFoundError):
        snapshot.load()
    snapshot.save(weather_df)
    with pytest.raises(Exception, match="lost"):
        snapshot.save(failing_df)
    assert_rows_equal(snapshot.load(), WEATHER)


@pytest.mark.parametrize("indent", [None, 2])
def test_snapshot_loads_json_array_and_rejects_truncated_file(spark, tmp_path, indent):
    column_names = [
        column.split()[0] for column in SCHEMAS["weather_snapshot"].split(",")
    ]
    text = json.dumps([dict(zip(column_names, row)) for row in WEATHER], indent=indent)
    (tmp_path / "whole.json").write_text("\n" * 20_000 + text)
    (tmp_path / "cut.json").write_text(text[:-30])
    assert_rows_equal(Snapshot(spark, str(tmp_path / "whole.json")).load(), WEATHER)
    with pytest.raises(Exception, match="cut.json"):
        Snapshot(spark, str(tmp_path / "cut.json")).load().collect()


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (HTTPError("", 429, "busy", {}, io.BytesIO(b"later")), (429, "later", None)),
        (TimeoutError("timed out"), (None, None, "TimeoutError: timed out")),
    ],
)
def test_http_get_returns_errors_instead_of_raising(monkeypatch, failure, answer):
    def failing_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get("https://weather.invalid/", 10) == answer
