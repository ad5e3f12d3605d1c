"""End-to-end tests on a landing folder of synthetic store exports, including malformed files."""

from __future__ import annotations

import json

import pytest

from tests.compare import assert_rows_equal
from tests.conftest import AFTER_WRITE
from tests.samples import ALIASES, frame, sale
from thermotill import cli
from thermotill.fields import HISTORY_LAYOUT, RECENT_LAYOUT


def export(layout: dict[str, str], *sales: dict) -> str:
    lines = [
        layout,
        *([record[field] for field in layout.values()] for record in sales),
    ]
    return "".join(",".join(line) + "\n" for line in lines)


FILES = {
    "monday/north.csv": export(HISTORY_LAYOUT, sale(), sale(units="two")),
    "monday/south.csv": export(HISTORY_LAYOUT, sale()),
    "monday/west 1+1.csv": export(
        HISTORY_LAYOUT | {"note": "city"}, sale(revenue="1.5")
    ),
    "tuesday/north.csv": export(
        RECENT_LAYOUT, sale(), sale(), sale(units="2 kg"), sale(city="NA")
    ),
    "tuesday/south.csv": "",
}
EXPECTED_RECONCILIATION = [
    ("monday/north.csv", "north.csv", "superseded", 2, 0, 0, 0, None),
    ("monday/south.csv", "south.csv", "superseded", 1, 0, 0, 0, None),
    ("monday/west 1+1.csv", "west 1+1.csv", "loaded", 1, 0, 0, 1, 1.5),
    ("tuesday/north.csv", "north.csv", "loaded", 4, 1, 1, 2, 14.4),
    ("tuesday/south.csv", "south.csv", "rejected", 0, 0, 0, 0, None),
]


@pytest.fixture
def folder(tmp_path) -> str:
    for name, text in FILES.items():
        (tmp_path / "landed" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landed" / name).write_text(text)
    return str(tmp_path / "landed")


def test_build_reconciles_all_lines_after_interruption(
    spark, warehouse, folder, tmp_path, stop_once
):
    alias_rows = [("source_name", "field_name", "priority"), *ALIASES]
    (tmp_path / "aliases.csv").write_text(
        "".join(f"{a},{b},{c}\n" for a, b, c in alias_rows)
    )
    weather = [{"cidade": "Frio", "data": "2026-08-10", "temp_max_c": 12.0}]
    (tmp_path / "weather.json").write_text(json.dumps(weather))
    command = ["landing", "build", folder, "--aliases", str(tmp_path / "aliases.csv")]
    command += [
        "--warehouse",
        warehouse.root,
        "--snapshot",
        str(tmp_path / "weather.json"),
    ]

    stop_once(*AFTER_WRITE, lambda table, df: table.name == "staging/sales")
    with pytest.raises(InterruptedError):
        cli.main(command)
    assert warehouse.names() == []
    cli.main(command)
    assert len(warehouse.names()) == 10
    assert_rows_equal(warehouse.read("audit.files"), EXPECTED_RECONCILIATION)
    assert_rows_equal(
        warehouse.read("quarantine.export_lines").select("units"), [["2 kg"]]
    )
    bands_df = warehouse.read("mart.flavor_band").select("temp_band", "revenue")
    assert_rows_equal(bands_df, [("< 20C", 8.7), ("> 28C", 7.2)])
