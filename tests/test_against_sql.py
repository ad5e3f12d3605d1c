"""Check that each entry point with reference SQL returns the same result on Spark and DuckDB."""

from __future__ import annotations

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.compare import assert_matches_sql
from thermotill.catalog import discover_entry_points
from thermotill.session import run_concurrently

JOBS = discover_entry_points()


def get_reference_sql(name: str) -> str | None:
    module = JOBS[name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_result_matches_reference_sql(spark, awkward, empty, small, name):
    def check_source(source_dir: str) -> None:
        try:
            assert_matches_sql(
                JOBS[name](spark, source_dir), get_reference_sql(name), source_dir
            )
        except Exception as exc:
            exc.add_note(f"on the tables in {source_dir}")
            raise

    run_concurrently(
        spark, *(partial(check_source, path) for path in (awkward, empty, small))
    )


@pytest.mark.parametrize(
    ("name", "position"),
    [
        ("revenue_by_band", "band_order"),
        ("custom_bands", "band_order"),
        ("top_customers", "revenue_rank"),
        ("value_counts", "frequency_rank"),
    ],
)
def test_ranked_reports_are_sorted_by_rank(spark, awkward, name, position):
    ranks = [row[position] for row in JOBS[name](spark, awkward).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
