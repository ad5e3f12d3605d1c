"""Test column expressions against hand-computed results and Python's exact arithmetic.

All input values, including malformed ones, are synthetic.
"""

from __future__ import annotations

import csv
import io
import random
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.samples import frame
from thermotill.functions import cells, csv_text, money, quoting, regression
from thermotill.functions.bands import TEMPERATURE_BANDS, Bands
from thermotill.functions.picks import row_hash, argmax_entry
from thermotill.functions.spelling import folded


def evaluate(spark, column, values, dtype="string"):
    df = frame(spark, f"v {dtype}", [[value] for value in values])
    return [result for (result,) in df.select(column).collect()]


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_only_exact_null_markers_become_null(spark):
    non_markers = [" ", "na", " NA", "NONE", "0"]
    results = evaluate(
        spark, cells.missing_to_null("v"), [*non_markers, "", None, *cells.NULL_MARKERS]
    )
    assert results == non_markers + [None] * 20


def test_parses_only_supported_date_formats(spark):
    supported = ["2026-03-04", "04/03/2026"]
    unsupported = [
        "4/3/2026",
        "20260304",
        "2026",
        "2026-03-04 ",
        "2026/03/04",
        "2026-03-04\n",
        None,
    ]
    results = evaluate(spark, cells.MIXED_DATE.strict("v"), supported + unsupported)
    assert results == [date(2026, 3, 4)] * 2 + [None] * len(unsupported)


def test_integer_parsing_rounds_half_away_from_zero(spark):
    cases = {
        "41": 41,
        " 41.5 ": 42,
        "-2.5": -3,
        "+.5": 1,
        "7.": 7,
        "2147483647.4": 2**31 - 1,
    }
    cases |= {"0.4" + "9" * 50: 0, "0" * 50 + "7": 7, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(
        ["2147483647.5", "1e2", "41 anos", " ", ".", "\t1", "٤", "9" * 50]
    )
    assert evaluate(spark, cells.WHOLE_NUMBER.lenient("v"), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("kind", "faults"),
    [
        (
            cells.MIXED_DATE,
            ["31/02/2026", "2026-13-01", "abcd-ef-gh", "2026-1 -01", " 1/02/2026"],
        ),
        (cells.ISO_DATE, ["01/02/2026", "2026-02-30", "2026-2-3", None]),
        (cells.WHOLE_NUMBER, ["dois", "7891234567890", " "]),
        (cells.AMOUNT, ["7,2", "R$ 14.4", "NaN", "Infinity", "1e3", "1d", "--1"]),
    ],
)
def test_invalid_value_raises_in_strict_mode_and_is_null_in_lenient_mode(
    spark, kind, faults
):
    assert all(evaluate(spark, kind.is_fault("v"), faults))
    assert evaluate(spark, kind.lenient("v"), faults) == [None] * len(faults)
    with pytest.raises(Exception, match=f"v is not {kind.description}: {faults[0]}"):
        evaluate(spark, kind.strict("v"), faults[:1])


def test_cents_match_decimal_rounding(spark):
    rng = random.Random(1)
    texts = ["1.005", "-1.005", "2.675", "0.004999", "1234567890123.45", "-0.0"]
    bounds = [10, 10**4, 10**11] * 999
    texts += [
        f"{rng.randrange(-bound, bound)}.{rng.randrange(1000):03}" for bound in bounds
    ]
    results = evaluate(spark, money.cents("v"), map(float, texts), "double")
    assert results == [round_to_cents(Decimal(text)) * 100 for text in texts]


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([1.00, 1.01, None], 2.01, 1.01),
        ([-1.00, -1.01], -2.01, -1.01),
        ([0.1, 0.2], 0.3, 0.15),
        ([None], None, None),
    ],
)
def test_totals_and_means_are_exact(spark, amounts, total, mean):
    df = frame(spark, "v double", [[amount] for amount in amounts])
    assert df.select(money.total("v"), money.mean("v")).first() == (total, mean)


def test_line_totals_are_rounded_once(spark):
    lines = [
        (3, "1.005"),
        (-3, "0.335"),
        (1, "0.00499999999999"),
        (2**31 - 1, "12345678901.23"),
    ]
    df = frame(
        spark, "units int, price double", [(n, float(price)) for n, price in lines]
    )
    results = [
        total for (total,) in df.select(money.line_total("units", "price")).collect()
    ]
    assert results == [round_to_cents(n * Decimal(price)) for n, price in lines]


def test_band_lower_bounds_are_inclusive_and_null_maps_to_hottest_band(spark):
    results = evaluate(
        spark, TEMPERATURE_BANDS.of("v"), [19.9, 20.0, 27.9, 28.0, None], "double"
    )
    assert results == ["< 20C", "20-28C", "20-28C", "> 28C", "> 28C"]


@pytest.mark.parametrize(
    ("edges", "labels"), [((), "a"), ((1,), "abc"), ((2, 1), "abc"), ((1, 2), "aba")]
)
def test_rejects_invalid_band_definitions(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, tuple(labels))


def test_argmax_entry_breaks_ties_by_key_with_nulls_last(spark):
    df = frame(
        spark, "key string, score int", [("a", None), (None, -5), ("c", -5), ("b", -5)]
    )
    assert df.select(argmax_entry("key", "score")["key"]).first()[0] == "b"


def test_row_hash_distinguishes_null_positions(spark):
    df = frame(
        spark, "a string, b string", [(None, "x"), ("x", None), ("x", ""), ("", "x")]
    )
    assert df.select(row_hash(["a", "b"])).distinct().count() == 4


@pytest.mark.parametrize(
    ("points", "slope", "correlation"),
    [
        (
            [(t, 100 + 5 * t) for t in (10.0, 21.5, 33.0)]
            + [(None, 9.0), (50.0, None)],
            5,
            1,
        ),
        ([(0.1, 5.0), (0.1, 7.0), (0.1, 8.0), (30.0, None)], None, None),
        ([(10.0, 0.1), (20.0, 0.1), (35.0, 0.1), (None, 3.0)], 0, None),
    ],
)
def test_regression_slope_and_correlation(spark, points, slope, correlation):
    fit_df = frame(spark, "x double, y double", points).select(
        regression.slope("y", "x"), regression.correlation("y", "x")
    )
    assert tuple(fit_df.first()) == pytest.approx((slope, correlation))


def test_accent_folding_matches_unicode_decomposition(spark):
    names = [" São  Tupã ", "D'ÁGUA", "Ångström", "Việt", "\tÉ"]
    names += ["İzmir", "ΆΣ", "Straße", "Søn", "🍦"]
    names += [unicodedata.normalize("NFD", name) for name in names]
    decomposed = (unicodedata.normalize("NFD", name.strip(" ")) for name in names)
    expected = [
        "".join(c for c in name if not unicodedata.combining(c)) for name in decomposed
    ]
    assert evaluate(spark, folded("v"), names) == [name.lower() for name in expected]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text('a ",\\\t\x00🍦', max_size=5), min_size=1), min_size=30)
)
def test_csv_records_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate(spark, csv_text.cells("v"), buffer.getvalue().split("\n")[:-1])
        == records
    )


def test_long_quoted_field_is_not_truncated(spark):
    value = 'say "hi", ' * 50_000
    line = 'a,"' + value.replace('"', '""') + '",z'
    assert evaluate(spark, csv_text.cells("v"), [line]) == [["a", value, "z"]]


def test_sql_literals_round_trip(spark):
    text = "it's \\n ${spark.master} `x` \" \n"
    df = spark.sql(f"SELECT {quoting.text(text)}, {quoting.double(0.1 + 0.2)}")
    assert df.first() == (text, 0.1 + 0.2)
