"""Small source tables for tests. All names, sales and responses, valid or not, are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
import unicodedata
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from thermotill.fields import FIELDS, HISTORY_LAYOUT, RECENT_LAYOUT
from thermotill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

RUN_DATES = [date(2026, 9, day) for day in (3, 5, 8, 12)]
CITIES = [
    ("São Tupã", -20.5, -45.25),
    ("Olho d'Água", -9.0, -37.0),
    ("Frio", -30.0, -51.0),
]
ALIASES = [
    *((name, field, 1) for name, field in HISTORY_LAYOUT.items()),
    *((name, field, 2) for name, field in RECENT_LAYOUT.items()),
    ("filial", "store_id", 2),
    ("o'clock ${x}", "flavor", 0),
]

DEFAULT_SALE = {
    "sale_date": "2026-08-10",
    "store_id": "S1",
    "city": "Frio",
    "customer_id": "C1",
    "customer_name": "Ana",
    "customer_age": "30",
    "customer_gender": "F",
    "product": "Cone",
    "flavor": "Lime",
    "units": "2",
    "unit_price": "3.6",
    "revenue": "7.2",
    "payment_method": "cash",
}


def make_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(columns)
        }
    )


def frame(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def sale(**overrides: str | None) -> dict[str, str | None]:
    return DEFAULT_SALE | overrides


def make_raw_sales_df(spark: SparkSession, sales: Sequence[Mapping]) -> DataFrame:
    """Build a sales DataFrame with one string column per canonical field."""
    schema = ", ".join(f"{field} string" for field in FIELDS)
    return frame(spark, schema, [[row[field] for field in FIELDS] for row in sales])


def feeds(
    history: Sequence[Mapping], recent: Sequence[Mapping] = ()
) -> dict[str, list]:
    return {
        "sales_history": [
            [row[field] for field in HISTORY_LAYOUT.values()] for row in history
        ],
        "sales_recent": [
            [row[field] for field in RECENT_LAYOUT.values()] for row in recent
        ],
    }


def write_source(source_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write all source tables as Parquet. Tables missing from `tables` are written empty."""
    source_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def add_file(source_dir: Path, name: str, rows: Sequence) -> None:
    """Append a Parquet part file to a source table stored as a directory."""
    table_dir = source_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[name], rows), table_dir / f"part-{part_number}.parquet"
    )


def make_weather_response(
    days: Sequence, max_temps: Sequence, **overrides: Sequence | None
) -> str:
    daily = {
        "time": days,
        "temperature_2m_max": max_temps,
        "temperature_2m_min": [10] * len(days),
        "precipitation_sum": [0.0] * len(days),
    }
    payload = {
        key: values for key, values in (daily | overrides).items() if values is not None
    }
    return json.dumps({"elevation": 12, "daily": payload})


def make_geocoder_response(*coords: tuple[float, float]) -> str:
    return json.dumps(
        {"results": [{"longitude": lon, "latitude": lat} for lat, lon in coords]}
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    days = [date(2026, 7, 25) + timedelta(days=n) for n in range(34)]
    history = _make_dirty_sales(rng, days[:30], 900) + _make_edge_case_sales(days)
    history += rng.choices(history, k=40)
    recent = _make_dirty_sales(rng, days[20:], 150) + rng.sample(history, 25)
    recent += [sale(store_id="NEW", customer_id="NEWCOMER", units="51")] * 2
    return feeds(history, recent) | {
        "sales_files": _make_edge_case_files(rng, days),
        "column_aliases": ALIASES,
        "cities": CITIES,
        "geocode_responses": _make_edge_case_geocodes(),
        "weather_responses": _make_edge_case_weather(rng, days),
        "weather_snapshot": _make_edge_case_snapshot(rng, days),
    }


def _make_dirty_sales(
    rng: random.Random, days: Sequence[date], n_rows: int
) -> list[dict]:
    known_cities = [city for city, _, _ in CITIES]
    dirty_cities = [
        " frio ",
        unicodedata.normalize("NFD", known_cities[0]),
        "SAO TUPA",
        "Nowhere",
        "Mute",
    ]
    ages = ["24", "24.5", "44.49", " 45", "65.", "-0.5", "1e1", "4" * 12]
    units = ["1", "2", "+3", "2.5", " 3", "0", "-2", "-1.5"] * 3 + ["50", "50.5"]
    sales = []
    for _ in range(n_rows):
        day, store = rng.choice(days), rng.randrange(6)
        row = {
            "sale_date": rng.choice(
                [str(day)] * 8 + [f"{day:%d/%m/%Y}", f"{day} ", "4/7/2026"]
            ),
            "store_id": ["S1", "S2", "s1", "Z", "É", "🍦"][store],
            "city": (
                known_cities[store % 3]
                if rng.random() < 0.9
                else rng.choice(dirty_cities)
            ),
            "customer_id": f"C{rng.randrange(25) + 22 * store}",
            "customer_name": rng.choice(
                ["Ana", "ana", 'Bo "B", Jr', "back\\", "a\r\nb", " "]
            ),
            "customer_age": rng.choice(ages),
            "customer_gender": rng.choice(["F", "M", "f", " "]),
            "product": rng.choice(["Cone", "CONE", "Cup", "Tub"]),
            "flavor": rng.choice(["Lime", "Fig, Honey", "lime "]),
            "units": rng.choice(units),
            "unit_price": rng.choice(
                ["7.2", "7.20", "1.005", ".5", "0.333333333333333"]
            ),
            "revenue": rng.choice(
                ["7.2", "14.40 ", "1.005", "-1.005", "2.675", "0", "190.01"]
            ),
            "payment_method": rng.choice(["cash", "CASH", "card"]),
        }
        null_markers = [None, "", "NA", "#N/A N/A", "-1.#IND"]
        sales.append(
            {
                f: rng.choice(null_markers) if rng.random() < 0.04 else row[f]
                for f in FIELDS
            }
        )
    return sales


def _make_edge_case_sales(days: Sequence[date]) -> list[dict]:
    return [
        dict.fromkeys(FIELDS),
        sale(
            store_id="UNPAID",
            customer_id="OWES",
            customer_name=None,
            revenue=None,
            units=None,
        ),
        sale(store_id="REFUNDS", customer_id="RETURNS", revenue="-1.00"),
        sale(store_id="REFUNDS", customer_id="RETURNS", revenue="-1.01"),
        *(sale(store_id=store, customer_id="TIED") for store in ("TIE2", None, "TIE1")),
        *(
            sale(store_id="TWINS", customer_id="TWIN", revenue=amount)
            for amount in ("7.2", "7.20")
        ),
        *(
            sale(store_id="FLAT", customer_id=None, sale_date=str(day))
            for day in days[:14]
        ),
        *(
            sale(store_id="SPIKE", customer_id="FAN", sale_date=str(day))
            for day in days[:28]
        ),
        sale(store_id="SPIKE", sale_date=str(days[0]), units="500", revenue="1800"),
    ]


def _make_edge_case_files(rng: random.Random, days: Sequence[date]) -> list[tuple]:
    def make_csv(
        layout: Sequence[tuple[str, str]], line_end: str = "\n", extra=()
    ) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_end)
        writer.writerow(name for name, _ in layout)
        for row in [*_make_dirty_sales(rng, days, 12), *extra]:
            writer.writerow(
                (row[field] or "").replace("\r\n", " ") for _, field in layout
            )
        return buffer.getvalue()

    old_layout = list(HISTORY_LAYOUT.items())
    new_layout = list(RECENT_LAYOUT.items())
    malformed_sales = [
        sale(sale_date="31/06/2026", units="two"),
        sale(sale_date="abcd-ef-gh", unit_price="7,2"),
        sale(units="7891234567890", revenue="R$ 14.4"),
        sale(units="2147483647.5", revenue=" "),
    ]
    conflicting_aliases = [
        ("dt_venda", "flavor"),
        ("filial", "city"),
        ("id_loja", "product"),
    ]
    conflicting_aliases += [("sabor", "units"), ("o'clock ${x}", "customer_age")]
    files = [
        ("a.csv", make_csv(old_layout, extra=malformed_sales)),
        ("b.csv", "\ufeff" + make_csv(new_layout, "\r\n").rstrip()),
        (
            "late ü.csv",
            "\n\r\n"
            + make_csv(old_layout[::-1])
            + "\n\nshort,line\n"
            + "x," * 20
            + '\n""\n \n',
        ),
        ("c.csv", make_csv([*old_layout, *conflicting_aliases])),
        (
            "d.csv",
            make_csv(
                [
                    ("DATA_VENDA", "sale_date"),
                    ("a,b", "city"),
                    ("", "city"),
                    *old_layout[3:],
                ]
            ),
        ),
        ("a.csv", make_csv(new_layout)),
        ("b.csv", ""),
        ("A.csv", ",".join(HISTORY_LAYOUT)),
        ("c.csv", make_csv(old_layout)),
        ("e.csv", "\ufeff\n"),
    ]
    arrival_days = [1, 2, 30, 20, 5, 1, 16, 8, 9, 10]
    return [
        (file_id, name, datetime(2026, 8, day, 23, 30), text)
        for file_id, ((name, text), day) in enumerate(zip(files, arrival_days), start=1)
    ]


def _make_edge_case_geocodes() -> list[tuple]:
    valid_body = make_geocoder_response((-1.23456, 7), (50.0, 60.0))
    responses = [
        (200, valid_body),
        (200, make_geocoder_response()),
        (200, '{"results": null}'),
        (200, "{}"),
        (500, valid_body),
        (None, valid_body),
        (200, None),
        (200, valid_body[:-5]),
        (200, valid_body + " and more"),
        (302, valid_body),
        (200, "<html></html>"),
    ]
    requests = [(city, run_date) for run_date in RUN_DATES for city, _, _ in CITIES]
    rows = [(*request, *response) for request, response in zip(requests, responses)]
    return [*rows, rows[0], ("Nowhere", date(2026, 9, 20), 200, valid_body)]


def _make_edge_case_weather(rng: random.Random, days: Sequence[date]) -> list[tuple]:
    def make_valid_body() -> str:
        return make_weather_response(
            [str(day) for day in days[4:]], [_random_max_temp(rng) for _ in days[4:]]
        )

    city_a, city_b, city_c = (city for city, _, _ in CITIES)
    day = str(days[5])
    edge_case_dates = [day, None, "2026-02-30", "26-8-1", "2026-09-30", day]
    rows = [
        (city_a, RUN_DATES[0], 200, make_valid_body()),
        (city_b, RUN_DATES[0], 429, make_valid_body()),
        *(
            (city, RUN_DATES[1], 200, make_valid_body())
            for city in (city_a, city_b, city_c, "Nowhere")
        ),
        (
            city_a,
            RUN_DATES[2],
            200,
            make_weather_response(edge_case_dates, [35, 1, 2, 3, None, None]),
        ),
        (city_b, RUN_DATES[2], 200, make_weather_response([day], [20.5, 21.5])),
        (city_c, RUN_DATES[2], 200, make_weather_response([day], ["20.5"])),
        (city_a, RUN_DATES[3], 200, make_valid_body()[:-20]),
        (city_b, RUN_DATES[3], 200, make_weather_response([], [])),
        (city_c, RUN_DATES[3], 200, make_valid_body()),
        (
            "Nowhere",
            RUN_DATES[3],
            200,
            make_weather_response([day], [1], precipitation_sum=None),
        ),
    ]
    return [*rows, rows[2]][::-1]


def _make_edge_case_snapshot(rng: random.Random, days: Sequence[date]) -> list[tuple]:
    rows = [
        (
            city,
            str(day),
            _random_max_temp(rng),
            9.5,
            rng.choice([None, 0.0, 0.9, 1.0, 12.5]),
        )
        for i, (city, _, _) in enumerate(CITIES)
        for day in days[1 : 34 - i * 2]
        if rng.random() < 0.92
    ]
    rows.append(("Frio", str(days[0]), 24.0, None, 0.0))
    return [*rows, ("Mute", str(days[9]), None, None, None)]


def _random_max_temp(rng: random.Random) -> float | None:
    return rng.choice(
        [None, -2.5, 18.0, 19.9, 20.0, 23.4, 24.0, 27.9, 28.0, 30.0, 33.3]
    )
