"""Builders for small test datasets. All data, including malformed records, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.xlsx_files import build_workbook
from tillstar.schemas.inputs import DATASET_TABLES, SHEET_HEADERS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}

# Twelve invoice lines, each covering one business rule of the two star schemas.
EDGE_CASE_LINES = [
    (1, "1001", "A1", "RED LAMP", 2, datetime(2011, 1, 1, 10), 5.0, 10, "France"),
    (2, "1001", "B2", "RECYCLED BAG", 3, datetime(2011, 1, 1, 10), 2.0, 10, "France"),
    (3, "1002", "A1", "BLUE MUG BAG", 1, datetime(2011, 4, 4, 9), 4.0, 20, "Spain"),
    (4, "1003", "C3", None, 4, datetime(2011, 4, 5, 9), 1.5, 20, "Germany"),
    (5, "C1004", "B2", "RECYCLED BAG", -1, datetime(2011, 5, 1, 12), 2.0, 10, "France"),
    (6, "1005", "D4", "GIFT CARD", 5, datetime(2011, 6, 1, 8), 1.0, None, "Spain"),
    (7, "1006", "D4", "GIFT CARD", 1, datetime(2011, 6, 2, 8), 0.0, 10, "France"),
    (8, "1007", "B2", "RECYCLED BAG", 0, datetime(2011, 7, 1, 8), 2.0, 10, "France"),
    (9, None, "B2", "RECYCLED BAG", 1, datetime(2011, 7, 2, 8), 2.0, 10, "France"),
    (10, "1008", "E5", "CANDLE", 2, datetime(2010, 12, 8, 23, 59), 3.0, 30, "Spain"),
    (11, "1009", "E5", "CANDLE", 1, datetime(2010, 12, 9), 3.0, 30, "Spain"),
    (12, "1010", "E5", "CANDLE", 7, datetime(2011, 12, 9, 12, 50), 3.0, 30, "Spain"),
]


def to_sheet_rows(lines: list[tuple]) -> list[list]:
    """Convert typed invoice lines to worksheet rows with a header and Excel serial dates."""

    def to_cell(value: object) -> object:
        is_date = isinstance(value, datetime)
        return (
            (value - datetime(1899, 12, 30)) / timedelta(days=1) if is_date else value
        )

    return [
        list(SHEET_HEADERS),
        *[[to_cell(value) for value in line[1:]] for line in lines],
    ]


def write_table(path: Path, table: str, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the named dataset table's schema."""
    columns = DATASET_TABLES[table]
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_dataset(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every dataset table to ``data_dir``. Tables not provided are written empty."""
    for table in DATASET_TABLES:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, infinities, ties, hot keys, extreme IDs and unusual text."""
    rng = random.Random(7)
    choice = rng.choice

    def make_ids(count: int) -> list[int]:
        extremes = [-(2**63), -5, 0, 2**40, 2**63 - 1]
        return rng.sample(
            extremes + rng.sample(range(1, 10**6), count - len(extremes)), count
        )

    # U+FF5E sorts before U+1F381 by code point but after it in UTF-16.
    stock_codes = (
        ["HOT"] * 12
        + ["", " A1\t", "a1", "\uff5e", "\U0001f381", None]
        + list("BCDEFGHIJKLMNO")
    )
    descriptions = [
        None,
        "",
        "nan",
        "Unknown",
        "BAG AND MUG",
        "cabbage",
        "\u3000Recycled card\u0085",
    ]
    descriptions += [
        'say "hi", C:\\',
        "two\r\nlines",
        "tea candle",
        "x" * 5000 + " LAMP",
    ]
    countries = ["United Kingdom"] * 4 + [
        "united kingdom",
        "\u00a0France",
        "",
        None,
        "Åland",
        "ALL",
    ]
    customers = [7] * 5 + [None, -1, -9, 0, 2**62, *range(20, 28)]
    timestamps = [
        datetime(2025, 6, 27),
        datetime(2025, 6, 27, 0, 0, 0, 1),
        datetime(2024, 6, 27),
        None,
    ]
    timestamps += [
        datetime(2024, 6, 26, 23, 59, 59),
        datetime(2025, 3, 9, 2, 30),
        datetime(2024, 12, 30),
    ]
    timestamps += [
        datetime(2023, 3, 1) + timedelta(hours=1500 * step) for step in range(13)
    ]
    quantities = [None, -3, -1, 0, 1, 1, 2, 2, 6, 12, 40_000]
    prices = [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -2.5,
        *[0.005, 1.005, 2.5, 2.5, 3.0, 250.0] * 4,
    ]
    line_choices = (
        stock_codes,
        descriptions,
        quantities,
        timestamps,
        prices,
        customers,
        countries,
    )
    invoices = [None, "", " 9 ", *["long"] * 40, *map(str, range(400))]
    # Two low-spend customers who repeatedly buy the same bundle and have no recent purchases.
    repeat_customer_lines = [
        (
            10**7 + n,
            f"R{n // 2}",
            "XY"[n % 2],
            "SET",
            1,
            datetime(2023, 5, 1),
            2.5,
            90 + n // 8,
            "Peru",
        )
        for n in range(16)
    ] + [(10**8, "R8", "Z", "ONE", 1, datetime(2023, 5, 1), 2.5, 90, "Peru")]

    numbers = [
        None,
        "",
        " 4 ",
        "2.6",
        "-0.5",
        "-2",
        "1e2",
        "+3.",
        ".5",
        "1e15",
        "1e999",
        "4 pcs",
    ]
    numbers += [
        "2,35",
        "inf",
        "NaN",
        "7.5d",
        "0x10",
        "١٢",
        "1_0",
        "17.0",
        "5\n",
        ".",
    ] + ["3"] * 8
    dates = [
        None,
        "",
        "2024-02-30 10:15",
        "31/01/2025",
        "2024-02",
        "2024-1-5",
        "2024-03-10 24:00",
    ]
    dates += ["2024-03-10T02:30:00Z", "2024-03-10 02:30:00.5", "2024-03-10 02:30:60"]
    dates += ["2024-02-29", " 2024-03-10 02:30\n", "2024-11-03T01:30:15"] * 4
    cell_choices = (
        invoices,
        stock_codes,
        descriptions,
        numbers,
        dates,
        numbers,
        numbers,
        countries,
    )

    dim_keys = [None, 1, 1, 1, 2, 3, 4, 99]
    date_keys = [None, 20230630, 20240229, 20230229, 220517, -20230630, 120230630, 0]
    amounts = [None, nan, inf, 2.5, 5.0, -2.5]
    load_times = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 3, 12, 23, 59),
        datetime(2023, 3, 13),
    ]
    fact_choices = (
        range(150),
        date_keys,
        dim_keys,
        dim_keys,
        dim_keys,
        invoices,
        quantities,
        prices,
    )
    fact_choices += (amounts, amounts, [None, 0, 1, 2], load_times)

    class_means = {
        "a": 0.0,
        "A ": 1.2,
        "b.`c`": 2.4,
        "\uff5e": 3.6,
        "\U0001f381": 4.8,
        None: 2.0,
    }
    sample_ids = make_ids(240)
    flowers = [(sample_ids[0], 9.0, 9.0, -3.0, 1.0, "alone")]
    for sample_id in sample_ids[1:]:
        label = choice(list(class_means))
        features = [round(rng.gauss(class_means[label], 0.6), 1) for _ in range(4)]
        if rng.random() < 0.3:
            features = [1.0, 1.0, 1.0, 1.0]
        if rng.random() < 0.08:
            features[rng.randrange(4)] = choice([None, nan, inf, -inf])
        flowers.append((sample_id, *features, label))

    groceries = [
        "jam",
        "jam",
        "Jam",
        " jam",
        "",
        None,
        "beans, tinned",
        "\uff5e",
        "\U0001f381",
    ]

    def make_basket() -> list | None:
        bundle = choice([[], [], ["rye", "jam"], ["rye", "\uff5e", "\U0001f381"]])
        return choice(
            [None, [], *[bundle + rng.sample(groceries, rng.randrange(5))] * 12]
        )

    def make_embedding() -> list | None:
        values = [rng.gauss(0, 1) for _ in range(64)]
        malformed = [
            None,
            values[:63],
            [*values, 1.0],
            [None, *values[1:]],
            [nan, *values[1:]],
        ]
        return choice(malformed + [[0.5] * 64] * 10 + [values] * 30)

    workbook = build_workbook(to_sheet_rows(EDGE_CASE_LINES))
    return {
        "invoice_lines": [
            (n, choice(invoices), *map(choice, line_choices)) for n in make_ids(900)
        ]
        + repeat_customer_lines,
        "invoice_cells": [(n, *map(choice, cell_choices)) for n in make_ids(600)],
        "invoice_workbooks": [
            (2**62, "again.xlsx", workbook),
            (-4, "again.xlsx", workbook),
            (9, "cut off.xlsx", workbook[:-30]),
            (10, "nothing.xlsx", b""),
            (11, "header only.xlsx", build_workbook(to_sheet_rows([]))),
            (
                12,
                "a/b.xlsx",
                build_workbook([["StockCode", "Country"], ["A1", "Peru"]]),
            ),
        ],
        "stored_facts": [tuple(map(choice, fact_choices)) for _ in range(200)],
        "stored_products": [
            (choice(range(1, 30)), choice(stock_codes), choice(descriptions))
            for _ in range(40)
        ],
        "stored_customers": [
            (choice(range(9)), choice(customers), choice(dim_keys)) for _ in range(16)
        ],
        "stored_geographies": [
            (1, "France"),
            (1, "France"),
            (2, "nan"),
            (3, None),
            (4, "France"),
        ]
        + [(5, "United Kingdom")],
        "flower_samples": flowers,
        "flower_reviews": [
            (n, choice([None, 0, 0, 1, 2, 9])) for n in [*sample_ids[20:], -77]
        ],
        "flower_classes": [(0, "a"), (1, "A "), (2, "never collected"), (3, "unused")],
        "grocery_baskets": [(n, make_basket()) for n in make_ids(150)],
        "embeddings": [
            (n, make_embedding(), choice([None, *range(4)])) for n in make_ids(300)
        ],
    }
