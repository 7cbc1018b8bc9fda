"""Synthetic, deliberately dirty test data for every feed of a small shop.

Every column has nulls and malformed values, rows and ids are duplicated, and the feeds contain the
placeholder id. Keys are skewed: one product, one customer and one invoice each account for about a
third of the order rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillhouse import model

DIRTY_IDS = [
    None,
    "",
    " 3 ",
    "003",
    "+4",
    "3.0",
    "-1",
    "998",
    "999",
    "abc",
    "9" * 20,
    "\t5",
]
DIRTY_VALUES = {
    "invoiceno": [None, "", "C7", "c7", " C7", "ADJ-1", "é"],
    "productid": DIRTY_IDS,
    "quantity": [None, "", "n/a", "1.5", "0", "+3", " 2 ", "-1", "-2", "2147483648"],
    "invoicedate": [
        *(
            None,
            "",
            "  ",
            "3/5/2026",
            "31/02/2026",
            "2026/05/03",
            "03/05/2026 10:00",
            "2026",
        ),
        *(
            "2026-5-3",
            "2026-5-3 10:00",
            "1970-01-01 00:00:00",
            "2099-12-31 25:61",
            "2026-02-28",
        ),
    ],
    "unitprice": [
        None,
        "",
        "0",
        "-0.0",
        "-5",
        "1e2",
        "$5",
        " 2.5 ",
        "NaN",
        "1e999",
        ".125",
        "5d",
    ],
    "customerid": DIRTY_IDS,
    "country": [
        None,
        "",
        " frnace ",
        "FR",
        "USA",
        "Spain\t",
        "Italy\xa0",
        "Belgiun",
        "Suise",
    ],
    "ingestion_date": [None, "2026-07-01", "2026-06-01", "2026-06-02"],
}
DIRTY_ORDER_LINES = [
    *("", "   ", model.ORDER_HEADER, "7,1", ",,,,,,", "#7,1,1,2026-06-25,2,1,Italy"),
    *(
        '"7,1,1,2026-06-25,2,1,Italy',
        "8\\,1,1,2026-06-25,2,50,1,Italy",
        ' 9,"2",1,,,,é ',
    ),
]
DIRTY_JSON_LINES = [
    "",
    "  ",
    "service unavailable",
    '{"id": 1, "title": "cut',
    "[1]",
    "null",
    "{}",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a "b", c',
    "two\nlines",
    "back\\slash",
    "Été 🎁",
]


def _sample_skewed_key(rng: random.Random, hot_key: int, other_keys: range) -> str:
    return str(hot_key if rng.random() < 1 / 3 else rng.choice(other_keys))


def _generate_orders(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        invoice_date = date(2026, 6, 30) - timedelta(days=rng.randrange(0, 200, 3))
        row = {
            "invoiceno": _sample_skewed_key(rng, 100, range(101, 135)),
            "productid": _sample_skewed_key(rng, 1, range(2, 15)),
            "quantity": str(rng.choice([1, 1, 2, 3, 5, -1])),
            "invoicedate": f"{invoice_date} 10:00:00",
            "unitprice": rng.choice(["2.50", "3.99", "5.00"]),
            "customerid": _sample_skewed_key(rng, 1, range(2, 13)),
            "country": rng.choice(["France", "FRANCE", "Italie", "U.K."]),
            "ingestion_date": str(
                invoice_date + timedelta(days=rng.choice([1, 1, 1, 4]))
            ),
        }
        dirty_row = {name: rng.choice(values) for name, values in DIRTY_VALUES.items()}
        rows.append(
            row
            | {name: value for name, value in dirty_row.items() if rng.random() < 0.1}
        )
    redelivered_rows = [row | {"ingestion_date": "2026-07-01"} for row in rows[:40]]
    orphan_rows = [
        row | {"productid": unknown_id}
        for row in rows[40:50]
        for unknown_id in ("998", "999")
    ]
    return rows + redelivered_rows + orphan_rows + rows[50:70]


def _generate_products(rng: random.Random, ids: list) -> list[dict]:
    rows = [
        {
            "id": product_id,
            "title": rng.choice([*EDGE_CASE_TEXTS, f"Lamp {product_id}"]),
            "description": rng.choice([None, "a bright lamp", "a soft rug"]),
            "category": rng.choice([None, "lighting", "Lighting", "rugs"]),
            "price": rng.choice([None, 0.0, -1.0, 1.005, 4.0, 5.0]),
            "discountpercentage": rng.choice([None, -5.0, 0.0, 12.5, 150.0]),
            "stock": rng.choice([None, -3, 0, 40]),
            "tags": rng.choice([None, [], ["home", None, "home"]]),
            "brand": rng.choice([None, "", "Lumo", "ALL"]),
            "dimensions": rng.choice(
                [None, {"width": 1.0, "height": None, "depth": 2.5}]
            ),
        }
        for product_id in ids
    ]
    return rows + rows[:2] + [rows[2] | {"stock": 7}]


def _generate_users(rng: random.Random, ids: list) -> list[dict]:
    home_address = {"city": "Balask", "postalcode": "00123", "country": "United States"}
    work_address = {
        "city": "Ruva",
        "country": "Spain",
        "coordinates": {"lat": 1.5, "lng": None},
    }
    rows = [
        {
            "id": user_id,
            "firstname": rng.choice([*EDGE_CASE_TEXTS, "Ulmo"]),
            "lastname": rng.choice([None, "Peled", "Quira"]),
            "age": rng.choice([None, 30]),
            "email": rng.choice(
                [None, "", " A@shop.test", "a@shop.test", f"{user_id}@shop.test"]
            ),
            "phone": rng.choice(
                [None, "000-000", "+999 12-34", "(999) 1234", f"999 {user_id}"]
            ),
            "address": rng.choice([None, home_address, home_address | {"city": None}]),
            "company": rng.choice(
                [None, {"name": "Lumo, Inc.", "address": work_address}]
            ),
        }
        for user_id in ids
    ]
    return (
        rows
        + rows[:2]
        + [rows[0] | {"email": "other@shop.test"}, rows[1] | {"age": 99}]
    )


def _make_upload_rows(
    file_name: str, hour: int, lines: list[str], **extra_columns
) -> list[dict]:
    uploaded_at = datetime(2026, 7, 1, hour, tzinfo=timezone.utc)
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "uploaded_at": uploaded_at,
            "line_text": line,
            **extra_columns,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def _make_order_uploads(orders: list[dict]) -> list[dict]:
    lines = [",".join(row[name] or "" for name in model.ORDER_FIELDS) for row in orders]
    files = [
        ("2026-06-25", 1, lines[:40] + DIRTY_ORDER_LINES),
        ("2026-06-25", 1, lines[40:60]),
        ("2026-06-26", 2, lines[50:100]),
        ("2026-06-26", 5, lines[70:120]),
        ("2026-06-26", 7, lines[55:110] + DIRTY_ORDER_LINES),
        ("2026-06-27", 3, lines[120:160]),
        ("2026-06-27", 6, []),
        ("2026-06-28", 4, lines[150:200]),
    ]
    return [
        row
        for index, (day, hour, data_lines) in enumerate(files)
        for row in _make_upload_rows(
            f"{index}.csv", hour, [model.ORDER_HEADER, *data_lines], ingestion_date=day
        )
    ]


def _convert_key_case(value, case_fn):
    if not isinstance(value, dict):
        return value
    return {
        case_fn(key): _convert_key_case(child, case_fn) for key, child in value.items()
    }


def _make_snapshot_uploads(
    rng: random.Random, earlier_rows: list[dict], later_rows: list[dict]
) -> list[dict]:
    overrides = [{}, {"meta": {"id": 77}}, {"age": "n/a", "price": "n/a"}]
    case_fns = [str.lower, str.upper, str.title]

    def to_json_lines(rows: list[dict]) -> list[str]:
        records = (
            _convert_key_case(row | rng.choice(overrides), rng.choice(case_fns))
            for row in rows
        )
        return [*map(json.dumps, records), *DIRTY_JSON_LINES]

    return _make_upload_rows(
        "0.jsonl", 1, to_json_lines(earlier_rows)
    ) + _make_upload_rows("1.jsonl", 2, to_json_lines(later_rows))


def generate_feeds() -> dict[model.Table, list[dict]]:
    """Generate the rows for every input table."""
    rng = random.Random(11)
    ids = [*range(1, 14), 2, 3, None, None, -1, 2**40]
    next_ids = [*range(5, 15), 6, None, 998]
    products = _generate_products(rng, ids)
    users = _generate_users(rng, ids)
    products_next = products[:2] + _generate_products(rng, next_ids)
    users_next = users[:2] + _generate_users(rng, next_ids)
    aliases = {
        "FRANCE": "FR",
        "FRNACE": "FR",
        "ITALIE": "IT",
        "ITALY": "IT",
        "BELGIUM": "BE",
    }
    return {
        model.ORDERS_RAW: _generate_orders(rng, 1500),
        model.PRODUCTS_RAW: products,
        model.PRODUCTS_NEXT: products_next,
        model.USERS_RAW: users,
        model.USERS_NEXT: users_next,
        model.ORDER_FILE_LINES: _make_order_uploads(_generate_orders(rng, 200)),
        model.PRODUCT_FILE_LINES: _make_snapshot_uploads(rng, products_next, products),
        model.USER_FILE_LINES: _make_snapshot_uploads(rng, users_next, users),
        model.COUNTRY_ALIASES: list(aliases.items()),
    }


def write_feeds(output_dir: Path, tables: dict[model.Table, list[dict]]) -> str:
    """Write each table to ``<output_dir>/<table>.parquet`` and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)
