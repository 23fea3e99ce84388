"""Generate small synthetic tables of edge-case rows for the tests.

Values are sampled from small pools so that ties, duplicates and nulls occur in every column. They
target the boundary conditions that affect the jobs: midnight, the lookback cutoff and year ends.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse import tables
from tillhouse.functions.money import MONEY
from tillhouse.sources.deliveries import CRM_FILES, ECOM_FILES, ERP_FILES
from tillhouse.storage.table import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(38, 9),
}

_TICK = timedelta(microseconds=1)
_DAYS = [
    date.fromisoformat(day)
    for day in (
        "1969-12-31 2023-05-31 2023-06-01 2023-12-05 2023-12-31 2024-01-01 2024-02-29 2024-06-30 "
        "2024-07-01 2024-11-02 2024-11-03 2024-11-28 2024-11-30 2024-12-26 2024-12-31 2025-01-01"
    ).split()
]
_SNAPSHOT_DATES = [
    date(2024, 11, 1),
    *(date(2024, 11, 26) + timedelta(days=n) for n in range(7)),
]
_INSTANTS = [
    datetime(day.year, day.month, day.day, tzinfo=UTC) + offset
    for day in _DAYS
    for offset in (timedelta(0), timedelta(hours=6) - _TICK)
]
_INGESTION_TIMESTAMPS = [
    datetime(2024, 12, day, tzinfo=UTC) + offset
    for day in (22, 23, 26, 29, 31)
    for offset in (
        -_TICK,
        timedelta(0),
        _TICK,
        timedelta(hours=12) + _TICK,
        timedelta(days=1),
    )
]
_HIGH_PRECISION_AMOUNT = "123456789012.123456789"
_AMOUNTS = [
    "0",
    "100",
    "100.000000001",
    "-100",
    "0.000000005",
    "19.99",
    _HIGH_PRECISION_AMOUNT,
]
_CUSTOMERS = [None, 1, 1, 1, 2, 3, 4, 5, 6, 7, -8, 2**63 - 1]
_STORES = [None, 0, 0, 1, 2, 2**40]
_PRODUCTS = [None, -1, 1, 2, 3, 9, 10, 11, 2**40]
_COUNTRIES = [None, "", "DE", "de", " DE", "Österreich", "\uffee", "\U0001f600", "a|b"]
_TIERS = [None, "", "Gold", "Gold", "gold", "Silver", "Bronze", "Platinum"]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    "[]",
    '[{"transaction_id":"x"}]',
    '{"order_id":"x"',
    "{}",
]
_UNPARSEABLE_VALUES = [
    None,
    "",
    "N/A",
    "12,50",
    "2.0",
    " 7",
    {"amount": 1},
    [3],
    "9" * 41,
    True,
]
_INVALID_TIMESTAMPS = [
    "03:04:05",
    "2024-02-30",
    "2024",
    "2024-12-05T25:00:00",
    1733393472,
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, values):
        return None if self.random.random() < 0.08 else self.pick(values)

    def money(self):
        return self.maybe([Decimal(amount) for amount in _AMOUNTS])

    def sale_id(self):
        return self.pick(["", "t1", "T1 ", "é", *(f"T{n}" for n in range(250))])

    def silver(self):
        sale_ts = self.maybe(self.pick([_INSTANTS, _INSTANTS[-4:-2]]))
        return {
            "transaction_id": self.sale_id(),
            "sale_ts": sale_ts,
            "sale_date": sale_ts and sale_ts.date(),
            "product_id": self.pick(_PRODUCTS),
            "store_id": self.pick(self.pick([_STORES, [0, 1]])),
            "customer_id": self.pick(self.pick([_CUSTOMERS, [1]])),
            "quantity": self.pick([-2, 0, 1, 1, 3, 10**9]),
            "sale_amount": self.money(),
            "is_return": self.random.random() < 0.2,
            "source_system": self.pick(["POS", "POS", "ECOM", "pos"]),
            "ingestion_timestamp": self.pick(_INGESTION_TIMESTAMPS),
        }

    def gold(self):
        row = self.silver()
        nullable_cols = ("transaction_id", "quantity", "is_return")
        return row | {name: self.maybe([row[name]]) for name in nullable_cols}

    def history(self):
        row = {
            "customer_id": self.pick([*_CUSTOMERS[:-3], *range(20, 40)]),
            "country": self.pick(self.pick([_COUNTRIES, ["DE"]])),
            "registration_date": self.maybe(_DAYS[5:7]),
            "loyalty_tier": self.pick(self.pick([_TIERS, ["Gold"]])),
        }
        hash_input = "|".join(
            "" if value is None else str(value) for value in row.values()
        )
        return row | {
            "effective_start": self.pick(_INSTANTS),
            "effective_end": self.pick([None, self.pick(_INSTANTS)]),
            "is_current": self.random.random() < 0.5,
            "record_hash": sha256(hash_input.encode()).hexdigest(),
            "ingestion_timestamp": self.pick(_INGESTION_TIMESTAMPS),
        }

    def count(self):
        return {
            "snapshot_date": self.maybe(_SNAPSHOT_DATES),
            "product_id": self.pick(_PRODUCTS),
            "store_id": self.pick(_STORES),
            "product_name": self.pick(_COUNTRIES),
            "quantity_on_hand": self.maybe([-1, 0, 0, 5, 10**9]),
            "price": self.money(),
            "ingestion_timestamp": self.pick(_INGESTION_TIMESTAMPS[:2]),
        }

    def time_text(self):
        timestamp = self.pick(_INSTANTS)
        text = timestamp.replace(tzinfo=None).isoformat()
        variants = [f"{text}Z", text.replace("T", " "), f"{text}+05:30", text[:10]]
        return self.pick([*variants, *variants, self.pick(_INVALID_TIMESTAMPS)])

    def payload(self, **fields):
        if self.random.random() < 0.05:
            return self.pick(_MALFORMED_PAYLOADS)
        fields["extra"] = {name: "nested" for name in fields}
        entries = [
            (
                name,
                (
                    self.pick(_UNPARSEABLE_VALUES)
                    if self.random.random() < 0.06
                    else value
                ),
            )
            for name, value in fields.items()
            if self.random.random() > 0.03
        ]
        self.random.shuffle(entries)
        text = json.dumps(dict(entries), ensure_ascii=self.random.random() < 0.5)
        return text.replace(f'"{_HIGH_PRECISION_AMOUNT}"', _HIGH_PRECISION_AMOUNT)

    def sale_payload(self, id_key, amount_key, **extra_fields):
        return self.payload(
            **{id_key: self.pick([self.sale_id()] * 9 + [17])},
            **{
                amount_key: self.pick(
                    [*_AMOUNTS, 12.5, -3, "0.0000000005", "-0.0000000015"]
                )
            },
            timestamp=self.time_text(),
            product_id=self.pick([1, "2", "+3", "-4", "007", 2.5, str(2**63)]),
            customer_id=self.pick(["C001", "cust-002-2", 3, "guest", "٣4"]),
            quantity=self.pick([1, "2", 0, "-1"]),
            **extra_fields,
        )

    def order(self):
        return_flag = self.pick([False, False, True, "TRUE", " true", 1])
        return self.sale_payload("order_id", "total_amount", is_return=return_flag)

    def raw(self, payload):
        return {
            "source_system": "whatever",
            "payload": payload,
            "file_date": self.maybe(_SNAPSHOT_DATES[:3]),
            "ingestion_timestamp": self.pick(_INGESTION_TIMESTAMPS),
        }

    def till_event(self):
        payload = self.sale_payload(
            "transaction_id",
            "amount",
            store_id=self.pick(["S001", 2, "store 002/till 4", "none"]),
            event_type=self.pick(
                ["sale", "sale", "return", "RETURN", "return ", "returned"]
            ),
        )
        return self.raw(payload)

    def export(self):
        tier_keys = ["membership_tier", "loyalty_tier", "loyalty_status"]
        profile = self.history()
        payload = self.payload(
            customer_id=f"C{profile['customer_id']}",
            country=profile["country"],
            registration_date=str(profile["registration_date"]),
            updated_at=self.time_text(),
            **{
                self.pick(tier_keys): self.pick(_TIERS),
                self.pick(tier_keys): profile["loyalty_tier"],
            },
        )
        return self.raw(payload)

    def stock_export(self):
        inventory_row = self.count()
        columns = (
            "product_id",
            "store_id",
            "product_name",
            "quantity_on_hand",
            "price",
        )
        return self.raw(
            self.payload(**{name: str(inventory_row[name]) for name in columns})
        )

    def files(self, suffix, generate_lines):
        file_stems = [
            "2024-12-30",
            "a b+c%20[1]",
            "2024-12-32_2024-12-01",
            "é_2024-11-26_2024-12-31",
        ]
        return [
            dict(
                file_name=stem + suffix,
                line_no=n,
                line=line,
                arrived_at=self.pick(_INGESTION_TIMESTAMPS),
            )
            for stem, row_count in zip(file_stems, (40, 20, 5, 0), strict=True)
            for n, line in enumerate(generate_lines(row_count), start=1)
        ][::-1]

    def order_lines(self, row_count):
        return [self.order() or " \t" for _ in range(row_count + 1)]

    def csv_lines(self, values_by_column):
        def generate_lines(row_count):
            columns = self.random.sample(
                list(values_by_column), len(values_by_column) - self.pick([0, 1])
            )
            header = self.pick(["", "\ufeff"]) + ",".join(columns)
            suffixes = [""] * 12 + [",", ',"']
            body = [
                ",".join(
                    self.pick([*values_by_column[name], '"a,""b"" \\"', ""])
                    for name in columns
                )
                + self.pick(suffixes)
                for _ in range(row_count)
            ]
            return [header, *body, *["", " ", header][:row_count]]

        return generate_lines


def write_table(data_dir: Path, table: Table, rows: list[dict]) -> None:
    """Write rows as a Parquet table in the directory. Columns omitted from a row are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema), data_dir / f"{table.name}.parquet"
    )


def _generate_edge_case_rows(seed: int) -> dict[Table, list[dict]]:
    generator = _DataGenerator(seed)

    def generate_with_duplicates(make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + rows[: count // 10]

    profile_values = {
        "customer_id": ["C1", "C2", "C21", '"C50"'],
        "country": ["DE", ' "DE" ', "Österreich"],
        "loyalty_status": ["Gold", "Silver"],
        "updated_at": ["2024-12-30T10:00:00Z", "2025-02-01"],
    }
    inventory_values = {
        "product_id": ["1", "2"],
        "store_id": ["S1"],
        "price": ["1.50", '"1,50"'],
    }
    return {
        ECOM_FILES: generator.files(".json", generator.order_lines),
        CRM_FILES: generator.files(".csv", generator.csv_lines(profile_values)),
        ERP_FILES: generator.files(".csv", generator.csv_lines(inventory_values)),
        tables.POS_RAW: generate_with_duplicates(generator.till_event, 400),
        tables.ECOM_RAW: generate_with_duplicates(
            lambda: generator.raw(generator.order()), 150
        ),
        tables.CRM_RAW: generate_with_duplicates(generator.export, 200),
        tables.INVENTORY_RAW: generate_with_duplicates(generator.stock_export, 200),
        tables.SILVER_TRANSACTIONS: generate_with_duplicates(generator.silver, 600),
        tables.CUSTOMER_HISTORY: generate_with_duplicates(generator.history, 90),
        tables.SILVER_INVENTORY: generate_with_duplicates(generator.count, 400),
        tables.GOLD_TRANSACTIONS: generate_with_duplicates(generator.gold, 400),
    }


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write every input table to the directory, populated with edge-case rows."""
    for table, rows in _generate_edge_case_rows(seed).items():
        write_table(data_dir, table, rows)


def write_empty_tables(data_dir: Path) -> None:
    """Write every input table to the directory with no rows."""
    for table in _generate_edge_case_rows(0):
        write_table(data_dir, table, [])
