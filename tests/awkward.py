"""A small synthetic dataset of edge cases and data quality problems.

All names, emails, phone numbers and corrupted records here are made up for the tests. Stored
tables satisfy only their primary key and not-null constraints. They contain orphans, cycles,
lines with both or no items, reversed dates, unknown statuses, and negative and very large
amounts. Keys are drawn from small pools, so duplicates and collisions are frequent.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hayloft.model import operational
from hayloft.sources.dataset import SCHEMAS

TABLE_SIZES = {
    "breed": 6,
    "goat": 25,
    "product_category": 30,
    "product": 14,
    "shop_customer": 30,
    "order_header": 90,
    "order_line": 420,
    "rental": 150,
}
EDGE_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2020-12-31 2021-01-01 2024-02-29 2024-12-31 2025-01-01 2025-06-30 2025-07-01 "
        "2026-01-31 2026-06-30 2026-07-31 2026-12-31 2027-01-01"
    ).split()
]
EXTRACT_TIMES = [
    datetime.fromisoformat(timestamp)
    for timestamp in (
        "2021-06-30T22:00",
        "2023-06-30T08:00",
        "2023-06-30T22:00",
        "2024-12-31T23:59:59.999999",
        "2025-01-01T00:00",
        "2025-12-31T22:00",
        "2026-01-01T00:00",
    )
]
WORDS = [
    "Hay",
    "hay",
    "Hay ",
    "",
    "Šienas",
    "🐐",
    "￮",
    'a "b", c',
    "two\nlines",
    "NULL",
    "a\\",
]
ADDRESSES = [
    None,
    "",
    "Lane 1",
    "Lane 2, Oak",
    "Lane 3,  Oak , Shire",
    "x,oak",
    "x,\tElm\n",
    ",",
]
PHONES = [
    None,
    None,
    "000",
    "123456",
    *[f"+999 555-01{n:02d}" for n in range(6)],
    "9995550100",
]
BAD_TEXTS = [
    *(
        None,
        "",
        " ",
        "x" * 21,
        "🐐" * 20,
        "y" * 151,
        "0",
        "-1",
        "+2",
        " 007 ",
        "1.5",
        "5.",
        ".5",
    ),
    *(
        "1.005",
        "0.004",
        "-0.004",
        "-0.005",
        "99999999.99",
        "99999999.995",
        "2147483647",
        "1e3",
    ),
    *(
        "2147483648",
        "٣",
        "1\n",
        "\t1",
        "2026",
        "2026-02-30",
        "0000-01-01",
        "0001-01-01",
    ),
    *("2026-7-1", " 2026-07-01 ", "2026-07-01\n", "ON", " no ", "tr", "Card", "new "),
]
BROKEN_ENDINGS = [",extra", '"', ',"open', "\n", "\r", ' "quoted" late']


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the tables as a Parquet dataset. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseShopGenerator(random.Random):
    """Generates rows for all tables from a single random seed."""

    def tables(self) -> dict[str, list[dict]]:
        stored_tables = {
            spec.name: [
                self._spoilt(self._row(spec, n)) for n in range(TABLE_SIZES[spec.name])
            ]
            for spec in operational.TABLES
        }
        return {
            **stored_tables,
            "goat_snapshot": self._extracts(),
            "csv_record": self._deliveries(),
            "stg_order_header": self._messages(operational.ORDER_HEADER, 200),
            "stg_order_line": self._messages(operational.ORDER_LINE, 300),
        }

    def _code(self, table: str, index: int) -> str:
        return f"{table[0].upper()}{index}" if index else ""

    def _day(self) -> date:
        random_date = date(2020, 11, 1) + timedelta(days=self.randrange(2300))
        return self.choice(EDGE_DAYS) if self.random() < 0.25 else random_date

    def _row(self, spec, index: int, reach: float = 1.15) -> dict:
        """Generate a row that passes row-level checks. `reach` > 1 allows orphaned foreign keys."""
        row = {field.name: self._value(field, reach) for field in spec.fields}
        row[spec.key] = self._code(spec.name, index)
        if spec is operational.ORDER_LINE:
            row["product_code" if self.random() < 0.35 else "goat_code"] = None
        if spec is operational.RENTAL:
            row["return_date"] = row["rental_date"] + timedelta(
                self.choice([0, 0, 1, 5, 400])
            )
        if spec is operational.PRODUCT_CATEGORY and self.random() < 0.15:
            row["parent_category_code"] = None
        return row

    def _value(self, field, reach: float):
        if field.parent:
            table = field.parent.table
            return self._code(table, self.randrange(round(TABLE_SIZES[table] * reach)))
        if field.allowed:
            return self.choice(field.allowed)
        if field.unique:
            return self.choice(
                ["é{}@x.example", "É{}@x.example", " é{}@X.example", ""]
            ).format(self.randrange(25))
        values_by_type = {
            "date": [self._day()],
            "boolean": [True, False],
            "integer": [1, 1, 2, 7],
            "decimal": [Decimal(self.randrange(1, 20000)) / 100],
            "string": {"phone": PHONES, "address": ADDRESSES}.get(field.name, WORDS),
        }
        return self.choice(values_by_type[field.type.typeName()])

    def _spoilt(self, row: dict) -> dict:
        edge_case_values = {
            "status": ["Cancelled", "cancelled ", ""],
            "quantity": [0, -3, 2147483647],
            "unit_price": [Decimal("0"), Decimal("-4.05"), Decimal("99999999.99")],
            "rental_price": [Decimal("-80.01"), Decimal("99999999.99")],
            "return_date": [self._day()],
            "total_amount": [Decimal("0")],
        }
        for column, values in edge_case_values.items():
            if column in row and self.random() < 0.08:
                row[column] = self.choice(values)
        if "order_line_code" in row and self.random() < 0.08:
            row["goat_code"], row["product_code"] = self.choice(
                [("G1", "P1"), (None, None)]
            )
        return row

    def _extracts(self) -> list[dict]:
        rows = [
            {**self._row(operational.GOAT, index), "taken_at": timestamp}
            for index in range(3, TABLE_SIZES["goat"] + 3)
            for timestamp in EXTRACT_TIMES
            if self.random() < 0.7
        ]
        rows += self.choices(rows, k=20)
        self.shuffle(rows)
        return rows

    def _texts(self, spec, *, clean: bool) -> list[str | None]:
        table_size = TABLE_SIZES[spec.name]
        index = self.randrange(table_size // 2, table_size * 3 // 2 + 8)
        row = self._row(spec, index, reach=1 if clean else 1.7)
        raw_values = [
            None if row[name] is None else str(row[name]) for name in spec.feed_columns
        ]
        if clean:
            return raw_values
        return [
            self.choice(BAD_TEXTS) if self.random() < 0.07 else text
            for text in raw_values
        ]

    def _line(self, spec, *, clean: bool) -> str:
        def format_csv_field(text: str | None) -> str:
            if text is None:
                return ""
            needs_quotes = text == "" or any(char in text for char in ',"\r\n')
            quoted = '"' + text.replace('"', '""') + '"'
            return quoted if needs_quotes or self.random() < 0.1 else text

        line = ",".join(map(format_csv_field, self._texts(spec, clean=clean)))
        if clean or self.random() < 0.92:
            return line
        return self.choice(
            [line.partition(",")[2], line + self.choice(BROKEN_ENDINGS), ""]
        )

    def _deliveries(self) -> list[dict]:
        """Generate CSV records. The dirty delivery has the lowest record IDs but the latest date."""
        records = []
        for day, clean in ((21, False), (7, True), (14, True)):
            for spec in (*operational.TABLES, None):
                feed = spec.name if spec else "unknown_feed"
                for line_no in range(
                    1, self.randrange(2, 7) if clean or not spec else 70
                ):
                    records.append(
                        {
                            "record_id": 3 * len(records) - 50,
                            "delivered_on": date(2026, 7, day),
                            "feed": feed,
                            "file_name": f"{feed}.csv",
                            "line_no": line_no,
                            "raw_text": self._line(
                                spec or operational.GOAT, clean=clean
                            ),
                        }
                    )
        self.shuffle(records)
        return records

    def _messages(self, spec, count: int) -> list[dict]:
        """Generate messages sent around the start of daylight saving time in many time zones."""
        start = datetime(2026, 3, 29)
        rows = [
            {
                "row_id": 2**53 + index,
                "sent_at": start
                + timedelta(
                    minutes=30 * self.randrange(9), microseconds=self.choice([0, 0, 1])
                ),
                **dict(zip(spec.feed_columns, self._texts(spec, clean=False))),
            }
            for index in range(count)
        ]
        self.shuffle(rows)
        return rows
