"""Generate small input tables dense with edge cases. All values are synthetic.

Values are sampled from short lists, so ties, duplicates and boundary cases are frequent. To
simulate skew, one ID, one email address, one batch and one source each account for about a third
of the rows in their table.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tiergate.sources.schemas import SALE_FIELDS, TABLE_SCHEMAS

VALID_NAMES = [
    "Hub",
    "Hub",
    "HUB",
    "hub ",
    "Désk 台",
    "DÉSK 台",
    "Lamp",
    "Lamp",
    "Lamb",
    "Keyboard",
]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        " Hub",
        "Hub\t",
        "NULL_PRODUCT",
        "\\N",
        "#1",
        "🎁",
        "🎁a",
        "Dsk 台",
        "Kebyoard",
    ),
    *('27" a,b', '"', "a\\", "a\nb", "a\r\nb", "a\rb", '""', 'a\0"'),
    *("x" * 100, "🎁" * 100, "x" * 101, "Keyboards!!"),
]
VALID_EMAILS = [
    *["till@shop.example"] * 3,
    *(
        "a.b@x.test",
        "A.B@X.TEST",
        "ab@x.test\n",
        "josé@y.test",
        "a²@y.test",
        "..@...c",
        "_@_._",
    ),
]
EDGE_CASE_EMAILS = [
    *(
        None,
        "",
        "n/a",
        "-",
        "a.b@x",
        "a.b@@x.test",
        "a+b@x.test",
        "a.b@x.test ",
        "a.b@x.test\r\n",
    ),
    *(
        "ab@x.test\n\n",
        "jose\u0301@y.test",
        "josé＠y.test",
        "till shop example",
        "y" * 151,
    ),
]
PRICES = [
    "10.00",
    "10.00",
    "10.01",
    "9.99",
    "7.00",
    "6.99",
    "13.00",
    "13.01",
    "11.50",
    "8.25",
]
EDGE_CASE_PRICES = [
    None,
    "0.00",
    "-0.01",
    "-10.00",
    "-10.00",
    "1000.00",
    "40.00",
    "99999.99",
]
EDGE_CASE_QUANTITIES = [None, 0, -1, -2, -(2**31), 2**31 - 1]
EDGE_CASE_IDS = [None, None, -65, -64, -1, 0, 63, 64, 2**40, 2**40 + 2]
# Includes one hour skipped and one hour repeated by New York's DST transitions.
DAYS = [
    *(datetime(1900, 1, 1), datetime(2025, 3, 9, 2, 30), datetime(2025, 9, 30, 23, 59)),
    *(datetime(2025, 10, 15), datetime(2025, 11, 2, 1, 30), datetime(2025, 12, 1)),
    *(datetime(2025, 12, 31, 23, 58), datetime(2026, 3, 8, 1, 59)),
]
ARRIVAL_TIMES = [
    *(
        datetime(2025, 12, 31, 23, 57),
        datetime(2026, 1, 15),
        datetime(2026, 1, 21, 23, 58),
    ),
    *(
        datetime(2026, 1, 27),
        datetime(2026, 1, 28, 23, 58),
        datetime(2026, 3, 8, 1, 58),
    ),
]
OFFSET_SECONDS = [
    0,
    0,
    0.25,
    0.999999,
    1,
    60,
    120,
    120.000001,
    180,
    240,
    240.5,
    301,
    900,
    3600,
]
DELAY_HOURS = [0, 1, 24, 24.001, 168, 168.001, -1, 900]
CSV_HEADER = ",".join(SALE_FIELDS)
CSV_RECORD = ["1", "Hub", "2", "3.50", "a@b.test", "2025-03-09 02:30:00"]
FIELD_VARIANTS = {
    0: [
        "",
        '""',
        '"7"',
        "-0",
        "007",
        "+1",
        " 1",
        "1.0",
        "1e3",
        "٣",
        str(2**63 - 1),
        str(2**63),
    ],
    1: [
        *(
            "",
            '""',
            '""""',
            '"a,b"',
            '"a""b"',
            'a"b',
            '"a"b',
            '"a',
            ' "a"',
            "a\\",
            '"a\\"',
            " a ",
        ),
        *(
            "x" * 100,
            "x" * 101,
            "🎁" * 100,
            '"' + '""' * 100 + '"',
            '"' + 'a""' * 9000 + '"',
            "a,b",
        ),
    ],
    2: ["", "0", "-1", "2.0", str(2**31 - 1), str(2**31), str(-(2**31))],
    3: [
        "",
        "3",
        "-3.5",
        "3.",
        ".5",
        "3.555",
        "NaN",
        "9" * 16 + ".99",
        "1" + "0" * 16,
        "0" * 50,
    ],
    4: ["", "nobody", "y" * 150, "y" * 151],
    5: [
        *(
            "",
            "2025-02-29 00:00:00",
            "2024-02-29 23:59:59.999999",
            "2025-01-01 24:00:00",
        ),
        *("2025-01-01 00:00:60", "2025-01-01T00:00:00", "2025-01-01 00:00:00.1234567"),
        *("2025-01-01", "0000-01-01 00:00:00", "0001-01-01 00:00:00"),
        *("1582-10-10 00:00:00.5", "2025-1-1 00:00:00"),
    ],
}


class EdgeCaseTableBuilder:
    """Builds each table as a list of row tuples in schema column order."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.one_of = self.random.choice

    def pick(self, typical_values: list, edge_cases: list, edge_case_rate: float):
        return self.one_of(
            edge_cases if self.random.random() < edge_case_rate else typical_values
        )

    def near(self, base_times: list[datetime]) -> datetime:
        return self.one_of(base_times) + timedelta(seconds=self.one_of(OFFSET_SECONDS))

    def sale_id(self) -> int:
        return self.pick(list(range(100, 400)), [7], 1 / 3)

    def sale(self, sold_at: datetime, edge_case_rate: float = 0.12) -> tuple:
        price = self.pick(PRICES, EDGE_CASE_PRICES, edge_case_rate)
        return (
            self.pick([self.sale_id()], EDGE_CASE_IDS, edge_case_rate),
            self.pick(VALID_NAMES, EDGE_CASE_NAMES, 2 * edge_case_rate),
            self.pick([1, 1, 1, 2, 3], EDGE_CASE_QUANTITIES, edge_case_rate),
            price and Decimal(price),
            self.pick(VALID_EMAILS, EDGE_CASE_EMAILS, edge_case_rate),
            self.pick([sold_at], [None], edge_case_rate / 3),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 5) + rows[:2] * 30
        self.random.shuffle(rows)
        return rows

    def raw_sales(self) -> list[tuple]:
        rows = [self.sale(self.near(DAYS)) for _ in range(700)]
        low_quality_days = [datetime(2025, 6, day) for day in (1, 2, 3, 5, 6)]
        rows += [self.sale(self.near(low_quality_days), 0.45) for _ in range(60)]
        rows += [(sale_id, *self.sale(DAYS[3], 0)[1:]) for sale_id in range(1024, 1152)]
        return self.with_copies([*rows, (None,) * 6])

    def sales_feed(self) -> list[tuple]:
        edge_case_rates = {"web": 0.01, "till": 0.06, "fax": 0.45}
        rows = []
        for message_id in self.random.sample(range(3000), 600):
            source = self.one_of(list(edge_case_rates))
            received_at = self.near(ARRIVAL_TIMES)
            sold_at = received_at - timedelta(hours=self.one_of(DELAY_HOURS))
            sale_id, *details = self.sale(sold_at, edge_case_rates[source])
            sale_id = self.pick([sale_id], [5000 + message_id], 0.2)
            batch_id = self.pick(list(range(0, 3000, 60)), [1], 1 / 3)
            rows.append((message_id, batch_id, source, received_at, sale_id, *details))
        return self.with_copies(rows)

    def load_batches(self) -> list[tuple]:
        sizes = [None, 0, -1, 1, 2, 7, 8, 9, 150]
        amounts = [None, None, Decimal(0), Decimal(90)]
        return [
            (
                batch_id,
                "web",
                self.near(ARRIVAL_TIMES),
                self.one_of(sizes),
                self.one_of(amounts),
            )
            for batch_id in range(300, 3300, 60)
        ] + [(1, "web", ARRIVAL_TIMES[3], 120, None)]

    def sales_corrections(self) -> list[tuple]:
        rows = []
        for correction_id in self.random.sample(range(1000), 200):
            entered_at = self.near(ARRIVAL_TIMES) + timedelta(
                hours=self.one_of([0, 0, 72, -1])
            )
            values = [
                self.pick([value], [None], 0.4) for value in self.sale(DAYS[3])[1:]
            ]
            sale_id = self.pick(list(range(100, 420)), [7], 0.05)
            rows.append((correction_id, entered_at, sale_id, *values, None))
        return rows

    def steward_reviews(self) -> list[tuple]:
        return [
            (
                review_id,
                self.near(DAYS),
                *self.sale(DAYS[1], 0.4),
                self.one_of([0, 1, None, 2]),
            )
            for review_id in range(150)
        ]

    def customer_accounts(self) -> list[tuple]:
        ids = self.random.sample(range(-50, 1000), 330)
        chain_ids = ids[:130]
        hub_ids = ids[130:240]
        other_ids = ids[240:]
        rows = [
            (
                account_id,
                f"{n // 2}@chain.test",
                f"LC-{(n + 1) // 2}",
                chain_ids[n - 1] if n else None,
            )
            for n, account_id in enumerate(chain_ids)
        ]
        rows += [
            (account_id, "TILL@shop.example ", None, chain_ids[70])
            for account_id in hub_ids
        ]
        cards = [None, "", "LC-0000000000", "lc-1", "a.b@x.test", " "]
        for account_id in other_ids:
            email = self.pick(
                VALID_EMAILS + EDGE_CASE_EMAILS + ["ab@x.test", " "], [None], 0.5
            )
            target_id = self.pick(other_ids, [None, None, account_id, 5000], 0.2)
            rows.append((account_id, email, self.pick(cards, [None], 0.6), target_id))
        return rows

    def product_catalog(self) -> list[tuple]:
        names = ["Hub", "HUB ", "Désk 台", "Lamp", "Lam", "Keyboard", "🎁🎁"]
        names += ["x" * 99, "🎁" * 98 + "ab"]
        categories = [
            None,
            "net",
            "home",
            "home",
            "unknown",
            "",
            "gift",
            "long",
            "gift",
        ]
        return [
            (n, *entry) for n, entry in enumerate(zip(names, categories, strict=True))
        ]

    def list_prices(self) -> list[tuple]:
        prices = [
            Decimal(10),
            Decimal(10),
            Decimal("9.99"),
            Decimal(0),
            Decimal(-5),
            None,
        ]
        return [
            (
                price_id,
                self.random.randrange(-1, 5),
                self.near(DAYS[1:]),
                self.one_of(prices),
            )
            for price_id in self.random.sample(range(500), 120)
        ]

    def quality_rules(self) -> list[tuple]:
        rules = [
            ("a/b ü", 2, "quantity", "above", "0.50", None),
            ("a/b ü", 2, "unit_price", "at_most", "10.00", None),
            ("a/b ü", 1, "transaction_date", "not_null", None, None),
            ("a/b ü", 3, "customer_email", "matches", None, r"[a-z.]+@x\.test|till.*"),
            ("", 1, "product_name", "min_length", "1.50", None),
            ("", 1, "product_name", "max_length", "100.00", None),
            ("", 0, "transaction_id", "at_least", "0.00", None),
            ("", 0, "customer_email", "matches", None, "[a"),
            ("unusable", 1, "Quantity", "not_null", None, None),
            ("unusable", 1, "quantity", "min_length", "9.00", None),
            ("unusable", 1, "quantity", "matches", None, "x"),
            ("unusable", 1, "product_name", "above", "1.00", None),
            ("unusable", 1, "transaction_date", "at_most", "1.00", None),
            ("unusable", 1, "product_name", "matches", None, None),
            ("unusable", 1, "unit_price", "above", None, None),
            ("unusable", 1, "unit_price", "ABOVE", "99.00", None),
        ]
        return [
            (
                100 - n,
                *rule[:4],
                rule[4] and Decimal(rule[4]),
                rule[5],
                f"Reason {n % 3}",
            )
            for n, rule in enumerate(rules)
        ]

    def landing_lines(self) -> list[tuple]:
        valid_line = ",".join(CSV_RECORD)
        variants = [
            ",".join([*CSV_RECORD[:field_index], value, *CSV_RECORD[field_index + 1 :]])
            for field_index, values in FIELD_VARIANTS.items()
            for value in values
        ]
        files = {
            "all.csv": [
                CSV_HEADER,
                valid_line,
                valid_line,
                None,
                "",
                ",,,,,",
                valid_line + ",",
                CSV_HEADER,
                *variants,
            ],
            "upper.csv": ["\ufeff" + CSV_HEADER.upper(), valid_line],
            "two marks.csv": ["\ufeff\ufeff" + CSV_HEADER, valid_line],
            "header only.csv": [CSV_HEADER],
            "reordered.csv": [",".join(reversed(SALE_FIELDS)), valid_line],
            "repeated.csv": [CSV_HEADER + ",quantity", valid_line],
            "extra.csv": ["b,quantity, unit_price,,B", valid_line],
            "headless.csv": [valid_line, valid_line],
            "blank.csv": ["", valid_line],
            "null.csv": [None, valid_line],
        }
        lines = [
            (name, n, text) for name in files for n, text in enumerate(files[name], 1)
        ]
        return [
            *lines,
            ("starts late.csv", 2, valid_line),
            ("starts early.csv", 0, CSV_HEADER),
        ]

    def linked_tables(self) -> dict[str, pa.Table]:
        def make_column(num_rows: int, typical_values: list, edge_cases: list) -> list:
            return [
                self.pick(typical_values, [None, *edge_cases], 0.04)
                for _ in range(num_rows)
            ]

        def make_amount_column(num_rows: int) -> list:
            return make_column(num_rows, [0.0, *[5.0] * 8, -1.0], [float("nan")])

        def make_string_columns(num_rows: int, names: str) -> dict[str, list]:
            return {
                name: make_column(num_rows, ["", "x"], ["y"] * 5)
                for name in names.split()
            }

        customer = {"c_custkey": list(range(40)), "c_acctbal": make_amount_column(40)}
        customer |= make_string_columns(40, "c_name c_nationkey c_mktsegment")
        orders = {
            "o_orderkey": list(range(150)),
            "o_totalprice": make_amount_column(150),
        }
        orders |= {"o_custkey": make_column(150, [*range(45), *[3] * 20], [])}
        orders |= make_string_columns(150, "o_orderstatus o_orderdate o_orderpriority")
        lineitem = {
            "l_orderkey": [self.pick(list(range(160)), [9], 1 / 3) for _ in range(400)]
        }
        lineitem |= {
            f"l_{n}": make_amount_column(400)
            for n in ("quantity", "extendedprice", "discount", "tax")
        }
        lineitem |= make_string_columns(400, "l_partkey l_suppkey l_linenumber")
        lineitem |= make_string_columns(400, "l_returnflag l_linestatus l_shipdate")
        tables = {"customer": customer, "orders": orders, "lineitem": lineitem}
        return {name: pa.table(columns) for name, columns in tables.items()}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    builder = EdgeCaseTableBuilder(seed)
    tables = {
        name: make_arrow_table(name, getattr(builder, name)()) for name in TABLE_SCHEMAS
    }
    for name, table in (tables | builder.linked_tables()).items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)
