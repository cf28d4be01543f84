"""Generate a small warehouse of edge-case rows. All data, including invalid lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketmine.sources.warehouse import SCHEMAS

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
CO_PURCHASE_GROUPS = [[0, 1, 2, 10], [-3, 9, 100, INT_MAX], [INT_MIN, 20, 21, 1]]
RARE_ITEMS = list(range(30, 60))
ITEMS = sorted({item for group in CO_PURCHASE_GROUPS for item in group}) + RARE_ITEMS
INVALID_LINES = [
    "",
    " ",
    "1  2",
    "1\t2",
    "1 \t2",
    "1,2",
    "1.5",
    "1e3",
    "+",
    "1 - 2",
    "two",
    "\u00a01 2",
    "1 2\u2028",
    "\u0661",
    "2147483648",
    "1 -2147483649",
]
START = datetime(2025, 2, 26, tzinfo=UTC)


def write_warehouse(warehouse_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every warehouse table as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_table(warehouse_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(warehouse_dir)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class EdgeCaseRowGenerator(random.Random):
    """Generate random tables with nulls, duplicates, ties, boundary IDs and skewed keys.

    Each hot key accounts for about a third of its table's rows.
    """

    def tables(self) -> dict[str, list[tuple]]:
        tables = {name: getattr(self, name)() for name in SCHEMAS}
        for rows in tables.values():
            self.shuffle(rows)
        return tables

    def maybe(self, value, null_probability=0.08):
        return None if self.random() < null_probability else value

    def hot_key(self, n_keys):
        return 1 if self.random() < 1 / 3 else self.randint(2, n_keys)

    def with_copies(self, rows):
        return rows + self.sample(rows, len(rows) // 8)

    def items(self):
        selected = [
            item for item in self.choice(CO_PURCHASE_GROUPS) if self.random() < 0.8
        ]
        selected += (
            self.sample(RARE_ITEMS, self.randint(0, 2)) + selected[: self.randint(0, 1)]
        )
        return self.sample(selected, len(selected))

    def raw_items(self):
        edge_cases = [None, [], [None], [*self.items(), None]]
        return self.choice(edge_cases) if self.random() < 0.15 else self.items()

    def instant(self):
        """Return a random timestamp on a 30-minute boundary or one microsecond either side.

        Most timestamps fall within six days of START.
        """
        days = self.choice([0] * 8 + [-90, 40])
        offset = timedelta(days=days, minutes=30 * self.randrange(6 * 48))
        return START + offset + timedelta(microseconds=self.choice([0, 0, 1, -1]))

    def line(self, numbers):
        if self.random() < 0.12:
            return self.choice(INVALID_LINES)
        text = " ".join(
            self.choice(["{}", "{}", "{:+}", "{:012}"]).format(n) for n in numbers
        )
        return self.choice(["{}", "{}", " {} ", "\t{}\x01"]).format(text)

    def basket_lines(self):
        lines = [(7 * n - 50, self.line(self.items())) for n in range(900)]
        return [(-99, "\N{ZERO WIDTH NO-BREAK SPACE}1 2"), *lines]

    def user_lines(self):
        lines = [self.line(self.items()[:3]) for _ in range(120)] + [
            " ".join(map(str, ITEMS))
        ]
        return [(3 * n, line) for n, line in enumerate(lines + INVALID_LINES)]

    def itemset_lines(self):
        itemsets = (self.items()[: self.randint(0, 3)] for _ in range(200))
        return [
            (n, self.line([*items, self.randint(-1, 9)]))
            for n, items in enumerate(itemsets)
        ]

    def ranking_lines(self):
        return [
            (5, f" 1 0 +2 9 1 -3 {INT_MAX} 20 021 30"),
            (40, "100 10"),
            (90, "stale"),
        ]

    def baskets(self):
        delays = [
            timedelta(0),
            timedelta(minutes=5),
            timedelta(hours=-1),
            timedelta(hours=24),
        ]
        delays.append(timedelta(hours=24, microseconds=1))
        rows = []
        for basket_id in range(-5, 395):
            purchased_at = self.instant()
            foreign_keys = (self.maybe(self.hot_key(40)), self.maybe(self.hot_key(6)))
            timestamps = (self.maybe(purchased_at), purchased_at + self.choice(delays))
            rows.append((basket_id, *foreign_keys, *timestamps, self.raw_items()))
        long_tail = [[*CO_PURCHASE_GROUPS[n % 3], 900 + n // 2] for n in range(60)]
        return rows + [
            (1000 + n, n % 9, 2, START, START, long_tail[n]) for n in range(60)
        ]

    def basket_changes(self):
        rows = []
        for change_id in self.sample(range(1000), 240):
            is_voided = self.random() < 0.3
            changed_at = START + timedelta(days=self.randrange(3))
            payload = (
                self.maybe(7),
                self.maybe(2),
                self.maybe(self.instant()),
                self.raw_items(),
            )
            payload = [None] * 4 if is_voided else payload
            rows.append(
                (change_id, self.randrange(300, 440), changed_at, is_voided, *payload)
            )
        return self.with_copies(rows)

    def weighted_baskets(self):
        weights = [1, 1, 1, 2, 7, 64, None, 0, -3]
        return self.with_copies(
            [(1, self.raw_items(), self.choice(weights)) for _ in range(150)]
        )

    def cart_events(self):
        event_types = ["add"] * 8 + [
            "remove",
            "remove",
            "view",
            "checkout",
            "ADD",
            None,
        ]
        rows = []
        for event_id in self.sample(range(5000), 900):
            cart_id = self.hot_key(40)
            item = self.choice(
                CO_PURCHASE_GROUPS[cart_id % 3] + [self.choice(RARE_ITEMS)]
            )
            payload = (
                self.maybe(self.hot_key(8)),
                self.choice(event_types),
                self.maybe(item),
            )
            rows.append(
                (
                    event_id,
                    cart_id,
                    *payload,
                    self.maybe(self.instant()),
                    self.instant(),
                )
            )
        rows.append((9000, 77, None, "checkout", None, START, START))
        rows.append((9001, 78, None, "checkout", None, None, START))
        return self.with_copies(rows)

    def archived_itemsets(self):
        itemsets = ((self.raw_items() or [])[: self.randint(1, 3)] for _ in range(300))
        rows = [(self.hot_key(5), items, self.randint(-1, 9)) for items in itemsets]
        return [*self.with_copies(rows), (99, [], 4)]

    def stored_rules(self):
        confidences = [0.3, 0.5, 0.8, 0.8, 0.9, 1.0] * 3 + [
            None,
            float("nan"),
            0.0,
            -0.5,
            1.5,
        ]
        rows = []
        for rule_id in range(150):
            antecedent = self.raw_items()
            antecedent = antecedent and antecedent[-self.randint(1, 3) :]
            consequent = self.maybe(self.choice(ITEMS[:20]))
            rows.append((rule_id, antecedent, consequent, self.choice(confidences)))
        return [
            *rows,
            (200, RARE_ITEMS[:12], 777, 1.0),
            (201, [*RARE_ITEMS[:12], 778], 779, 1.0),
        ]

    def products(self):
        prices = [None, -5, 0, 20, 99, 150, 4000]
        flags = [True, False, None]
        ids = [*ITEMS[:-4], 2**32 + 1]
        return [
            (
                item,
                self.maybe(self.randint(1, 9)),
                self.choice(prices),
                self.choice(flags),
            )
            for item in ids
        ]

    def categories(self):
        """Return a hierarchy with a root, a chain, a cycle, a self-loop and a missing parent."""
        return [
            (1, None),
            (2, 1),
            (3, 2),
            (4, 5),
            (5, 6),
            (6, 4),
            (7, 7),
            (8, 2**40),
            (10, 3),
        ]

    def lineitem(self):
        return [
            (self.hot_key(200), self.maybe(self.randint(0, 12))) for _ in range(700)
        ]

    def part(self):
        brands = [
            "Brand#1",
            "Brand#01",
            "Brand#2",
            "Brand#10",
            "Brand#999999999",
            "Brand#0",
        ]
        malformed = ["brand#3", "Brand#4 ", "Brand#5\n", "Brand#1234567890", None]
        return list(enumerate(brands + malformed))

    def events(self):
        event_types = [
            "view",
            "View",
            "view ",
            "",
            "\uffee",
            "\U0001f6d2",
            'say "hi"\\',
        ]
        timestamps = (
            self.maybe(self.instant().replace(tzinfo=None)) for _ in range(400)
        )
        return [
            (self.maybe(self.hot_key(8)), ts, self.maybe(self.choice(event_types)))
            for ts in timestamps
        ]
