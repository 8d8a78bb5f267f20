"""Generate a small test warehouse with far more dirty data and key skew than production.

All data is synthetic, and many string values are intentionally malformed.
"""

import gzip
import random
from datetime import date, datetime, time, timedelta

from tests.tables import (
    make_landing_rows,
    make_member_tables,
    to_parquet_bytes,
    purchase,
)

FIRST_CARD = 9910000000000001
CARDS = range(FIRST_CARD, FIRST_CARD + 70)
SNAPSHOT_DAYS = [
    date(2024, 8, 1),
    date(2024, 10, 2),
    date(2024, 10, 4),
    date(2024, 10, 5),
]
TERMINALS = [f"T{number}" for number in range(24)] + ["VIRT01", "VIRT02", "t1", ""]
TYPE_CODES = [*"0000044127", "04", "4.0"]
WHITESPACE_PADDING = [""] * 8 + [" ", "\t", "\u00a0", "\u3000 ", "\x1f", "\n", "\x85"]
INVALID_CARDS = ["", "12x", "+7", "1e3", "９９", "1234567890123456789", "7\x01", "7.0"]
INVALID_NUMBERS = [
    "",
    "nan",
    "N/A",
    "12d",
    "1,204.50",
    "1e999",
    "0x1p3",
    "Infinity",
    "-",
    "١٢",
]
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "NULL",
        "a,b",
        ", x ,",
        'say "hi"',
        "O'N",
        "back\\",
        "\\,",
        "a\nb",
        "cr\r\nlf",
    ),
    *("\\\n", "é😀", "\uffff", "plain"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    # Card 7 registers the day after its only purchase is loaded, and later gets a partial refund.
    txn = [*generator.transactions(), purchase(7, date(2024, 9, 30))]
    refund = purchase(8, tx_type_code="2", total_txn_value=-25.0)
    late_member_tables = make_member_tables(7, day=date(2024, 10, 1))
    return {
        "txn": [*txn, refund],
        "txn_detail": generator.lines(txn),
        **{
            table: rows + late_member_tables.get(table, [])
            for table, rows in generator.members().items()
        },
        **generator.merchants(),
        "reversal_links": [
            *generator.reversal_links(txn),
            {"reversal_id": 8, "purchase_id": 7},
        ],
        "landing_files": _make_landing_files(),
        "export_listing": _make_export_listing(),
    }


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value: object) -> object:
        return None if self.random() < 0.07 else value

    def padded(self, value: object) -> str:
        return (
            f"{self.choice(WHITESPACE_PADDING)}{value}{self.choice(WHITESPACE_PADDING)}"
        )

    def skewed(self, values: list | range) -> object:
        """Return the first value with probability 1/3, otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def card_text(self, card: int) -> str | None:
        variants = INVALID_CARDS if self.random() < 0.05 else [card, card, f"00{card}"]
        text = self.choice(variants)
        return self.maybe(self.padded(text))

    def number_text(self, value: int) -> str | None:
        variants = [value] * 6 + [
            f"0{value}",
            f"{value}.0",
            f"{value}0E-1",
            f"+{value}",
            f"{value}.5",
        ]
        return self.maybe(
            self.padded(self.choice([*variants, self.choice(INVALID_NUMBERS)]))
        )

    def day(self) -> date:
        peak_days = [
            date(2024, 10, 5),
            date(2024, 10, 5),
            date(2024, 10, 2),
            date(2024, 9, 8),
        ]
        mondays = [date(2024, 7, 15) + timedelta(weeks=week) for week in range(13)]
        return self.choice(peak_days + mondays)

    def moment(self, day: date) -> datetime:
        """Return a random timestamp on the given day.

        Timestamps often differ by an exact multiple of 30 minutes, or by one microsecond more.
        """
        offset = timedelta(
            minutes=30 * self.randrange(8), microseconds=self.choice([0, 0, 1])
        )
        return (
            datetime.combine(day, self.choice([time(0), time(0, 17, 5), time(20)]))
            + offset
        )

    def transactions(self) -> list[dict]:
        rows = []
        for transaction_id in self.sample(range(5_000_000_000, 5_004_000_000), 1200):
            day = self.day()
            rows.append(
                {
                    "transaction_id": transaction_id,
                    "partition_dt": day,
                    "card_no": self.card_text(self.skewed(CARDS)),
                    "terminal_id": self.maybe(self.padded(self.skewed(TERMINALS))),
                    "transaction_date": self.maybe(
                        self.moment(
                            day - timedelta(self.choice([0, 0, 0, 0, 0, 1, 7, -1]))
                        )
                    ),
                    "total_txn_value": self.maybe(
                        self.choice(
                            [29.99, 30.0, 10.0, 0.0, -5.5, self.randrange(20000) / 100]
                        )
                    ),
                    "std_points_value": self.maybe(
                        self.choice([10.0, 12.0, 30.5, 900.0, -400.0])
                    ),
                    "bonus_points_value": self.choice([None, 0.0, 5.0]),
                    "merch_ref": self.maybe(
                        self.padded(self.choice(EDGE_CASE_STRINGS))
                    ),
                    "form_of_pmt": self.maybe(
                        self.padded(self.choice(["CASH", "cash", ""]))
                    ),
                    "tx_type_code": self.maybe(self.padded(self.choice(TYPE_CODES))),
                }
            )
        return self.with_copies(rows)

    def reversal_links(self, txn: list[dict]) -> list[dict]:
        reversals = [row for row in txn if (row["tx_type_code"] or "").strip() == "2"]
        in_store_purchases = [row for row in txn if row["tx_type_code"] == "0"]
        large_purchases = [
            row for row in in_store_purchases if (row["total_txn_value"] or 0) >= 30
        ]
        purchase_ids = [row["transaction_id"] for row in large_purchases + txn[:20]] + [
            99
        ]
        rows = [
            {
                "reversal_id": row["transaction_id"],
                "purchase_id": self.maybe(self.skewed(purchase_ids)),
                "recorded_at": self.maybe(self.moment(row["partition_dt"])),
            }
            for row in self.choices(reversals + txn[:5], k=3 * len(reversals))
        ]
        return self.with_copies(rows)

    def lines(self, txn: list[dict]) -> list[dict]:
        txn_ids = [row["transaction_id"] for row in txn[:900]] + [None, 1, 2]
        large_basket_ids = [
            row["transaction_id"] for row in txn if row["tx_type_code"] == "0"
        ][:7]
        line_items = [
            (self.choice(txn_ids), self.skewed(range(100, 130))) for _ in range(2000)
        ]
        line_items += [
            (txn_id, self.randrange(100, 240)) for txn_id in large_basket_ids * 200
        ]
        rows = [
            {
                "transaction_id": transaction_id,
                "product_code": self.number_text(product),
                "group_code": self.number_text(product % 6 + (self.random() < 0.2)),
                "qty": self.maybe(self.choice([1.0, 2.0, 0.5, 0.0, -1.0])),
                "value": self.number_text(self.choice([10, 30, self.randrange(90)])),
                "std_pts": self.number_text(self.choice([5, 10])),
                "bonus_pts": self.choice([None, self.number_text(5)]),
            }
            for transaction_id, product in line_items
        ]
        return self.with_copies(rows)

    def details(self, card: int) -> dict:
        """Generate contact details for a card.

        Each card can share an email with one adjacent card and a mobile number with the other,
        which links cards transitively.
        """
        emails = [f"{self.choice('mM')}{card // 2}@mail.example"] * 5
        emails += [None, "", "none@mail.example"]
        mobiles = [f"+999-{(card + 1) // 2},"] * (card % 5) + [None, " ", "000"]
        email = self.choice([*emails, f'"{card}\\"@é.example\\'])
        mobile = self.choice(mobiles)
        return {
            "card_no": self.card_text(card),
            "email": email and self.padded(email),
            "mobile": mobile and self.padded(mobile),
        }

    def members(self) -> dict[str, list[dict]]:
        signup_dates = {
            card: self.day() - timedelta(self.choice([0, 0, 2, 25])) for card in CARDS
        }

        def jitter_signup_date(card: int) -> date:
            return signup_dates[card] + timedelta(
                self.choice([0, 0, 0, 1, 2, 3, -30, -31])
            )

        cards = [
            self.details(card)
            | {
                "assign_date": self.maybe(jitter_signup_date(card)),
                "mobile_original": self.details(card)["mobile"],
                "first_name": self.maybe(self.padded(self.choice(EDGE_CASE_STRINGS))),
            }
            for card in (self.skewed(CARDS) for _ in range(180))
        ]
        signups = [
            {
                "card_id": self.maybe(card),
                "created_at": self.maybe(self.moment(jitter_signup_date(card))),
            }
            for card in (self.skewed(CARDS) for _ in range(180))
        ]
        contacts = [
            self.details(card) | {"snapshot_date": day}
            for day in SNAPSHOT_DAYS
            for card in self.choices(CARDS, k=70)
        ]
        contacts += [
            row | {"snapshot_date": date(2024, 10, 6)} for row in contacts[-50:]
        ]
        tables = {"cards": cards, "app_members": signups, "contacts": contacts}
        return {name: self.with_copies(rows) for name, rows in tables.items()}

    def merchants(self) -> dict[str, list[dict]]:
        tables = {
            "participants": [],
            "terminals": [],
            "outlets": [],
            "product_groups": [],
        }
        for day in SNAPSHOT_DAYS:
            for name, rows in self.merchant_snapshot().items():
                if (name, day.day) not in (("outlets", 4), ("terminals", 2)):
                    tables[name] += [
                        row | {"snapshot_date": day} for row in self.with_copies(rows)
                    ]
        return tables

    def merchant_snapshot(self) -> dict[str, list[dict]]:
        outlets, lanes = range(10, 18), range(100, 116)
        edges = [(1, None), (2, None), (3, 1), (4, 999), (None, 1)]
        edges += [(outlet, self.randint(1, 4)) for outlet in (*outlets, 10)]
        edges += [(lane, self.choice(outlets)) for lane in (*lanes, 100)]
        edges += [(200, 100), *[(kiosk + 1, kiosk) for kiosk in range(200, 211)]]
        edges += [(300, 300), (301, 302), (302, 303), (303, 301), (304, 303)]
        owner_ids = [*lanes, *lanes, 11, 211, 304, 998]
        coordinates = [(0.0, 0.0), (95.0, 10.0), (None, 3.0)]
        coordinates += [
            (self.randint(1, 299) / 100, self.randint(1, 299) / 100) for _ in range(20)
        ]
        return {
            "participants": [
                {
                    "participant_id": node,
                    "parent_id": parent,
                    "description": self.maybe(
                        self.padded(self.choice(EDGE_CASE_STRINGS))
                    ),
                }
                for node, parent in edges
            ],
            "terminals": [
                {
                    "terminal_id": self.maybe(self.padded(terminal_id)),
                    "participant_id": self.maybe(self.choice(owner_ids)),
                }
                for terminal_id in (*TERMINALS[:21], "T0", "T1", "VIRT02")
            ]
            + [{"terminal_id": "VIRT01", "participant_id": 101}],
            "outlets": [
                dict(
                    zip(
                        ("outlet_id", "latitude", "longitude"),
                        (outlet, *self.choice(coordinates)),
                    )
                )
                for outlet in (*outlets[:-1], 10, 12, None, 997)
            ],
            "product_groups": [
                {
                    "group_code": self.number_text(group),
                    "category": self.maybe(self.choice(["Food, drink", "Fuel"])),
                    "sub_category": self.choice([None, "a", "B"]),
                    "product_type": self.maybe("Goods"),
                }
                for group in (0, 1, 1, 2, 3, 4, 4, 5)
            ],
        }


def _make_landing_files() -> list[dict]:
    csv_bytes = (
        b'line_no,transaction_id,amount,note\n1,7,1.5,"a,""b""\nc"\n2,x,tbc,NA\n\n3,8\n'
    )
    return make_landing_rows(
        {
            "inbox/a b.csv": csv_bytes,
            "inbox/marked.csv": b"\xef\xbb\xbf\r\nbooked_on,card_no\r\n 2024-7-2,007,extra\r\n",
            "inbox/zipped.csv.gz": gzip.compress(csv_bytes),
            "inbox_resent/again.csv.zip": gzip.compress(csv_bytes),
            "inbox/typed.parquet": to_parquet_bytes(
                card_no=[FIRST_CARD], note=[""], amount=[1e-7]
            ),
            "inbox/header.csv": b"amount,action\n",
            "inbox/empty.csv": b"",
            "inbox/cut.csv.gz": gzip.compress(csv_bytes)[:-9],
            "inbox/latin.csv": b"note\ncaf\xe9\n",
            "inbox/cut.parquet": to_parquet_bytes(amount=[1.0])[:-20],
            "inbox/shouting.CSV": csv_bytes,
            "legacy/plain.csv.gz": csv_bytes,
            "legacy/zipped.dat": gzip.compress(csv_bytes),
            "legacy/cut.csv": gzip.compress(csv_bytes)[:20],
        }
    )


def _make_export_listing() -> list[dict]:
    partitions = [
        "month=9/day=30",
        "month=10/day=1",
        "month=10/day=01",
        "month=9/day=31",
        "month=10",
    ]
    keys = [f"txn/type=issue/year=2024/{partition}/0.csv" for partition in partitions]
    incomplete_partition = "txn/type=issue/year=2024/month=10/day=2/"
    keys += [incomplete_partition + name for name in ("10.csv", "0.csv.tmp", "")]
    keys += [
        f"txn/type=issue/year=2024/month=10/day=3/{name}"
        for name in ("00.csv", "0.csv\n")
    ]
    keys += [
        f"{prefix}year=2024/month=10/day=4/0.csv"
        for prefix in ("txn/type=issue_x/", "", "x")
    ]
    keys += ["txn/type=redeem/year=2023/month=02/day=9/0.csv", "readme"]
    return [
        {
            "object_key": key,
            "size_bytes": size,
            "modified_at": datetime(2024, 9, 8, 0, 30),
        }
        for size, key in enumerate(keys)
    ]
