"""Input tables for the tests. All names, numbers and corrupted values are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendlake.months import month_starts
from lendlake.sources.feeds import ALL_FEEDS, FINANCIALS, LOANS, WEB_FEATURES, Feed

DIRTY_NUMBERS = [
    *[
        None,
        "",
        " ",
        "NA",
        "null",
        "NaN",
        "Infinity",
        "-inf",
        "abc",
        "1,200",
        "1 2",
        "--1",
        ".",
    ],
    *[
        "12_",
        "_",
        "__7__",
        "2_5",
        "_25",
        "5.",
        ".5",
        "-.5",
        "+3",
        " 4 ",
        "\t6\n",
        "007",
        "-0",
    ],
    *[
        "1e2",
        "1E-2",
        "2.5e+1",
        "1e38",
        "1e400",
        "0x1p3",
        "1d",
        "7f",
        "٣",
        "１２",
        "\x015",
        "5\x7f",
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483648.9",
        "9223372036854775808",
        "6.5",
        "99.5",
        "-1",
    ],
    *[
        "0",
        "0.005",
        "-0.005",
        "100",
        "100.0000001",
        "999999999999.994",
        "999999999999.995",
    ],
]
DIRTY_DATES = [
    *[
        None,
        "",
        "n/a",
        "0000-01-01",
        "2023-02-30",
        "2023-13-01",
        "2023-1-1",
        "2023-01-15",
    ],
    *[
        "2023-02-01 10:30:00",
        "2023-02-01T",
        "2023-02-011",
        " 2023-02-01",
        "2023/02/01",
        "01/02/2023",
    ],
    *[
        "31/02/2023",
        "1/2/2023",
        "2023/02/01\n",
        "2022-12-01",
        "2025-01-01",
        "0001-01-01",
        "２０２３-01-01",
    ],
]
DIRTY_TEXTS = [
    *[
        None,
        "",
        " ",
        "N/A",
        "None",
        "____",
        "!@9#%8",
        "x!@9#%8",
        "Yes",
        "yes",
        "Yes ",
        "a|b",
        "a\\",
    ],
    *[
        'say "hi"',
        '"',
        '""',
        "a,b",
        " padded ",
        "two\nlines",
        "cr\rlf\r\n",
        "back\\slash",
        "#hash",
    ],
    *["\u00e9", "e\u0301", "K", "\u212a", "日本", "\U0001f600", "\uffff", "\ufeffmark"],
    "Auto, auto ,,HOME, \tHome",
]
DIRTY_IDS = [None, "", "cus_01", " CUS_01", "CUS_01 ", "CUS_", "01", "02", "00"]
DIRTY_SSNS = [
    None,
    "",
    "N/A",
    "000-00-0000",
    "900000001",
    "900-00-0001\n",
    " 900-00-0001",
    "９00-00-0001",
]

MONTHS = [
    *month_starts("2023-01-01", "2023-03-01"),
    *month_starts("2024-06-01", "2024-07-01"),
]

VALID_FINANCIALS = {
    "customer_id": "CUS_01",
    "annual_income": "50000.50",
    "monthly_inhand_salary": "3500",
    "num_bank_accounts": "2",
    "num_credit_card": "1",
    "interest_rate": "12.5",
    "num_of_loan": "1",
    "type_of_loan": "Auto, Home",
    "delay_from_due_date": "3",
    "num_of_delayed_payment": "2",
    "changed_credit_limit": "4.25",
    "num_credit_inquiries": "1.0",
    "credit_mix": "Good",
    "outstanding_debt": "800.75",
    "credit_utilization_ratio": "31.2",
    "credit_history_age": "12 Years 3 Months",
    "payment_of_min_amount": "No",
    "total_emi_per_month": "120",
    "amount_invested_monthly": "80",
    "payment_behaviour": "Low_spend",
    "monthly_balance": "400",
    "snapshot_date": "2023-01-01",
}

_ARRIVAL_FIELDS = [("record_id", pa.int64()), ("received_at", pa.timestamp("us"))]


def _texts(names) -> list:
    return [(name, pa.string()) for name in names]


SCHEMAS = {
    **{f"raw_{feed.name}": pa.schema(_texts(feed.columns)) for feed in ALL_FEEDS},
    **{
        f"late_{feed.name}": pa.schema(_ARRIVAL_FIELDS + _texts(feed.columns))
        for feed in (FINANCIALS, LOANS)
    },
    "feed_files": pa.schema(
        [
            ("file_id", pa.int64()),
            *_texts(["feed", "file_name"]),
            _ARRIVAL_FIELDS[1],
            *_texts(["content"]),
        ]
    ),
    "backfill_requests": pa.schema(
        [("request_id", pa.int64()), *_texts(["start_date", "end_date"])]
    ),
}


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted columns null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_csv(path: Path, rows: list[dict], line_terminator: str = "\n") -> str:
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(rows[0]), lineterminator=line_terminator)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with nulls, duplicates and malformed values.

    The clickstream is skewed: one customer ID accounts for a third of its rows.
    """
    generator = _DataGenerator(random.Random(seed))
    raw = {
        "attributes": generator.repeated([generator.profile() for _ in range(150)]),
        "financials": generator.repeated([generator.finances() for _ in range(220)]),
        "clickstream": generator.repeated([generator.activity() for _ in range(300)]),
        "loans": generator.repeated(
            [row for index in range(70) for row in generator.loan(index)]
        ),
    }
    corrections = [
        generator.dirty({**row, "overdue_amt": "250"}) for row in raw["loans"][::9]
    ]
    return {
        **{f"raw_{name}": rows for name, rows in raw.items()},
        "late_financials": generator.stamped([generator.finances() for _ in range(90)]),
        "late_loans": generator.stamped(
            corrections + generator.loan(99) + corrections[:20]
        ),
        "feed_files": generator.uploads(raw),
        "backfill_requests": [
            {"request_id": request_id, "start_date": start, "end_date": end}
            for request_id, (start, end) in enumerate(
                [
                    *[
                        (day, "2023-03-01")
                        for day in DIRTY_DATES
                        if day != "0001-01-01"
                    ],
                    *[("2023-01-31", day) for day in DIRTY_DATES],
                    ("2023-02-20", "2023-02-10"),
                ]
            )
        ],
    }


class _DataGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng

    def customer(self) -> str:
        return f"CUS_{self.rng.randrange(25):02}"

    def month(self) -> str:
        return str(self.rng.choice(MONTHS))

    def dirty(self, row: dict, rate: float = 0.05) -> dict:
        def get_dirty_values(name: str) -> list:
            if name.endswith("_date"):
                return DIRTY_DATES
            if name.endswith("_id"):
                return DIRTY_IDS
            if name == "ssn":
                return DIRTY_SSNS
            return (
                DIRTY_NUMBERS
                if (row[name] or "0").lstrip("-")[:1].isdigit()
                else DIRTY_TEXTS
            )

        rng = self.rng
        return {
            k: rng.choice(get_dirty_values(k)) if rng.random() < rate else v
            for k, v in row.items()
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.rng.choices(rows, k=len(rows) // 10)
        self.rng.shuffle(rows)
        return rows

    def stamped(self, rows: list[dict]) -> list[dict]:
        sunday_night = datetime(2024, 6, 30, 23, 30)
        timestamps = [
            sunday_night + timedelta(hours=self.rng.choice([0, 1, 200, -900]))
            for _ in rows
        ]
        return self.repeated(
            [
                {**row, "record_id": record_id, "received_at": received_at}
                for record_id, (row, received_at) in enumerate(zip(rows, timestamps))
            ]
        )

    def profile(self) -> dict:
        rng = self.rng
        row = {
            "customer_id": self.customer(),
            "full_name": rng.choice(DIRTY_TEXTS),
            "age": str(rng.randint(15, 102)),
            "ssn": f"900-00-{rng.randrange(600):04}",
            "occupation": rng.choice(["Clerk", "Clerk", "Pilot", "clerk"]),
            "snapshot_date": self.month(),
        }
        return self.dirty(row, 0.12)

    def finances(self) -> dict:
        rng = self.rng
        overrides = {
            "customer_id": self.customer(),
            "annual_income": rng.choice(["50000.50", f"{rng.uniform(9e3, 9e4):.2f}"]),
            "interest_rate": str(rng.randint(1, 12)),
            "num_of_delayed_payment": str(rng.randint(3, 9)),
            "type_of_loan": rng.choice(["Auto, Home", "auto", *DIRTY_TEXTS[-6:]]),
            "credit_mix": rng.choice(["Good", "Poor", None]),
            "payment_of_min_amount": rng.choice(["Yes", "No"]),
            "snapshot_date": self.month(),
        }
        return self.dirty(VALID_FINANCIALS | overrides)

    def activity(self) -> dict:
        rng = self.rng
        row = {
            "customer_id": "CUS_00" if rng.random() < 1 / 3 else self.customer(),
            **{name: str(rng.randint(-20, 60)) for name in WEB_FEATURES},
            "snapshot_date": self.month(),
        }
        clean_features = {
            "fe_1": row["fe_1"],
            "fe_2": f"{rng.random():.3f}",
            "fe_3": "5",
            "fe_4": None,
        }
        return self.dirty(row) | clean_features

    def loan(self, loan_number: int) -> list[dict]:
        rng = self.rng
        start_month = rng.choice(
            month_starts("2022-11-01", "2023-03-01")
            + month_starts("2024-02-01", "2024-06-01")
        )
        loan_fields = {
            "loan_id": f"LN{loan_number:02}",
            "customer_id": self.customer(),
            "loan_start_date": str(start_month.replace(day=rng.choice([1, 1, 28]))),
        }
        rows, overdue = [], 0
        for installment, month in enumerate(
            month_starts(start_month, start_month + timedelta(days=320))
        ):
            due = 100 if installment else 0
            paid = rng.choice([due, due, due, 0, 0, 40, due + overdue])
            overdue = max(overdue + due - paid, 0)
            amounts = {"due_amt": due, "paid_amt": paid, "overdue_amt": overdue}
            amounts["balance"] = overdue + 100 * (10 - installment)
            row = {
                **loan_fields,
                "installment_num": str(installment),
                **{name: f"{amount:.2f}" for name, amount in amounts.items()},
                "snapshot_date": str(month),
            }
            rows += [
                self.dirty(row, 0.04)
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2]))
            ]
        return rows

    def uploads(self, raw: dict[str, list[dict]]) -> list[dict]:
        files = [
            (feed.name, self.upload(feed, raw[feed.name]))
            for feed in ALL_FEEDS
            for _ in range(12)
        ]
        edge_cases = [
            None,
            None,
            "",
            "\n\r\n",
            "\ufeff",
            "age",
            'a"ge\n1',
            "\n\nage,AGE\r\n1,2\r",
            '"age"\n""\n',
        ]
        files += [("attributes", content) for content in edge_cases]
        files += [("Attributes", files[0][1]), ("unknown", "a,b\n1\n")]
        named_files = [
            (feed, self.rng.choice("ab"), content) for feed, content in files
        ]
        return [
            {
                "file_id": file_id,
                "feed": feed,
                "file_name": name,
                "received_at": datetime(2024, 1, 1),
                "content": content,
            }
            for file_id, (feed, name, content) in enumerate(self.repeated(named_files))
        ]

    def upload(self, feed: Feed, rows: list[dict]) -> str:
        rng = self.rng
        columns = [
            name for name in (*feed.columns, "fe_21", "branch") if rng.random() < 0.9
        ]
        rng.shuffle(columns)

        def to_csv_line(fields: list) -> str:
            values = [field or "" for field in fields]
            return ",".join(
                (
                    '"' + value.replace('"', '""') + '"'
                    if set(value) & set('",') or rng.random() < 0.1
                    else value
                )
                for value in values
            )

        lines = [to_csv_line([rng.choice([name, name.upper()]) for name in columns])]
        for row in rng.sample(rows, 8):
            line = to_csv_line([row.get(name, "007") for name in columns])
            lines.append(
                rng.choice(
                    [*[line] * 8, "", " ", line + ",x", line[:30], f'x"{line}', '"a"b']
                )
            )
        return (
            rng.choice(["", "\ufeff", "\n"])
            + rng.choice(["\n", "\r\n"]).join(lines)
            + rng.choice(["", "\n"])
        )
