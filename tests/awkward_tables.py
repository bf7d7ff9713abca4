"""Small synthetic restaurant tables of edge cases. All names, notes and malformed text are made up.

The data is skewed: a third of each table's rows share one key. Values include null, NaN, infinities,
signed zeros, timestamps in a DST gap, and strings whose code point and UTF-16 sort orders differ.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rowmark.restaurant.tables import SCHEMAS
from rowmark.schema import as_type
from tests.support import INF, NAN

TEXTS = [
    None,
    "",
    " ",
    "NaN",
    "null",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "\uffee",
    "🎁",
    "two\nlines",
]
MEALS = (
    ["Dinner"] * 6
    + ["Lunch"] * 3
    + ["Breakfast", None, "dinner", "Dinner ", "", "a.b`c"]
)
VENUES = [1, 1, 1, 2, 3, 4, 5, 99, None]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 2, 10, 2, 30),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 11, 3, 1, 30),
]
AMOUNT_TEXTS = [
    *(
        "1",
        " 2.5 ",
        "5.",
        ".5",
        "+1e3",
        "-0",
        "0",
        "1E-2",
        "1e999",
        "inf",
        "-Infinity",
        "+INF",
    ),
    *(
        None,
        "",
        "  ",
        "nan",
        " NaN",
        "-nan",
        "8d",
        "1f",
        "0x1F",
        "1,5",
        "1_0",
        "1 0",
        "１２",
        ".",
    ),
    *("1\n", "\t1", "e3", "1e", "$4", "infinit", "9" * 400),
]
VISIT_TEXTS = [
    *(
        "20240229",
        "20230229",
        "2024-03-10 02:30",
        "2024-03-10T02:30:15",
        " 2024-01-02 ",
    ),
    *(
        "02/03/2024",
        "13/01/2024 10:00",
        "01/13/2024T10:00:59",
        "0001-01-01",
        "9999-12-31 23:59:59",
    ),
    *(
        "1582-10-10",
        "0000-01-01",
        "00000101",
        "01/01/0000",
        "2024-1-2",
        "2024-01-02 24:00",
    ),
    *(
        "2024-01-02 10:60",
        "2024-01-02 23:59:60",
        "2024-01-02 10",
        "20240102 10:00",
        "2024-04-31",
    ),
    *(
        "2024-01-02\n",
        "2024-01-02 10:00:00.5",
        "2024-01-02t10:00",
        "yesterday",
        "epoch",
        "",
        None,
    ),
]
SENT_TEXTS = [
    *(
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00Z",
        "2024-03-10T03:30:00+01:00",
        None,
        "",
    ),
    *(
        " 2024-01-01T00:00:00.5-05:30 ",
        "2024-01-01T00:00:00.123456+18:00",
        "1582-10-10T00:00:00",
    ),
    *(
        "2024-01-01T00:00:00.1234567",
        "2024-01-01T00:00:00+18:01",
        "2024-01-01T00:00:00+01:60",
    ),
    *(
        "2024-01-01T00:00:00z",
        "2024-01-01 00:00:00",
        "2024-02-30T00:00:00",
        "0000-01-01T00:00:00",
    ),
    *("2024-01-01T23:59:60Z", "2024-01-01T00:00:00+0100", "2024-01-01T00:00:00-00:00"),
]
STAY_TEXTS = [
    *(
        "1:10:00",
        "-00:00:01.5",
        "99:59:59.999999",
        "0 days 01:10:00",
        "-1 days +23:47:45",
        None,
    ),
    *(
        "1 day 0:00:00.000001",
        "70 min",
        "-1.5h",
        " 9225 s ",
        "1 days",
        "2day",
        "0.0000005 s",
        "",
    ),
    *(
        "100000 days",
        "100000 days 0:00:01",
        "-100001 days +24:00:00",
        "9" * 30 + " days 0:00:00",
    ),
    *("9" * 400 + "s", "1:60:00", "100:00:00", "1:30", "45 MIN", "90", "+1:00:00"),
    *("1  h", "1h\n", "-0 days 1:00:00", "1 days -1:00:00", "2 months"),
]
NOTES = [
    *(
        None,
        "",
        "no date",
        "on 2024-03-10.",
        "x12024-02-299",
        "2023-02-29 or 2024-02-29",
    ),
    *("0000-01-01", "\n1582-10-10\n", "２０２４-01-01", "word " * 5000 + "9999-12-31"),
]
OFFSETS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -1.5,
    5e-7,
    -5e-7,
    45361.104166,
    1710037800.25,
    1.7e12,
    1e300,
]
OFFSETS += [
    -62135596800.0,
    -62135596801.0,
    253402300799.0,
    253402300800.0,
    1.44e8,
    1.44e8 + 1,
]


def build() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    pick = rng.choice

    def unique_ids(n: int) -> list[int]:
        return rng.sample(range(2 * n), n)

    def skewed_key(n: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(n)

    def random_amount(allow_inf: bool = True) -> float | None:
        edge_cases = [
            None,
            NAN,
            0.0,
            -0.0,
            -4.5,
            10.0,
            20.0,
            500.0,
            *([INF, -INF] if allow_inf else []),
        ]
        return pick(edge_cases) if rng.random() < 0.35 else rng.randrange(1, 600) / 4

    def random_timestamp(year: int = 2024) -> datetime | None:
        timestamp = datetime(year, 1, 20) + timedelta(minutes=rng.randrange(100_000))
        return pick(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.1 else timestamp

    def make_bill(idx: int) -> tuple:
        venue = pick(VENUES)
        card = pick([None, skewed_key(40), skewed_key(40), skewed_key(40)])
        guests = (
            pick(["Yes", "No", "no", None]),
            pick(MEALS),
            pick([None, 0, 1, 2, 2**31 - 1]),
        )
        extras = pick([True, False, None]), pick(TEXTS), pick(TEXTS)
        base_fields = idx, skewed_key(300), venue, card, random_timestamp()
        return (
            *base_fields,
            random_amount(venue == 2),
            random_amount(venue == 2),
            *guests,
            *extras,
        )

    def make_archived_bill(idx: int) -> tuple:
        amounts = random_amount(), random_amount(), random_amount()
        base_fields = (
            idx,
            random_timestamp(2023),
            pick(MEALS),
            pick(VENUES),
            rng.randrange(900),
        )
        return *base_fields, *amounts, pick([None, -7, 4100]), pick(TEXTS)

    def make_guest(guest_id: int) -> tuple:
        card = pick([None, *range(0, 60, 2), *[7] * 15])
        age = pick([None, -1, 64, 65, 2**31 - 1])
        person = (
            guest_id,
            card,
            pick(TEXTS + ["Ann"] * 6),
            pick(TEXTS),
            pick(VENUES),
            age,
        )
        account = (
            pick(TEXTS),
            pick([True, False, None]),
            pick([None, date(2020, 2, 29)]),
        )
        return *person, *account, random_amount()

    def make_reading(reading_id: int) -> tuple:
        meter = skewed_key(8)
        offset = timedelta(minutes=5 * rng.randrange(90), microseconds=pick([0, 0, 1]))
        start = pick([datetime(2024, 3, 9, 22)] * 8 + [datetime(2024, 3, 12), None])
        return (
            reading_id,
            meter,
            pick(VENUES),
            start and start + offset,
            random_amount(meter in (0, 2)),
        )

    def make_ticket(ticket_id: int) -> tuple:
        names = ["service", "cover", "cover", "corkage", "Cover", "", None]
        extras = [
            pick([None, *[(pick(names), random_amount())] * 5])
            for _ in range(rng.randrange(5))
        ]
        shares = [random_amount() for _ in range(pick([0, 1, 4, 5, 9]))]
        return (
            ticket_id,
            skewed_key(300),
            pick([None, shares, shares]),
            pick([None, extras, extras]),
        )

    def make_form_entry(entry_id: int) -> tuple:
        if entry_id % 3 == 0:
            return entry_id, 1, "1", "2", "20240229", None, None, None, None, None, None
        case_idx = entry_id // 3
        column_values = [
            AMOUNT_TEXTS,
            ["2", "2.0", " ", None],
            VISIT_TEXTS,
            SENT_TEXTS,
            STAY_TEXTS,
        ]
        column_values += [OFFSETS, OFFSETS, OFFSETS, NOTES]
        return (
            entry_id,
            pick(VENUES),
            *(values[case_idx % len(values)] for values in column_values),
        )

    days = [
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 3, 2),
        date(2024, 9, 30),
        date(2024, 10, 1),
    ]
    till_day_keys = list(product(range(12), days))
    credit_keys = list(
        product(range(14), days, ["cash", "card", "voucher", "Card", "cashier"])
    )
    readings = list(map(make_reading, unique_ids(350)))
    positions = [None, -(2**63), 2**63 - 1, -301, -300, -1, 0, 0, 0, 17, 299, 300]
    scores = [None, NAN, 0.0, -0.0, *[3.0] * 5, 1.0, 3.001, 5.0, 6.5, 7.0, 7.0]
    return {
        "tips": list(map(make_bill, unique_ids(400))),
        "tips_archive": list(map(make_archived_bill, unique_ids(150))),
        "venues": [
            (i, pick(TEXTS), [None, "North", "South"][i % 3], "Town", 40)
            for i in range(7)
        ],
        "guests": list(map(make_guest, unique_ids(60))),
        "ratings": [
            (idx, {3: INF, 9: -INF}.get(i, pick(scores)))
            for i, idx in enumerate(unique_ids(300))
        ],
        "label_requests": [
            (n, pick([None, skewed_key(900), skewed_key(900)]), pick(positions))
            for n in unique_ids(90)
        ],
        "readings": readings + readings[:20] + readings[:1] * 180,
        "till_days": [
            (*key, *(random_amount() for _ in range(4)))
            for key in rng.sample(till_day_keys, 50)
        ],
        "bank_credits": [
            (*key, random_amount(), random_amount())
            for key in rng.sample(credit_keys, 200)
        ],
        "tickets": list(map(make_ticket, unique_ids(60))),
        "form_entries": list(map(make_form_entry, range(150))),
    }


def write_file(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(as_type(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written with no rows."""
    for name in SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
