"""Generate a small synthetic warehouse full of edge cases that operators tend to get wrong."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MONEY = pa.decimal128(18, 2)
MOMENT = pa.timestamp("us")
LEDGER_SCHEMA = pa.schema(
    {
        "entry_id": pa.int64(),
        "journal_id": pa.int64(),
        "account_id": pa.int64(),
        "branch_code": pa.string(),
        "entry_type": pa.string(),
        "amount": MONEY,
        "currency": pa.string(),
        "status": pa.string(),
        "posted_at": MOMENT,
        "replaces_id": pa.int64(),
        "narrative": pa.string(),
        "tags": pa.list_(pa.string()),
        "origin": pa.struct({"channel": pa.string(), "terminal": pa.int32()}),
        "line_no": pa.int64(),
        "filename": pa.string(),
    }
)
SCHEMAS = {
    "ledger_entries": LEDGER_SCHEMA,
    "ledger_refresh": LEDGER_SCHEMA,
    "payment_transactions": {
        "transaction_id": pa.string(),
        "entry_id": pa.int64(),
        "account_id": pa.int64(),
        "amount": MONEY,
        "currency": pa.string(),
        "status": pa.string(),
        "payee": pa.string(),
        "updated_at": MOMENT,
        "filename": pa.string(),
    },
    "file_footers": {
        "filename": pa.string(),
        "feed": pa.string(),
        "modified_at": MOMENT,
        "file_columns": pa.list_(
            pa.struct({"column_name": pa.string(), "data_type": pa.string()})
        ),
    },
    "ledger_accounts": {
        "account_id": pa.int64(),
        "account_type": pa.string(),
        "opened_on": pa.date32(),
        "closed_on": pa.date32(),
    },
    "reviewed_pairs": {
        "pair_id": pa.int64(),
        "entry_id_a": pa.int64(),
        "entry_id_b": pa.int64(),
        "raised_on": pa.date32(),
        "is_duplicate": pa.bool_(),
    },
    "delivery_calendar": {
        "calendar_date": pa.date32(),
        "day_kind": pa.string(),
        "delivery_expected": pa.bool_(),
    },
    "quality_rules": {
        "rule_id": pa.int64(),
        "column_name": pa.string(),
        "rule_kind": pa.string(),
        "allowed": pa.list_(pa.string()),
        "min_value": pa.int64(),
        "max_value": pa.int64(),
    },
}

FOLDERS = [
    *(f"2025-02-{day:02}" for day in (3, 4, 10, 14, 27, 28)),
    *(f"2025-03-{day:02}" for day in (1, 3, 4, 20)),
    "2025-02-03+late",
    "2025-02-03/evening run",
    "2025-03-03/resend_of_2025-02-04",
    "day=2025-02-10",
    "2025-02-14/100% [final] {v2}",
    "2025-02-27/füße 😀",
    "2025-02-30",
    "0000-01-01",
    "x 25-01-01",
    "manual upload",
]
HOT_ID = 7
BOUNDARY_IDS = [
    -(2**63),
    -65,
    -64,
    -1,
    0,
    2**16 - 1,
    2**16,
    2**48 - 1,
    2**48 + 1,
    2**63 - 1,
]
BASE_TIMESTAMP = datetime(2025, 2, 28, 6)
VALUES = {
    "journal_id": [None, *range(1, 30)],
    "account_id": [None, 1, 1, 1, 1, 2, 3, 4, 99],
    "branch_code": [None, "HQ", "HQ", "hq", "B1", ""],
    "entry_type": [None, "card", "CARD ", "fee"],
    "amount": [
        None,
        *map(Decimal, ["5", "5", "5", "-5", "-5", "0", "9999999999999999.99"]),
    ],
    "currency": [None, "USD", "USD", "USD", "usd"],
    "status": [None, "posted", "pending"],
    "posted_at": [
        None,
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1),
        datetime(2025, 2, 28, 23, 59, 59, 999999),
        datetime(2025, 3, 1),
        datetime(2025, 3, 9, 1, 58),
        datetime(2025, 3, 9, 3, 1),
        *(
            BASE_TIMESTAMP + timedelta(seconds=s)
            for s in (-600, -0.5, 0, 0, 599, 600, 1200.000001)
        ),
    ],
    "replaces_id": [*[None] * 40, *range(1, 150)],
    "narrative": [None, "", "caf\u00e9", "cafe\u0301", "two\nlines", "😀😀"],
    "tags": [
        None,
        [],
        [None],
        ["a"],
        ["a", None],
        [None, "a"],
        ["a", "b"],
        ["b", "a"],
        ["ab"],
    ],
    "origin": [
        None,
        *({"channel": c, "terminal": t} for c in (None, "web") for t in (None, 1)),
    ],
}
TRANSACTION_IDS = [
    None,
    "",
    " ",
    "N/A",
    "n/a",
    "T1",
    " t1\t",
    "Ｔ１",
    "\u00a0T1",
    "T 1",
    "ß",
    "SS",
]


def _generate_ledger_rows(
    rng: random.Random, filenames: list[str], existing: list[dict]
) -> list[dict]:
    rows = []
    for filename in filenames:
        for line_no in sorted(rng.sample(range(1, 60), rng.choice([1, 4, 20, 30, 40]))):
            if (rows or existing) and rng.random() < 0.5:
                row = dict(
                    rng.choice(rng.choice([rows[-1:] or existing, rows + existing]))
                )
                if rng.random() < 0.4:
                    name = rng.choice(list(VALUES))
                    row[name] = rng.choice(VALUES[name])
                if rng.random() < 0.2:
                    row["entry_id"] = rng.choice([None, rng.randrange(1, 140)])
            else:
                row = {name: rng.choice(values) for name, values in VALUES.items()}
                ids = [
                    HOT_ID,
                    HOT_ID,
                    HOT_ID,
                    rng.choice(BOUNDARY_IDS),
                    *rng.sample(range(1, 140), 5),
                ]
                row["entry_id"] = rng.choice(ids)
            rows.append(row | {"line_no": line_no, "filename": filename})
    return rows


def _redeliver_rows(rows: list[dict], filename: str) -> list[dict]:
    return [
        row | {"filename": filename, "line_no": n}
        for n, row in enumerate(rows[::-1], 1)
    ]


def _generate_layout(
    rng: random.Random, baseline: list[tuple], garbled: bool
) -> list[tuple] | None:
    (first_name, first_type), *rest = baseline
    layouts = [
        *[baseline] * 8,
        None,
        baseline[::-1],
        baseline[:-2],
        [*baseline, ("note", "string")],
        [(first_name.upper(), first_type), *rest],
        [(first_name, "int"), *rest],
        [(name, data_type.replace("(18", "(9")) for name, data_type in baseline],
    ]
    if garbled:
        layouts += [
            [],
            [(None, "int"), *baseline],
            [(first_name, None), *rest],
            [*baseline, (first_name, "date")],
        ]
    return rng.choice(layouts)


def _generate_footers(rng: random.Random, ledger_files: list[str]) -> list[tuple]:
    type_names = {pa.int64(): "bigint", MONEY: "decimal(18,2)"}
    ledger_cols = [
        (f.name, type_names.get(f.type, str(f.type))) for f in LEDGER_SCHEMA
    ][:-1]
    names = [
        *ledger_files[1:],
        "ledger/2025-02-05/empty.parquet",
        "ledger/2025-02-06/b.parquet",
    ]
    files = [
        (name, "ledger", _generate_layout(rng, ledger_cols, garbled=False))
        for name in names
    ]
    for feed, key in [
        ("a", "transaction_id"),
        ("b", "entry_id"),
        ("c", "id"),
        ("d", "entry_id"),
    ]:
        baseline = [
            (key, "bigint"),
            ("amount", "decimal(18,2)"),
            ("Zone", "string"),
            ("é", "string"),
        ]
        files += [
            (f"{feed}/{name}/f.parquet", feed, _generate_layout(rng, baseline, True))
            for name in FOLDERS
        ]
    files += [
        ("broken/2025-02-03/f.parquet", "broken", None),
        ("top.parquet", "top", []),
    ]
    return [
        (name, feed, BASE_TIMESTAMP + timedelta(days=rng.randrange(3)), layout)
        for name, feed, layout in files
    ]


def _generate_payments(rng: random.Random) -> list[dict]:
    rows = [
        {
            "transaction_id": rng.choice(
                [rng.choice(TRANSACTION_IDS), f"T{rng.randrange(150)}"]
            ),
            "entry_id": rng.choice([None, HOT_ID, *rng.sample(range(300), 6)]),
            **{
                name: rng.choice(VALUES[name])
                for name in ("account_id", "amount", "currency")
            },
            "status": rng.choice([None, "settled"]),
            "payee": rng.choice([None, "settled"]),
            "updated_at": rng.choice(
                [None, BASE_TIMESTAMP, BASE_TIMESTAMP + timedelta(microseconds=1)]
            ),
        }
        for _ in range(200)
    ]
    filenames = [f"payments/{folder}/batch.parquet" for folder in FOLDERS[-7:]]
    rows_with_duplicates = rows + rng.choices(rows, k=60) + rows[:1] * 80
    return [row | {"filename": rng.choice(filenames)} for row in rows_with_duplicates]


def _rules(rng: random.Random) -> list[tuple]:
    columns = [
        None,
        "nowhere",
        "Currency",
        "currency",
        "narrative",
        "amount",
        "entry_id",
        "origin",
    ]
    kinds = [
        None,
        "unknown",
        "not_null",
        "in_set",
        "in_set",
        "value_range",
        "length_range",
    ]
    allowed = [None, [], ["USD"], ["USD", None], ["", "it's"]]
    pairs = [
        (name, kind) for name in [*columns, "source_date", "filename"] for kind in kinds
    ]
    return [
        (
            n,
            *pair,
            rng.choice(allowed),
            rng.choice([None, -5, 1]),
            rng.choice([None, 2, 2**63 - 1]),
        )
        for n, pair in enumerate(pairs)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table, as dictionaries or as tuples in column order."""
    rng = random.Random(seed)
    files = [f"ledger/{folder}/part.parquet" for folder in FOLDERS]
    entries = _generate_ledger_rows(rng, files, [])
    largest = max(
        ([row for row in entries if row["filename"] == name] for name in files), key=len
    )
    redeliveries = {
        "ledger/2025-03-04/again.parquet": largest,
        "ledger/again.parquet": largest,
        "ledger/2025-03-04/short.parquet": largest[1:],
        "ledger/2025-03-04/twice.parquet": largest + largest[:1] * 2,
    }
    for name, rows in redeliveries.items():
        entries += _redeliver_rows(rows, name)
    refresh_files = [
        *rng.sample(files, 4),
        "ledger/2025-04-01/a.parquet",
        "ledger/2025-01-20/a.parquet",
    ]
    days = [date(2025, 2, 1) + timedelta(n) for n in range(45) if n != 12]
    bounds = [None, date(1970, 1, 1), date(2025, 2, 28), date(2025, 3, 1)]
    return {
        "ledger_entries": rng.sample(entries, len(entries)),
        "ledger_refresh": _generate_ledger_rows(rng, refresh_files, entries)
        + _redeliver_rows(largest, "ledger/again.parquet")[2:],
        "payment_transactions": _generate_payments(rng),
        "file_footers": _generate_footers(rng, [*files, *redeliveries]),
        "ledger_accounts": [
            (n, None, rng.choice(bounds), rng.choice(bounds)) for n in range(1, 6)
        ],
        "reviewed_pairs": [
            (
                n,
                *rng.choices(range(1, 160), k=2),
                rng.choice(days),
                rng.choice([None, True, False]),
            )
            for n in range(80)
        ],
        "delivery_calendar": [
            (day, "weekend" if day.weekday() > 4 else "workday", day.weekday() < 6)
            for day in days
        ],
        "quality_rules": _rules(rng),
    }


def write_warehouse(folder: Path, tables: dict[str, list]) -> str:
    """Write every warehouse table as Parquet. Those missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        rows = pa.array(tables.get(name, []), pa.struct(pa.schema(fields)))
        pq.write_table(pa.Table.from_struct_array(rows), folder / f"{name}.parquet")
    return str(folder)
