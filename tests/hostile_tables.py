"""Randomly generated source tables filled with edge-case values that their schemas allow.

All data, including the corrupted text and JSON, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from martforge.periods import calendar_days
from martforge.sources.schemas import SCHEMAS

TEXTS = [
    "",
    " ",
    "None",
    "nan",
    "NaT",
    " nan",
    "Nonetheless",
    "a\r\n\tb",
    'x\x00"y\r',
    "\x00",
    "a|b,c",
    "\\N",
    "\\",
]
TEXTS += [
    "  Wrong\t ORDER ",
    "cook's choice",
    "50% off",
    "抹茶 é 🌶",
    "#1",
    "long " * 900,
]
NUMERALS = [
    "7",
    "7.0",
    " 0042 ",
    "+5",
    "-0",
    "2.5",
    "7.",
    "1e3",
    "n/a",
    "7\n",
    "\t7",
    "٧",
    "",
    "nan",
    "32768",
]
NUMERALS += ["9007199254740993", "9223372036854775808", "-9223372036854775808"]
TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "1970-01-01",
        "2022-01-27",
        "2023-09-01",
        "2023-10-01",
        "2023-10-02 09:15:00.120",
        "2023-10-31 23:59:59.999999",
        "2023-11-01",
        "2023-11-05 01:30",
        "2023-12-01",
        "2023-12-23",
        "2023-12-23 05:00",
        "2023-12-24",
        "2023-12-24 01:00",
        "2024-01-31 12:00",
        "2024-02-29 20:00",
        "2024-03-01",
        "2024-03-10 02:30",
    )
]
TYPE_DETAILS = [
    "",
    "{}",
    "[]",
    "2",
    "dine in",
    '{"tax_base_ty',
    '{"Tax_Base_Type":2}',
    "{'tax_base_type':2}",
]
TYPE_DETAILS += [
    '{"tax_base_type":2} x',
    '[{"tax_base_type":2}]',
    '{"a":{"tax_base_type":3}}',
]
TYPE_DETAILS += [' {"tax_base_type" : 4 } ', '{"tax_base_type":[2]}']
TYPE_DETAILS += [
    f'{{"tax_base_type":{value}}}'
    for value in (2, '"3"', '"007"', 0, -2, 2.0, "true", "null", 2**63)
]

_VALUES_BY_TYPE = {
    "bigint": [1, 2, 2**40],
    "int": [-1, 0, 1, 1, 2, 4],
    "tinyint": [0, 1, 1, 2],
    "decimal(18,2)": [
        Decimal(text)
        for text in ("0", "0.01", "-0.50", "12.34", "50000", "123456789012.99")
    ],
    "double": [0.0, 1.0, -2.0, 2.5, 3e9, 2.0**63, float("nan"), float("inf")],
    "string": TEXTS,
    "binary": [
        b"",
        b"\x01\x02",
        b"\x00" * 9 + b"\x07",
        b"\x7f" + b"\xff" * 7,
        b"\xff" * 8,
        bytes(range(100)),
    ],
    "timestamp_ntz": TIMES,
    "date": [timestamp.date() for timestamp in TIMES],
}
_HEADER_IDS = [*range(1, 660), *[7] * 300]
_RECEIPTS = ["", " R1", "r1", "R\t\x001", *(f"R{number}" for number in range(25))]
_VALUES_BY_COLUMN = {
    "status": ["1"] * 12 + ["9", " 1", ""],
    "transaction_purpose": ["5"] * 6 + ["9", "9", "5 ", "1"],
    "transaction_refund": [Decimal(0)] * 6 + [Decimal(5), Decimal(-5)],
    "transaction_type_detail": TYPE_DETAILS,
    "transaction_no_nota": _RECEIPTS,
    "transaction_no_nota_parent": _RECEIPTS,
    "id_transaction": _HEADER_IDS,
    "transactions_id_transaction": _HEADER_IDS,
    "transaction_id_transaction": _HEADER_IDS,
    "transaction_detail_id_transaction_detail": list(range(1, 990)),
    "m_category_promo_id_category_promo": [3, 4, 4],
    "barcode": NUMERALS,
    "sort_order": NUMERALS,
    "pack_size": [1.0, 6.0, float("nan")],
}
_ROW_COUNTS = {
    "pos_transactions": 600,
    "transaction_detail": 900,
    "transaction_addon_detail": 500,
    "transaction_detail_extend": 600,
    "transaction_commission": 400,
    "transaction_has_payment_method": 900,
    "transaction_has_promo": 500,
    "transaction_updates": 300,
    "m_item_attribute": 200,
    "m_item_attribute_replica": 220,
}


def generate_adversarial_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    tables = {
        name: [_generate_row(rng, name, row_id) for row_id in range(1, count + 1)]
        for name, count in _ROW_COUNTS.items()
    }
    tables["transaction_updates"] += rng.sample(tables["transaction_updates"], 40)
    replica = tables["m_item_attribute_replica"]
    for replica_row, source_row in zip(
        replica, tables["m_item_attribute"][:120], strict=False
    ):
        replica_row |= source_row | ({"stock": 77.0} if rng.random() < 0.2 else {})
    del replica[20:40]
    tables["product_documents"] = [
        (line_number, _generate_document_line(rng)) for line_number in range(1, 401)
    ]
    tables["load_history"] = _generate_load_history(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_row(rng: random.Random, table: str, row_id: int) -> dict:
    row = {}
    for position, field in enumerate(SCHEMAS[table]):
        if position == 0 and not field.nullable:
            row[field.name] = row_id
        elif field.nullable and rng.random() < 0.08:
            row[field.name] = None
        else:
            row[field.name] = rng.choice(
                _VALUES_BY_COLUMN.get(field.name)
                or _VALUES_BY_TYPE[field.dataType.simpleString()]
            )
    return row


def _generate_document_line(rng: random.Random) -> str | None:
    def generate_timestamp() -> object:
        edge_cases = [
            {"$date": "2023-02-30T00:00:00Z"},
            {"$date": "2023-10-02"},
            {"$date": 5},
            "2023-10-02T09:15:00Z",
        ]
        return rng.choice(
            [
                *edge_cases,
                *({"$date": f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"} for timestamp in TIMES),
            ]
        )

    def generate_scalar() -> object:
        return rng.choice([*TEXTS[:-1], "5", "true", '{"a":1}', 5, 2.5, True, None])

    def perturb_fields(fields: dict) -> dict:
        corrupted = [
            (name, generate_scalar() if rng.random() < 0.1 else value)
            for name, value in fields.items()
        ]
        sampled = [pair for pair in corrupted if rng.random() < 0.9]
        return dict(rng.sample(sampled, len(sampled)))

    def generate_item() -> object:
        item_fields = {
            "sku": generate_scalar(),
            "qty": rng.choice([3, 2**31]),
            "at": generate_timestamp(),
        }
        return generate_scalar() if rng.random() < 0.15 else perturb_fields(item_fields)

    fields = {
        "_id": {
            "$oid": rng.choice([*(f"id{number}" for number in range(90)), "None", 5])
        },
        "name": generate_scalar(),
        "Name": "another field",
        "has_active_status": rng.random() < 0.5,
        "qty": rng.choice([1, 2.5, 1e30, "NaN", [1]]),
        "created_at": generate_timestamp(),
        "updated_at": generate_timestamp(),
        "tags": [
            rng.choice([generate_scalar(), generate_scalar(), [1, "s"], {"k": None}])
            for _ in range(rng.randrange(4))
        ],
        "items": [generate_item() for _ in range(rng.randrange(4))],
        "attrs": perturb_fields(
            {
                name: generate_scalar()
                for name in rng.sample(["size", "Size", "a.b", "等级", "a b", ""], 3)
            }
        ),
    }
    line = json.dumps(perturb_fields(fields), ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [None, "", "[]", "null", line[:-9], f"{line} x", f"[{line}]", *[line] * 50]
    )


def _generate_load_history(rng: random.Random) -> list[tuple]:
    attempts = []
    for job in ("sales_fact", "tax_fact"):
        for day in calendar_days(date(2023, 9, 1), date(2024, 2, 29)):
            outcomes = [
                [],
                ["failed"],
                ["success", "failed"],
                ["success", None],
                ["Success"],
                *[["success"]] * 4,
            ]
            states = (
                ["failed", "success"]
                if day.month in (10, 2) and job == "sales_fact"
                else rng.choice(outcomes)
            )
            started_at = datetime(day.year, day.month, day.day) + timedelta(hours=25)
            attempts += [
                (job, day, attempt_number, state, started_at)
                for attempt_number, state in enumerate(states, 1)
            ]
    return [(row_id, *attempt) for row_id, attempt in enumerate(attempts, 1)]
