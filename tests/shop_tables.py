"""Hand-written test transactions for one outlet, and helpers for writing source tables."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martforge.sources.schemas import SCHEMAS

DAY = date(2023, 10, 2)
NEXT_DAY = date(2023, 10, 3)


def write_file(path: Path, table_name: str, rows: Sequence) -> None:
    """Write rows to Parquet with a source table's schema. Each row is a dict or a tuple of leading column values."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(SCHEMAS[table_name].names, row, strict=False))
        )
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(SCHEMAS[table_name].toNullable())
        ),
        path,
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write every source table and return the directory. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_file(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def make_header(transaction_id: int, sold_at: str, total: int, **overrides) -> dict:
    """Build the header of a valid, paid sale. Column names in ``overrides`` may omit the ``transaction_`` prefix."""
    timestamp = datetime.fromisoformat(sold_at)
    values = {
        "id_transaction": transaction_id,
        "m_user_id_user": 10,
        "m_cabang_id_cabang": 20,
        "status": "1",
        "updatedate": timestamp,
        "tgl": timestamp,
        "tgl_payment": timestamp,
        "purpose": "5",
        "type": 1,
        "total": total,
        "refund": 0,
        "kembalian": 0,
        "no_nota": f"N{transaction_id}",
    } | overrides
    columns = SCHEMAS["pos_transactions"].names
    return {
        name if name in columns else f"transaction_{name}": value
        for name, value in values.items()
    }


def make_correction(
    update_id: int, transaction_id: int, sold_at: str, total: int, **overrides
) -> dict:
    return make_header(transaction_id, sold_at, total, **overrides) | {
        "update_id": update_id
    }


HEADERS = [
    make_header(
        1,
        "2023-10-02 09:15",
        100,
        kembalian=20,
        tax_nominal=10,
        type_detail='{"tax_base_type": 2}',
    ),
    make_header(2, "2023-10-02 09:45", 50, refund=50),
    make_header(
        3,
        "2023-10-02 13:00",
        30,
        type=None,
        refund=None,
        kembalian=None,
        pisah=1,
        no_nota_parent="N1",
        no_payment=2,
    ),
    make_header(
        4,
        "2023-10-02 03:30",
        80,
        kembalian=10,
        tax_nominal=8,
        type_detail="",
        otoritas=7,
        id_kasir_bayar=3,
    ),
    make_header(5, "2023-10-03 00:00", 10, type_detail='{"tax_base_type": 0}'),
    make_header(6, "2023-10-02 10:00", 999, status="9"),
    make_header(7, "2023-10-02 10:00", 999, purpose="1"),
]

SHOP = {
    "pos_transactions": HEADERS,
    "transaction_detail": [
        (11, 1, 500, 2, 15, 60, 3, 6),
        (12, 1, 501, 1, 10, 40, 2, 5),
        (21, 2, 500, 1, 20, 50, 0, 0),
        (41, 4, 502, 4, 5, 80, None, 7),
    ],
    "transaction_addon_detail": [(11, 2, 1, 2), (11, 1, 2, Decimal("0.50"))],
    "transaction_detail_extend": [(1, 11)],
    "transaction_commission": [(1, 3), (1, 2), (2, 2), (3, 9)],
    "transaction_has_payment_method": [
        (1, 1, 1, 120, 0),
        (2, 2, 2, 50, 1),
        (3, 3, 1, 30, 0),
        (4, 4, 1, 50, 0),
        (5, 4, 2, 40, 2),
    ],
    "transaction_has_promo": [(2, 4, 4, 5), (1, 4, 4, 15)],
    "m_item_attribute": [
        {
            "id": 1,
            "name": "large\x00",
            "extra_price": 5,
            "created_at": datetime(2023, 10, 2, 8),
        },
        {
            "id": 2,
            "name": "iced",
            "extra_price": 2,
            "created_at": datetime(2023, 10, 3),
        },
        {
            "id": 3,
            "name": "hot",
            "extra_price": 1,
            "created_at": datetime(2023, 10, 3, 0, 0, 1),
        },
    ],
    "m_item_attribute_replica": [
        {
            "id": 1,
            "name": "big",
            "created_at": datetime(2023, 10, 2, 8),
            "synced_at": datetime(2023, 10, 2, 9),
        },
        {"id": 9, "name": "gone", "extra_price": 30},
    ],
}
