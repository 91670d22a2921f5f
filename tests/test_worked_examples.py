"""Tests comparing reports and data quality checks on small synthetic datasets with hand-calculated results."""

import json
from datetime import date, datetime

import pytest

from martforge.queries import documents, extracts, loads, marts, quality, reports
from tests.shop_tables import (
    DAY,
    NEXT_DAY,
    SHOP,
    make_correction,
    make_header,
    write_tables,
)
from tests.support import assert_rows

OCTOBER = date(2023, 10, 1)
NOVEMBER = date(2023, 11, 1)


@pytest.fixture
def run(spark, tmp_path):
    """``run(query, table=rows, ...)`` runs a query against the given tables; all other tables are empty."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_document(line_number: int, **fields) -> tuple[int, str]:
    timestamp_fields = {
        name: {"$date": f"{value}Z"}
        for name, value in fields.items()
        if name.endswith("_at")
    }
    return line_number, json.dumps({"_id": {"$oid": "a"}} | fields | timestamp_fields)


def test_duplicate_receipts(run):
    receipt_numbers = ["R", "R", "R", "r", "R ", "", "", None, None]
    headers = [
        make_header(
            txn_id,
            "2023-10-02",
            None if txn_id == 2 else 10 + txn_id,
            no_nota=receipt_number,
        )
        for txn_id, receipt_number in enumerate(receipt_numbers)
    ]
    headers.append(make_header(20, "2023-10-02", 500, no_nota="R", status="9"))
    for txn_id, outlet_id in ((21, 21), (22, None), (23, None)):
        headers.append(
            make_header(
                txn_id, "2023-10-02", 500, no_nota="R", m_cabang_id_cabang=outlet_id
            )
        )
    assert_rows(
        run(quality.duplicate_receipts, pos_transactions=headers),
        [(20, "R", 3, 0, 2, 11)],
    )


def test_late_arrivals(run):
    headers = [
        make_header(1, "2023-10-02 23:00", 1, updatedate=datetime(2023, 10, 3, 1)),
        make_header(
            2, "2023-10-02 23:00", 2, updatedate=datetime(2023, 10, 3, 1, 0, 0, 1)
        ),
        make_header(3, "2023-10-02 00:00", None, updatedate=datetime(2023, 10, 9)),
        make_header(4, "2023-10-02 10:00", 8, updatedate=None),
        make_header(
            5, "2023-10-02 10:00", 16, updatedate=datetime(2023, 12, 1), status="9"
        ),
        make_header(
            6,
            "2023-10-02 10:00",
            32,
            updatedate=datetime(2023, 10, 4),
            m_user_id_user=None,
        ),
        make_header(7, "2023-10-03 10:00", 64),
    ]
    assert_rows(
        run(quality.late_arrivals, pos_transactions=headers),
        [(10, DAY, 4, 2, 2, 7), (None, DAY, 1, 1, 32, 2)],
    )


def test_payment_mismatch(run):
    headers = [
        make_header(txn_id, "2023-10-02", 100, kembalian=20) for txn_id in (1, 2, 3, 4)
    ]
    headers += [
        make_header(5, "2023-10-02", 100, tgl_payment=None),
        make_header(6, "2023-10-02", 100, refund=5),
    ]
    headers.append(make_header(7, "2023-10-02", None, refund=None, kembalian=None))
    payments = [
        (1, 1, 2, 60),
        (2, 1, 1, 60),
        (3, 2, 1, 120),
        (4, 2, 1, 120),
        (5, 3, 2, 120),
        (6, 3, None, None),
    ]
    payments.append((7, 7, 1, 5))
    assert_rows(
        run(
            quality.payment_mismatch,
            pos_transactions=headers,
            transaction_has_payment_method=payments,
        ),
        [
            (2, 2, 240, 20, 100, 120),
            (3, 2, 120, 0, 100, 20),
            (4, 0, 0, 0, 100, -100),
            (7, 1, 5, 0, 0, 5),
        ],
    )


def test_tax_header_vs_lines(run):
    headers = [
        *SHOP["pos_transactions"],
        make_header(8, "2023-11-01", 40, tax_nominal=4, m_user_id_user=None),
    ]
    line_items = [*SHOP["transaction_detail"], (81, 8, 500, 1, 1, 40, 0, 4)]
    line_extensions = [(1, 11), (2, 81), (3, 81)]
    tables = {
        "pos_transactions": headers,
        "transaction_detail": line_items,
        "transaction_detail_extend": line_extensions,
    }
    assert_rows(
        run(quality.tax_header_vs_lines, **tables),
        [
            (10, OCTOBER, "mixed", 1, 1, 10, 11, 11),
            (10, OCTOBER, "none", 1, 1, 8, 7, 8),
            (10, OCTOBER, "no_lines", 1, 0, 0, 0, 0),
            (None, NOVEMBER, "all", 1, 0, 4, 4, 8),
        ],
    )


def test_sales_month_to_date(run):
    extra_headers = [
        make_header(8, "2023-10-31 23:59", 3),
        make_header(9, "2023-11-01", 4),
    ]
    extra_headers += [
        make_header(day, f"2023-10-{day}", 7, m_cabang_id_cabang=None)
        for day in (10, 11)
    ]
    assert_rows(
        run(
            reports.sales_month_to_date,
            **SHOP | {"pos_transactions": SHOP["pos_transactions"] + extra_headers},
        ),
        [
            (10, 20, 1, DAY, 180, 170, 181, 180, 7, 2, 50, 3),
            (10, 20, 1, NEXT_DAY, 190, 170, 191, 180, 7, 3, 50, 3),
            (10, 20, 1, date(2023, 10, 31), 193, 170, 194, 180, 7, 4, 50, 3),
            (10, 20, 1, NOVEMBER, 4, 0, 4, 0, 0, 1, 0, 0),
            (10, 20, 99, DAY, 30, 0, 30, 0, 0, 0, 0, 0),
            (10, None, 1, date(2023, 10, 10), 7, 0, 7, 0, 0, 1, 0, 0),
            (10, None, 1, date(2023, 10, 11), 14, 0, 14, 0, 0, 2, 0, 0),
        ],
    )


def test_sales_period_summary(run):
    sale_times = [
        "2022-12-31 23:59",
        "2023-11-30 23:59",
        "2023-12-01",
        "2023-12-23",
        "2023-12-23 23:59",
        "2023-12-24",
    ]
    headers = [
        make_header(txn_id, sale_time, 2**txn_id, type=txn_id)
        for txn_id, sale_time in enumerate(sale_times)
    ]
    headers.append(make_header(9, "2023-01-01", 5, refund=5, m_user_id_user=None))
    assert_rows(
        run(reports.sales_period_summary, pos_transactions=headers),
        [
            ("day", 10, 20, 1, 24, 0, 24, 0, 0, 2, 0, 0),
            ("month_to_date", 10, 20, 2, 28, 0, 28, 0, 0, 3, 0, 0),
            ("year", 10, 20, 4, 62, 0, 62, 0, 0, 5, 0, 0),
            ("year", None, 20, 1, 0, 0, 5, 0, 0, 0, 5, 0),
        ],
    )


def test_outlet_daily_overview(run):
    null_owner_headers = [
        header | {"m_user_id_user": None, "m_cabang_id_cabang": None}
        for header in SHOP["pos_transactions"]
    ]
    assert_rows(
        run(
            reports.outlet_daily_overview,
            **SHOP | {"pos_transactions": null_owner_headers},
        ),
        [
            (None, None, DAY, 210, 211, 50, 2, 19, 1, 15),
            (None, None, NEXT_DAY, 10, 10, 0, 1, 0, 0, 0),
        ],
    )


def test_compliments_by_authoriser(run):
    headers = [
        make_header(
            1, "2023-10-01 00:00", 0, otoritas=7, id_kasir_bayar=3, jumlah_pesanan=2
        ),
        make_header(2, "2023-10-31 23:59", 0, otoritas=7, id_kasir_bayar=3),
        make_header(3, "2023-10-15", 0, otoritas=8, id_kasir_bayar=4, jumlah_pesanan=5),
        make_header(
            4,
            "2023-11-01 03:00",
            0,
            otoritas=7,
            id_kasir_bayar=3,
            m_cabang_id_cabang=None,
        ),
        make_header(5, "2023-10-15", 0, otoritas=7),
    ]
    promos = [
        (1, 1, 4, 30),
        (2, 2, 4, None),
        (3, 2, 4, 99),
        (4, 3, 4, 10),
        (5, 4, 4, 0),
        (6, 5, 4, 99),
    ]
    assert_rows(
        run(
            reports.compliments_by_authoriser,
            pos_transactions=headers,
            transaction_has_promo=promos,
        ),
        [
            (20, OCTOBER, 7, 2, 1, 2, 30, 0.75),
            (20, OCTOBER, 8, 1, 1, 5, 10, 0.25),
            (None, NOVEMBER, 7, 1, 1, 0, 0, None),
        ],
    )


def test_payment_method_daily(run):
    payments = [
        *SHOP["transaction_has_payment_method"],
        (6, 1, 1, 120, None),
        (7, 5, None, None, 1),
        (8, 404, 1, 9, 9),
    ]
    assert_rows(
        run(
            reports.payment_method_daily,
            **SHOP | {"transaction_has_payment_method": payments},
        ),
        [
            (10, 20, DAY, 1, 4, 3, 320, 0, 30, 290),
            (10, 20, DAY, 2, 1, 1, 40, 2, 0, 38),
            (10, 20, NEXT_DAY, None, 1, 1, 0, 1, 0, -1),
        ],
    )


def test_item_margin_monthly(run):
    line_items = [
        *SHOP["transaction_detail"],
        (13, 1, 500, None, 9, 5),
        (51, 5, None, 2, None, None),
    ]
    assert_rows(
        run(reports.item_margin_monthly, **SHOP | {"transaction_detail": line_items}),
        [
            (500, OCTOBER, 1, 2, 65, 30, 5, 30),
            (501, OCTOBER, 1, 1, 40, 10, 0, 30),
            (502, OCTOBER, 1, 4, 80, 20, 0, 60),
            (None, OCTOBER, 1, 2, 0, 0, 0, 0),
        ],
    )


def test_filter_run_windows(run):
    headers = [
        make_header(1, "2023-10-02 23:59", 1, status="9"),
        make_header(2, "2023-10-03", 1),
    ]
    headers.append(make_header(3, "2023-10-03", 1, tgl=None))
    oct_2, oct_3, oct_4 = (datetime(2023, 10, day) for day in (2, 3, 4))
    assert_rows(
        run(extracts.filter_run_windows, pos_transactions=headers),
        [
            ("time", OCTOBER, oct_2, oct_3, 2, 1),
            ("time", DAY, oct_3, oct_4, 1, 0),
            ("date", DAY, oct_2, oct_3, 2, 1),
            ("date", NEXT_DAY, oct_3, oct_4, 1, 0),
        ],
    )


def test_extract_times_utc(run):
    dated_header = make_header(
        1, "2024-01-01 06:59:59.9", 1, tgl_payment=None, updatedate=datetime(1970, 1, 1)
    )
    undated_header = make_header(2, "2024-03-10 09:30", 1, tgl=None, updatedate=None)
    expected_utc_times = (
        datetime(2023, 12, 31, 23, 59, 59, 900_000),
        None,
        datetime(1969, 12, 31, 17),
    )
    assert_rows(
        run(
            extracts.extract_times_utc, pos_transactions=[dated_header, undated_header]
        ),
        [
            (
                1,
                *expected_utc_times,
                "2024-01-01 06:59:59 +07:00",
                date(2024, 1, 1),
                6,
                1,
                2024,
            ),
            (2, None, datetime(2024, 3, 10, 2, 30), *[None] * 6),
        ],
    )


def test_documents_changed(run):
    document_rows = [
        make_document(
            1, created_at="2023-10-02T09:15:00", updated_at="2023-10-03T00:00:00"
        ),
        make_document(2),
        (3, "{"),
    ]
    document_rows.append(
        make_document(
            4, created_at="1970-01-01T00:00:01", updated_at="2023-02-30T09:00:00"
        )
    )
    assert_rows(
        run(documents.documents_changed, product_documents=document_rows),
        [
            (DAY, 1, "a", True, True),
            (NEXT_DAY, 1, "a", False, True),
            (date(1970, 1, 1), 4, "a", True, False),
        ],
    )


def test_documents_object_keys(run):
    attrs = [{"z": None, "Z": "", "a.b c": 1, "等级": {"x": 1}}, {}, None, ["z"]]
    document_rows = [
        make_document(line_number, attrs=value)
        for line_number, value in enumerate(attrs)
    ]
    assert_rows(
        run(documents.documents_object_keys, product_documents=document_rows),
        [
            (0, "a", '["z","Z","a.b c","等级"]', 4),
            (1, "a", "[]", 0),
            (2, "a", None, None),
            (3, "a", None, None),
        ],
    )


def test_replica_repair_changed(run):
    before_window = datetime(2022, 1, 26, 23, 59, 59)
    window_start = datetime(2022, 1, 27)
    synced_at = datetime(2021, 1, 1)
    timestamps_by_id = {
        1: (before_window, window_start),
        2: (before_window, before_window),
        3: (None, None),
        4: (window_start, None),
    }
    master_rows = [
        {
            "id": row_id,
            "name": "new\0",
            "created_at": created_at,
            "updated_at": updated_at,
        }
        for row_id, (created_at, updated_at) in timestamps_by_id.items()
    ]
    replica_rows = [
        {"id": row_id, "name": "old", "stock": 1.0, "synced_at": synced_at}
        for row_id in (1, 2, 9)
    ]
    repaired_df = run(
        loads.replica_repair_changed,
        m_item_attribute=master_rows,
        m_item_attribute_replica=replica_rows,
    )
    assert_rows(
        repaired_df.select("id", "name", "stock", "synced_at"),
        [
            (1, "new", None, synced_at),
            (2, "old", 1.0, synced_at),
            (4, "new", None, None),
            (9, "old", 1.0, synced_at),
        ],
    )


def test_compliment_refresh(run):
    headers = [
        make_header(
            txn_id,
            "2023-10-02 09:00",
            0,
            otoritas=7,
            id_kasir_bayar=3,
            status="19"[txn_id == 3],
        )
        for txn_id in range(1, 6)
    ]
    updates = [
        make_correction(1, 1, "2023-10-02", 0, status="9"),
        make_correction(
            3, 2, "2023-11-01", 0, m_cabang_id_cabang=None, catatan="moved"
        ),
        make_correction(2, 2, "2023-10-02", 0, status="9"),
        make_correction(4, 3, "2023-10-03 07:00", 0),
        make_correction(5, 4, "2023-10-02", 0, tgl=None),
        make_correction(6, 6, "2023-10-02", 0),
    ]
    promos = [(txn_id, txn_id, 4, 10 * txn_id) for txn_id in range(1, 7)]
    tables = {
        "pos_transactions": headers,
        "transaction_updates": updates,
        "transaction_has_promo": promos,
    }
    assert_rows(
        run(marts.compliment_refresh, **tables).drop("raw_mart_compliment_no"),
        [
            (
                2,
                10,
                None,
                "N2",
                datetime(2023, 10, 31, 17),
                NOVEMBER,
                3,
                None,
                7,
                20,
                "moved",
            ),
            (3, 10, 20, "N3", datetime(2023, 10, 3), NEXT_DAY, 3, None, 7, 30, None),
            (5, 10, 20, "N5", datetime(2023, 10, 2, 2), DAY, 3, None, 7, 50, None),
        ],
    )
