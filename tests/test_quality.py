"""Tests for data quality check outputs and failure conditions. ``test_queries`` verifies their metrics against SQL."""

import pytest

from martforge.marts import sales, tax
from martforge.marts.transactions import Transactions
from martforge.quality.tax_audit import reconcile_sales_with_tax
from martforge.quality.validation import check_foreign_keys, validate_headers
from martforge.sources.tables import ParquetSource
from tests.shop_tables import SHOP, write_tables
from tests.support import assert_rows


def test_each_header_is_accepted_or_quarantined_with_all_columns(shop, warehouse):
    headers_df = shop.table("pos_transactions")
    result = validate_headers(headers_df, warehouse)
    assert_rows(result.accepted, headers_df.where("id_transaction IN (1, 2, 4, 5)"))
    assert_rows(
        result.quarantined.drop("rules"), headers_df.where("id_transaction = 3")
    )
    violation_counts = {
        rule: count for rule, count in result.count_per_rule.items() if count
    }
    assert violation_counts == {"null_refund": 1, "null_change": 1}


def test_foreign_key_violations_are_quarantined_including_duplicates(
    spark, warehouse, tmp_path
):
    commissions = [(1, 5), (6, 5), (None, 1), (77, 2), (77, 2)]
    source = ParquetSource(
        spark, write_tables(tmp_path, SHOP | {"transaction_commission": commissions})
    )
    counts_df = check_foreign_keys(source, warehouse)
    assert_rows(
        counts_df.where("null_keys + orphans > 0"),
        [("transaction_commission", 5, 1, 2, 1)],
    )
    assert_rows(
        warehouse.plain_table("transaction_commission_quarantine").read(),
        commissions[2:],
    )


def test_stale_tax_report_fails_reconciliation(shop):
    transactions = Transactions(shop)
    stale_tax_df = tax.MONTHLY.compute(transactions).where(
        "mart_tax_report_base_type = 1"
    )
    with pytest.raises(Exception, match="unexplained difference"):
        reconcile_sales_with_tax(
            sales.MONTHLY.compute(transactions), stale_tax_df, transactions.headers
        ).count()
