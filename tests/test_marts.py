"""Tests for mart business rules, using hand-calculated expected values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from martforge.marts import compliments, sales, tax
from martforge.marts.layers import OWNER_KEYS
from martforge.marts.transactions import Transactions
from martforge.operators import joins
from tests.shop_tables import DAY, NEXT_DAY
from tests.support import assert_rows


def _compute_layer(layer, shop):
    return layer.plain(layer.compute(Transactions(shop))).drop(*OWNER_KEYS)


def test_sales_fact_aggregates_child_tables_without_double_counting(shop):
    assert_rows(
        _compute_layer(sales.FACT, shop).drop("datetime", "date"),
        [
            (1, False, 100, 100, 100, 0, 1, 3, 40, 5, 0, 5, 1),
            (2, True, 50, 50, 50, 50, 1, 1, 20, 0, 1, 2, 0),
            (3, False, 30, 0, 0, 0, 99, 0, 0, 0, 0, 0, 0),
            (4, False, 80, 70, 80, 0, 1, 4, 20, 0, 2, 0, 1),
            (5, False, 10, 0, 0, 0, 1, 0, 0, 0, 0, 0, 1),
        ],
    )


def test_hourly_sales_add_refunds_back_to_gross_value(shop):
    assert_rows(
        _compute_layer(sales.HOURLY, shop),
        [
            (1, 3, DAY, 80, 70, 58, 80, 4, 1, 0, 0),
            (1, 9, DAY, 100, 100, 123, 100, 3, 1, 50, 3),
            (99, 13, DAY, 30, 0, 30, 0, 0, 0, 0, 0),
            (1, 0, NEXT_DAY, 10, 0, 10, 0, 0, 1, 0, 0),
        ],
    )


def test_yearly_sales_roll_up_daily_and_monthly_totals(shop):
    assert_rows(
        _compute_layer(sales.YEARLY, shop),
        [
            (1, 2023, 190, 170, 191, 180, 7, 3, 50, 3),
            (99, 2023, 30, 0, 30, 0, 0, 0, 0, 0),
        ],
    )


def test_tax_uses_line_items_only_when_first_line_is_flagged(shop):
    fact_df = _compute_layer(tax.FACT, shop).drop("datetime", "date", "no_nota")
    assert_rows(fact_df, [(1, 100, 2, 11, 5), (4, 80, 1, 8, 0), (5, 10, 1, None, 0)])


def test_tax_sum_is_null_when_all_values_are_null(shop):
    assert_rows(
        _compute_layer(tax.DAILY, shop),
        [(DAY, 2, 100, 11, 5), (DAY, 1, 80, 8, 0), (NEXT_DAY, 1, 10, None, 0)],
    )
    assert_rows(
        _compute_layer(tax.YEARLY, shop), [(2023, 1, 90, 8, 0), (2023, 2, 100, 11, 5)]
    )


def test_tax_base_type_requires_valid_json_and_positive_integer(frame):
    expected = {
        '{"tax_base_type": 2}': 2,
        '{"tax_base_type": "003"}': 3,
        '{"tax_base_type": 2, "tax_base_type": 4}': 4,
        '{"tax_base_type": 9223372036854775807}': 2**63 - 1,
        '{"tax_base_type": 9223372036854775808}': 1,
        '{"tax_base_type": "s2"}': 1,
        '{"tax_base_type": 2.0}': 1,
        '{"tax_base_type": 0}': 1,
        '{"tax_base_type": 2, "cut": "of': 1,
        '{"tax_base_type": 2}}': 1,
        '{"inner": {"tax_base_type": 2}}': 1,
        "": 1,
        None: 1,
    }
    details_df = frame("detail string", *((raw_json,) for raw_json in expected))
    assert_rows(
        details_df.select("detail", tax.base_type(col("detail"))), expected.items()
    )


def test_compliment_fact_uses_first_promotion_utc_time_and_local_date(shop):
    fact_df = _compute_layer(compliments.FACT, shop).select(
        "transaction_id", "value", "datetime", "date"
    )
    assert_rows(fact_df, [(4, 15, datetime(2023, 10, 1, 20, 30), DAY)])


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_ID_LIMIT])
def test_facts_for_header_subset_match_filtered_full_build(
    shop, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_ID_LIMIT", broadcast_limit)
    subset = Transactions(
        shop, shop.table("pos_transactions").where("id_transaction IN (1, 4)")
    )
    assert_rows(
        sales.sales_facts(subset),
        sales.sales_facts(Transactions(shop)).where("id_transaction IN (1, 4)"),
    )
