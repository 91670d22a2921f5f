"""Tests comparing sketches with exact results, and models with simple baselines on held-out sales."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest

from martforge.models import forecast, refunds, segments
from martforge.periods import calendar_days
from martforge.queries import models, reports
from martforge.queries.marts_sql import IS_UNREFUNDED_SALE, IS_VALID_SALE
from martforge.reports.sketches import (
    QUANTILES,
    store_daily_sketches,
    estimate_ticket_quantiles,
    estimate_distinct_by_period,
)
from martforge.sources.tables import ParquetSource
from tests.shop_tables import DAY, NEXT_DAY, make_header, write_tables
from tests.support import assert_rows, connect_duckdb


@pytest.fixture
def headers_of(spark, tmp_path_factory):
    """``headers_of(*sales)`` builds a DataFrame of transaction headers from ``(outlet, timestamp, total)`` tuples."""

    def make_headers(*sales):
        rows = [
            make_header(i, ts, total, m_cabang_id_cabang=outlet)
            for i, (outlet, ts, total) in enumerate(sales)
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("sales"), {"pos_transactions": rows}
        )
        return ParquetSource(spark, data_dir).table("pos_transactions")

    return make_headers


def brute_force_auc(scores, is_refund):
    positive_scores = scores[is_refund][:, None]
    negative_scores = scores[~is_refund][None, :]
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, sample_dir):
    groups = connect_duckdb(sample_dir).sql(f"""
        SELECT grain, date_trunc(grain, transaction_tgl)::DATE, m_user_id_user, list_sort(list(transaction_total))
        FROM (SELECT unnest(['month', 'year']) AS grain, * FROM pos_transactions)
        WHERE {IS_UNREFUNDED_SALE} AND transaction_total IS NOT NULL GROUP BY ALL""")
    exact = {group[:3]: group[3] for group in groups.fetchall()}
    estimates = reports.approx_ticket_quantiles(spark, sample_dir).collect()
    assert_rows(
        [row[:4] for row in estimates],
        [(*group, len(values)) for group, values in exact.items()],
    )
    for row in estimates:
        values = exact[row[:3]]
        for name, rank in QUANTILES.items():
            lower = bisect_left(values, row[name])
            upper = bisect_right(values, row[name])
            assert (
                lower < upper
                and lower <= (rank + 0.01) * len(values)
                and upper >= (rank - 0.01) * len(values)
            )


def test_quantiles_stay_accurate_when_group_far_exceeds_sketch_size(spark):
    headers = spark.range(400_000).selectExpr(
        "1 AS m_user_id_user",
        "'1' AS status",
        "'5' AS transaction_purpose",
        "0 AS transaction_refund",
        "make_timestamp_ntz(2023, 1 + id % 3, 1, 0, 0, 0) AS transaction_tgl",
        "CAST(id AS DECIMAL(18,2)) AS transaction_total",
    )
    for row in estimate_ticket_quantiles(headers).collect():
        assert all(
            abs(float(row[name]) / 400_000 - rank) < 0.01
            for name, rank in QUANTILES.items()
        )


def test_distinct_counts_are_within_five_percent(spark, sample_dir):
    periods = connect_duckdb(sample_dir).sql(
        f"""
        SELECT grain, date_trunc(grain, transaction_tgl)::DATE, count(*), count(DISTINCT m_item_id_item),
               count(DISTINCT m_cabang_id_cabang)
        FROM (SELECT unnest(['day', 'month', 'year']) AS grain, * FROM pos_transactions)
        JOIN transaction_detail ON transactions_id_transaction = id_transaction WHERE {IS_VALID_SALE} GROUP BY ALL"""
    )
    exact = {period[:3]: period[3:] for period in periods.fetchall()}
    estimated = {
        row[:3]: row[3:]
        for row in reports.approx_distinct_rollup(spark, sample_dir).collect()
    }
    assert estimated == {
        period: pytest.approx(counts, rel=0.05, abs=2)
        for period, counts in exact.items()
    }


def test_daily_sketches_can_be_stored_incrementally(shop, warehouse):
    sketch_table = warehouse.dated_table("variety", "sale_date")
    for day in (DAY, NEXT_DAY, DAY):
        sketches_df = store_daily_sketches(shop, sketch_table, [day])
    assert_rows(
        estimate_distinct_by_period(sketches_df).where("grain = 'year'"),
        [("year", date(2023, 1, 1), 4, 3, 1)],
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    forecast_df = models.sales_forecast(spark, sample_dir)
    expected = connect_duckdb(sample_dir).sql(
        f"""
        WITH days AS (
            SELECT m_cabang_id_cabang AS outlet, transaction_tgl::DATE AS day, sum(transaction_total) AS value
            FROM pos_transactions WHERE {IS_UNREFUNDED_SALE} AND outlet IS NOT NULL GROUP BY ALL),
        outlets AS (SELECT DISTINCT outlet FROM days WHERE day BETWEEN '2023-09-01' AND '2024-01-31')
        SELECT f.outlet, DATE '2024-02-01' + n, coalesce(actual.value, 0), coalesce(earlier.value, 0)
        FROM (SELECT outlet, unnest(range(29))::INT AS n FROM outlets) f
        LEFT JOIN days actual ON actual.outlet = f.outlet AND actual.day = DATE '2024-02-01' + n
        LEFT JOIN days earlier ON earlier.outlet = f.outlet AND earlier.day = DATE '2024-01-25' + n % 7"""
    )
    assert_rows(forecast_df.drop("forecast_value"), expected.fetchall())
    actual, baseline, predicted = np.array(
        [row[2:] for row in forecast_df.collect()], dtype=float
    ).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_forecast_learns_weekly_seasonality_and_closures_without_leakage(headers_of):
    train_start = date(2023, 10, 2)
    train_end = date(2023, 11, 26)
    days = calendar_days(train_start, train_end)
    steady = [(1, str(day), 100) for day in days]
    weekends = [
        (2, str(day), 10) for day in days if day.weekday() >= 5 for _ in range(40)
    ]
    closed = [(3, str(day), 100) for day in days[:30]]
    future = [(1, "2023-11-27", 10**6), (4, "2023-11-28", 5)]
    result = forecast.backtest(
        headers_of(*steady, *weekends, *closed, *future),
        train_start,
        train_end,
        date(2023, 12, 3),
    )

    predicted = {
        (row[0], row.sale_date.weekday()): row.forecast_value
        for row in result.rows.collect()
    }
    assert len(predicted) == 3 * 7
    assert [predicted[1, weekday] for weekday in range(7)] == pytest.approx([100] * 7)
    assert predicted[2, 0] < 40 and predicted[2, 5] > 340
    assert predicted[3, 0] == 0
    assert result.baseline_error == (10**6 - 100) ** 2 + 6 * 100**2 + 2 * 400**2


def test_refund_risk_auc_exceeds_order_type_baseline(spark, sample_dir):
    scored = models.refund_risk(spark, sample_dir)
    ids, is_refund, risk = map(np.array, zip(*sorted(scored.collect()), strict=True))
    baseline = (
        connect_duckdb(sample_dir)
        .sql(
            f"""
        SELECT id_transaction, coalesce(transaction_refund, 0) != 0 AS refunded,
               avg(refunded::INT) FILTER (transaction_tgl < '2024-02-01') OVER (PARTITION BY transaction_type) AS rate
        FROM pos_transactions WHERE {IS_VALID_SALE} QUALIFY transaction_tgl >= '2024-02-01' ORDER BY 1"""
        )
        .fetchnumpy()
    )
    assert (
        ids.tolist() == baseline["id_transaction"].tolist()
        and is_refund.tolist() == baseline["refunded"].tolist()
    )
    assert (
        0 < risk.min()
        and risk.max() < 1
        and risk.mean() == pytest.approx(is_refund.mean(), rel=0.4)
    )
    assert brute_force_auc(risk, is_refund) > brute_force_auc(
        baseline["rate"], is_refund
    )
    assert refunds.area_under_curve(scored) == pytest.approx(
        brute_force_auc(risk, is_refund)
    )


def test_saved_model_scores_unseen_values_and_ignores_sign_of_total(
    shop, headers_of, tmp_path
):
    refunds.train(shop.table("pos_transactions"), str(tmp_path))
    unseen_df = headers_of(
        (777, "2024-05-01 20:00", 100),
        (777, "2024-05-01 20:00", -100),
        (None, "2024-05-01", None),
    )
    positive, negative, unknown = (
        row.risk for row in sorted(refunds.score(unseen_df, str(tmp_path)).collect())
    )
    assert positive == negative and 0 < positive < 1 and 0 < unknown < 1


def test_each_outlet_is_assigned_to_nearest_centroid(spark, sample_dir):
    rows = sorted(models.outlet_segments(spark, sample_dir).collect())
    hours = (
        connect_duckdb(sample_dir)
        .sql(
            f"""
        SELECT m_cabang_id_cabang, list(hour(transaction_tgl)) FROM pos_transactions
        WHERE {IS_VALID_SALE} AND m_cabang_id_cabang IS NOT NULL GROUP BY 1 ORDER BY 1"""
        )
        .fetchall()
    )
    counts = np.array(
        [np.bincount(sale_hours, minlength=24) for _, sale_hours in hours]
    )
    assert [row[:3] for row in rows] == [
        (h[0], c.sum(), c.argmax()) for h, c in zip(hours, counts, strict=True)
    ]

    profiles = counts / counts.sum(axis=1, keepdims=True)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert [row.distance for row in rows] == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("distinct_profiles", [0, 1, 3, 4])
def test_segment_count_matches_distinct_profile_count(
    headers_of, warehouse, distinct_profiles
):
    peaks = [
        min(outlet, distinct_profiles - 1) for outlet in range(30 * distinct_profiles)
    ]
    sales = [
        (outlet, f"{DAY} {hour:02d}:00", 1)
        for outlet, peak in enumerate(peaks)
        for hour in (peak, *range(24))
    ]
    centroid_table = warehouse.plain_table("centres")
    rows = segments.segment_outlets(headers_of(*sales), centroid_table).collect()
    assert {row.segment for row in rows} == set(range(distinct_profiles))
    assert all(row.distance == pytest.approx(0) for row in rows)
    assert centroid_table.read().count() == distinct_profiles
