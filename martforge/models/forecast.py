"""Daily sales forecasts from each outlet's recent level and weekly seasonality.

The model uses only aggregations over at most one row per outlet and day, so all outlets are fitted at once.
"""

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    median,
    posexplode,
    sequence,
    to_date,
    weekday,
    when,
)

from martforge.functions.numbers import TOTAL_TYPE, zero_if_null, total
from martforge.marts.transactions import unrefunded_sales
from martforge.operators.windows import in_window
from martforge.periods import ONE_DAY, TimeWindow
from martforge.sources.schemas import OUTLET, SOLD_AT
from martforge.workspace import materialize, staged

log = logging.getLogger(__name__)

HALF_LIFE_DAYS = 60
"""Age at which a day has half the weight of the most recent day."""
PATTERN_PRIOR_SALES = 12
"""Prior strength: the number of sales at which a weekday's mean gets the same weight as the outlet's overall level."""
BULK_ORDER_FACTOR = 5
"""Cap on a day's mean sale value, as a multiple of the outlet's median, so one bulk order cannot skew the forecast."""
CLOSED_AFTER_DAYS = 7
CLOSED_AFTER_MISSED_SALES = 6
"""An outlet is considered closed once its inactive days and its expected sales in that time reach these thresholds."""


class Backtest(NamedTuple):
    """Forecasts alongside actuals, and the total squared errors of the forecast and of the baseline."""

    rows: DataFrame
    forecast_error: float
    baseline_error: float


def daily_outlet_sales(
    headers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the count and ``value`` of unrefunded sales per outlet and trading day in the inclusive date range."""
    return (
        unrefunded_sales(headers)
        .where(
            in_window(SOLD_AT, TimeWindow.of_days(start_date, end_date))
            & col(OUTLET).isNotNull()
        )
        .groupBy(OUTLET, to_date(SOLD_AT).alias("sale_date"))
        .agg(F.count("*").alias("sales"), total("transaction_total").alias("value"))
        .where(col("sale_date") <= _date_literal(end_date))
    )


def fit_weekly_seasonality(daily_sales: DataFrame, train_end: date) -> DataFrame:
    """Fit each outlet's ``forecast_value`` per ``weekday`` on its ``daily_outlet_sales`` through ``train_end``."""
    outlet_window = Window.partitionBy(OUTLET)
    age = datediff(_date_literal(train_end), "sale_date")
    median_sale = median(
        when(col("value") > 0, col("value").cast("double") / col("sales"))
    ).over(outlet_window)
    value_cap = BULK_ORDER_FACTOR * median_sale * col("sales")
    weighted_sales = daily_sales.where(age >= 0).select(
        OUTLET,
        age.alias("age"),
        (F.pow(0.5, age / HALF_LIFE_DAYS) * col("sales")).alias("sales"),
        (
            F.pow(0.5, age / HALF_LIFE_DAYS)
            * least(col("value").cast("double"), value_cap)
        ).alias("value"),
    )
    # Ages that are equal modulo 7 fall on the same weekday.
    outlet_stats = weighted_sales.groupBy(OUTLET).agg(
        F.min("age").alias("silent_days"),
        (F.max("age") + 1).alias("days_open"),
        F.sum("sales").alias("sales"),
        F.sum("value").alias("value"),
        array(
            *(
                zero_if_null(F.sum(when(col("age") % 7 == lag, col("value"))))
                for lag in range(7)
            )
        ).alias("by_lag"),
    )

    total_weight = _sum_decay_weights(lit(0), 1, col("days_open"))
    weekday_weight = _sum_decay_weights(
        col("lag"), 7, ceil((col("days_open") - col("lag")) / 7)
    )
    sales_per_day = col("sales") / total_weight
    level = col("value") / total_weight
    prior_days = PATTERN_PRIOR_SALES / sales_per_day
    expected_value = (col("weekday_value") + prior_days * level) / (
        weekday_weight + prior_days
    )
    missed_sales = col("silent_days") * sales_per_day
    has_closed = (col("silent_days") >= CLOSED_AFTER_DAYS) & (
        missed_sales >= CLOSED_AFTER_MISSED_SALES
    )
    return outlet_stats.select(
        "*", posexplode("by_lag").alias("lag", "weekday_value")
    ).select(
        OUTLET,
        weekday(date_sub(_date_literal(train_end), "lag")).alias("weekday"),
        when(has_closed, 0.0)
        .otherwise(greatest(expected_value, lit(0.0)))
        .alias("forecast_value"),
    )


def forecast(seasonality: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Expand the fitted weekly seasonality to one row per outlet and day in the inclusive date range."""
    dates = F.filter(
        sequence(_date_literal(start_date), _date_literal(end_date)),
        lambda day: weekday(day) == col("weekday"),
    )
    return seasonality.select(
        OUTLET, explode(dates).alias("sale_date"), "forecast_value"
    )


def backtest(
    headers: DataFrame, train_start: date, train_end: date, forecast_end: date
) -> Backtest:
    """Forecast the days after ``train_end``, and compare with a baseline that repeats the last training week."""
    with staged(daily_outlet_sales(headers, train_start, forecast_end)) as daily_sales:
        predictions = forecast(
            fit_weekly_seasonality(daily_sales, train_end),
            train_end + ONE_DAY,
            forecast_end,
        )
        last_week = daily_sales.where(
            col("sale_date").between(
                _date_literal(train_end - timedelta(days=6)), _date_literal(train_end)
            )
        )
        baseline = last_week.select(
            OUTLET,
            weekday("sale_date").alias("weekday"),
            col("value").alias("repeated"),
        )
        comparison = materialize(
            predictions.withColumn("weekday", weekday("sale_date"))
            .join(
                daily_sales.where(col("sale_date") > _date_literal(train_end)),
                [OUTLET, "sale_date"],
                "left",
            )
            .join(baseline, [OUTLET, "weekday"], "left")
            .select(
                OUTLET,
                "sale_date",
                zero_if_null("value").cast(TOTAL_TYPE).alias("actual_value"),
                zero_if_null("repeated").cast(TOTAL_TYPE).alias("baseline_value"),
                "forecast_value",
            )
        )
    errors = [
        zero_if_null(expr(f"sum(pow({name}_value - actual_value, 2))"))
        for name in ("forecast", "baseline")
    ]
    result = Backtest(comparison, *comparison.agg(*errors).first())
    log.info(
        "total squared error: forecast %.4g, baseline %.4g",
        result.forecast_error,
        result.baseline_error,
    )
    return result


def _date_literal(day: date) -> Column:
    return expr(f"DATE '{day}'")


def _sum_decay_weights(min_age: Column, step: int, count: Column) -> Column:
    """Sum the weights of ``count`` days ``step`` apart as a geometric series, so days without sales need no rows."""
    decay = 0.5 ** (step / HALF_LIFE_DAYS)
    return (
        F.pow(0.5, min_age / HALF_LIFE_DAYS) * (1 - F.pow(decay, count)) / (1 - decay)
    )
