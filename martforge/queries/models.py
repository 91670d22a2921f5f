"""Models trained on sales before February 2024. Each logs its evaluation metrics on later sales."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martforge.functions.times import timestamp_ntz_literal
from martforge.models import forecast, refunds, segments
from martforge.periods import ONE_DAY, midnight
from martforge.queries.trial import create_source_and_warehouse
from martforge.sources.schemas import SOLD_AT
from martforge.sources.tables import ParquetSource
from martforge.workspace import materialize

log = logging.getLogger(__name__)

TRAINING_END_DATE = date(2024, 1, 31)


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's daily forecast for February 2024, with actual sales and a baseline."""
    headers = ParquetSource(spark, data_dir).table("pos_transactions")
    return forecast.backtest(
        headers, date(2023, 9, 1), TRAINING_END_DATE, date(2024, 2, 29)
    ).rows


def refund_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a refund risk model on sales before February 2024, then score all later sales."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    headers = source.table("pos_transactions")
    is_holdout = col(SOLD_AT) >= timestamp_ntz_literal(
        midnight(TRAINING_END_DATE + ONE_DAY)
    )
    model_path = warehouse.path("refund_model")
    refunds.train(headers.where(~is_holdout), model_path)
    scored = materialize(refunds.score(headers.where(is_holdout), model_path))
    log.info(
        "refund risk: area under the ROC curve %.4f", refunds.area_under_curve(scored)
    )
    return scored


def outlet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets into four segments by hourly sales profile and save the centroids."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    return segments.segment_outlets(
        source.table("pos_transactions"), warehouse.plain_table("segment_centres")
    )
