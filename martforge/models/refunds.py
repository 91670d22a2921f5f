"""Predict the probability that a sale is refunded, from features available at checkout.

A sale's refund rate is the product of one factor per feature. Each factor is the ratio of the refunds observed
for a feature value to those predicted by the preceding features, shrunk towards 1 where data is sparse. The
model is a set of lookup tables, trained by aggregation and applied with joins, so it scales to any number of
cashiers, and unseen feature values have no effect.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, expr, lit

from martforge.marts.transactions import is_refund, valid_sales
from martforge.operators.skew import salted_join
from martforge.sources.schemas import MERCHANT, OUTLET, SOLD_AT, TRANSACTION_ID
from martforge.workspace import staged

# Use the absolute total, because its sign would leak the refund label.
FEATURES = {
    "order_type": "transaction_type",
    "time_of_day": f"hour({SOLD_AT}) DIV 4",
    "size": "floor(ln(1 + abs(transaction_total)))",
    "merchant": MERCHANT,
    "outlet": OUTLET,
    "cashier": "transaction_id_kasir_bayar",
}

PRIOR_REFUNDS = 10.0
"""Prior strength: the number of expected refunds at which a factor is halfway between 1 and the observed ratio."""
PRIOR_SALES, PRIOR_RATE = 30.0, 0.03
"""The first feature sets the base rate; each of its values is smoothed with this pseudo-count and prior rate."""

_FACTOR_SCHEMA = "value string, factor double, count long"


def train(headers: DataFrame, model_path: str) -> None:
    """Train on the valid sales in ``headers``, and write one factor table per feature to a new directory."""
    grouped = _extract_features(headers).groupBy(*FEATURES)
    counts = grouped.agg(
        count("*").alias("sales"), count_if("is_refund").alias("refunds")
    )
    with staged(counts) as staged_counts:
        fitted_features: list[str] = []
        for feature in FEATURES:
            prior_observed, prior_expected = (
                (PRIOR_REFUNDS, PRIOR_REFUNDS)
                if fitted_features
                else (PRIOR_SALES * PRIOR_RATE, PRIOR_SALES)
            )
            factor = (F.sum("refunds") + prior_observed) / (
                F.sum(col("sales") * col("rate")) + prior_expected
            )
            by_value = _with_predicted_rate(
                staged_counts, model_path, fitted_features
            ).groupBy(col(feature).alias("value"))
            factors = by_value.agg(
                factor.alias("factor"), F.sum("sales").alias("count")
            )
            factors.write.parquet(f"{model_path}/{feature}")
            fitted_features.append(feature)


def score(headers: DataFrame, model_path: str) -> DataFrame:
    """Score each valid sale with a saved model, returning ``(id_transaction, is_refund, risk)``."""
    predictions = _with_predicted_rate(
        _extract_features(headers), model_path, list(FEATURES)
    )
    return predictions.select(
        TRANSACTION_ID, "is_refund", (1 - exp(-col("rate"))).alias("risk")
    )


def area_under_curve(scored: DataFrame) -> float:
    """Compute the ROC AUC of the refund risk scores: 0.5 is chance, 1 is perfect."""
    labelled = scored.select("risk", col("is_refund").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )


def _extract_features(headers: DataFrame) -> DataFrame:
    feature_columns = [
        expr(f"coalesce(CAST({sql} AS STRING), 'unknown') AS {name}")
        for name, sql in FEATURES.items()
    ]
    return valid_sales(headers).select(
        TRANSACTION_ID, is_refund().alias("is_refund"), *feature_columns
    )


def _with_predicted_rate(
    df: DataFrame, model_path: str, features: Sequence[str]
) -> DataFrame:
    """Add ``rate``, the product of each row's saved factors. Join keys that were frequent in training are salted."""

    def apply_factor(predictions: DataFrame, feature: str) -> DataFrame:
        factors = df.sparkSession.read.schema(_FACTOR_SCHEMA).parquet(
            f"{model_path}/{feature}"
        )
        factors = factors.withColumnRenamed("value", feature)
        joined = salted_join(
            predictions, factors.drop("count"), feature, factors, how="left"
        )
        return joined.withColumn("rate", expr("rate * coalesce(factor, 1)")).drop(
            "factor"
        )

    return reduce(apply_factor, features, df.withColumn("rate", lit(1.0)))
