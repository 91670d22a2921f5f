"""Sampling and label helpers for selecting training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, when, xxhash64

from martforge.operators.joins import BROADCAST_ID_LIMIT


def sample_distinct_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic uniform sample of up to ``max_rows`` distinct rows, independent of partitioning."""
    row_hash = xxhash64(*df.columns)
    distinct_count = df.agg(approx_count_distinct(row_hash)).first()[0]
    # Pre-filter by hash; otherwise every task would return its own top `max_rows` rows.
    candidates_df = df.where(
        row_hash / 2.0**64 + 0.5 <= 2 * max_rows / max(distinct_count, 1)
    )
    return candidates_df.distinct().orderBy(row_hash).limit(max_rows)


def get_consistent_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for documents whose non-null 0/1 labels in ``label_col`` agree."""
    label = col(label_col).cast("int") != 0
    return (
        labels_df.groupBy("doc_id")
        .agg(when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .dropna()
    )


def join_labels(df: DataFrame, labels_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join the materialised output of ``get_consistent_labels`` to ``df`` on ``doc_id``.

    ``df`` is shuffled only if there are too many labels to broadcast.
    """
    return df.join(
        broadcast(labels_df) if labels_df.count() <= BROADCAST_ID_LIMIT else labels_df,
        "doc_id",
        how,
    )
