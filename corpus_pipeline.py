"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the source table directory. All stages except the
last preserve their input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martforge.llm.dedup.jaccard import drop_similar_documents
from martforge.llm.dedup.shingles import JaccardSimilarity
from martforge.llm.filters.quality import drop_low_quality_documents
from martforge.llm.privacy.personal_data import redact_personal_data
from martforge.llm.queries import (
    MIX_BUDGET_FACTOR,
    SOURCE_WEIGHTS,
    audit_token_round_trip,
    read_table,
)
from martforge.llm.support.scratch import scratch_tables, store
from martforge.llm.training.mixing import assign_round_robin_weights, mix_sources


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null, empty or very short text."""
    return drop_low_quality_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near duplicates, and all documents with no words."""
    return drop_similar_documents(docs, JaccardSimilarity(width=5, threshold=0.8))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Documents with no words are excluded."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET_FACTOR
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and round-trip digests for each input row. Null text produces no tokens."""
    return audit_token_round_trip(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each output is written as Parquet, and only the last is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_transforms, final_transform = (transform for _, transform in STAGES)
    with scratch_tables(spark) as stage:
        for transform in intermediate_transforms:
            docs = stage(transform(spark, docs, sf_dir))
        return store(final_transform(spark, docs, sf_dir))
