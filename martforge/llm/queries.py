"""Predefined queries that run the corpus operators on a directory of ``<table>.parquet`` and return per-row results."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from martforge.llm.dedup.embeddings import find_embedding_duplicates
from martforge.llm.dedup.jaccard import find_similar_documents
from martforge.llm.dedup.passages import remove_repeated_passages
from martforge.llm.dedup.shingles import JaccardSimilarity
from martforge.llm.filters.language import fit_language_model, identify_languages
from martforge.llm.filters.quality import fit_quality_model, score_quality
from martforge.llm.filters.rule_statistics import add_rule_statistics
from martforge.llm.filters.toxicity import fit_toxicity_model, score_toxicity
from martforge.llm.privacy.kinds import VALIDATED_PII_TYPES
from martforge.llm.privacy.personal_data import find_personal_data
from martforge.llm.privacy.proposals import propose_spans
from martforge.llm.privacy.span_model import fit_span_model
from martforge.llm.support.columns import text_or_empty
from martforge.llm.support.scratch import store
from martforge.llm.training.bpe import ByteBpe, round_trip_documents
from martforge.llm.training.chat import format_conversations
from martforge.llm.training.chat_digests import conversation_digests
from martforge.llm.training.mixing import balance_sources, assign_round_robin_weights

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_FACTOR = 1.5
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the 50,000-token byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteBpe.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def _is_held_out() -> Column:
    """Flag the holdout set: the third of the documents whose labels are excluded from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (same label, cosine similarity >= 0.98), connected component and keep flag."""
    components_df = find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def audit_chat_windows(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows, and hash the turns and targets recovered from those windows."""
    return conversation_digests(
        format_conversations(conversations, load_default_vocabulary())
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~_is_held_out()))
    )
    return predictions_df.select(
        "doc_id",
        _is_held_out(),
        "lang_pred",
        "score",
        size("lang_spans").alias("n_spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rule-based and isolation forest filters."""
    stats_df = store(
        add_rule_statistics(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        ).drop("text")
    )
    scored_df = score_quality(
        stats_df, fit_quality_model(stats_df, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with round-robin source weights 3, 1, 2."""
    docs = read_table(spark, data_dir, "documents")
    balanced_df = balance_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET_FACTOR
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return balanced_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document removal counts and a hash of the rest."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count (Jaccard similarity >= 0.9 on three-word shingles)."""
    components_df = find_similar_documents(
        read_table(spark, data_dir, "documents"),
        JaccardSimilarity(width=3, threshold=0.9),
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
        ),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", _is_held_out(), "score", predicted)


def audit_token_round_trip(docs: DataFrame) -> DataFrame:
    """Encode and decode each document, returning ``token_ids``, their count, and hashes of the IDs and decoded text."""
    return round_trip_documents(docs, load_default_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    return audit_token_round_trip(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _filter_spans_by_type(*pii_types: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*pii_types))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the spans with validated types."""
    proposals_df = store(
        propose_spans(read_table(spark, data_dir, "documents")).select(
            "doc_id", "proposals"
        )
    )
    return find_personal_data(proposals_df, fit_span_model(proposals_df)).select(
        "doc_id",
        *[
            size(_filter_spans_by_type(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in VALIDATED_PII_TYPES
        ],
        sha2(_format_spans(_filter_spans_by_type(*VALIDATED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )
