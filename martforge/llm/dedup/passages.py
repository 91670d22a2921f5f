"""Remove passages that already occur in an earlier document, using suffix arrays.

A single index over the corpus would need one iteration per byte of its longest text. Instead, texts are split into
short chunks so that identical windows fall in chunks with the same seed (see ``pieces``). Seeds unique to one text
cannot match and are skipped, and identical chunks are deduplicated. The rest are shuffled and sorted by seed. Each task
streams its partition, building a suffix array for about a thousand chunks at a time (see ``collection_bwt``). Seeds are
only partition keys; matching windows are identified from the longest common prefix (LCP) array.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from martforge.llm.dedup.collection_bwt import build_suffix_array
from martforge.llm.dedup.copies import collapse_exact_duplicates, text_hash_key
from martforge.llm.dedup.pieces import (
    FLAGS_PER_WORD,
    CHUNKS_SCHEMA,
    split_into_chunks,
    get_distinct_seeds,
)
from martforge.llm.support.arrays import (
    get_bytes_and_offsets,
    find_run_starts,
    to_numpy,
)
from martforge.llm.support.columns import bind_once, map_slices, text_or_empty
from martforge.llm.support.scratch import scratch_tables, store
from martforge.llm.support.skew import lookup_join, broadcast_or_salted_join
from martforge.llm.support.spans import gaps_around, merge_spans, make_span
from martforge.operators.skew import salted_join
from martforge.workspace import Stage

_MATCH_SCHEMA = "piece binary, skip int, reach int"
_SPANS_SCHEMA = "array<struct<start int, end int>>"
# Hashing and indexing make many passes over their arrays, so batches are sized to fit in the CPU cache.
_SLICE_BYTES = 128 << 10
_CHUNKS_PER_BATCH = 1024


def _find_shared_chunks(texts: DataFrame, window: int, stage: Stage) -> DataFrame:
    """Return ``node, first_id, start, seed, piece`` for chunks whose seed occurs in more than one text."""
    seed_array = map_slices(
        col("text"), partial(get_distinct_seeds, window), "array<long>", _SLICE_BYTES
    )
    seeds = texts.select("node", seed_array.alias("seeds")).select(
        "node", posexplode("seeds").alias("number", "seed")
    )
    seed_stats = seeds.groupBy("seed").agg(
        count("*").alias("count"),
        F.min("node").alias("node"),
        F.min("number").alias("number"),
    )
    word_index = (col("number") / FLAGS_PER_WORD).cast("int").alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col("number") % FLAGS_PER_WORD
    )
    bitmap_words = (
        seed_stats.where(col("count") == 1)
        .groupBy("node", word_index)
        .agg(bit_or(bit_mask).alias("flags"))
    )
    unique_seed_bitmaps = stage(
        bitmap_words.groupBy("node").agg(
            collect_list(struct("word", "flags")).alias("private")
        )
    )

    text_with_bitmap = struct("text", coalesce("private", array()).alias("private"))
    chunk_array = map_slices(
        text_with_bitmap,
        partial(split_into_chunks, window),
        CHUNKS_SCHEMA,
        _SLICE_BYTES,
    )
    chunked = texts.join(unique_seed_bitmaps, "node", "left").select(
        "node", "first_id", chunk_array.alias("pieces")
    )
    return chunked.select("node", "first_id", inline("pieces"))


def _rebatch_by_seed(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup seed-sorted rows into batches of about ``batch_size`` without splitting a seed across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        start = 0
        seed_starts = find_run_starts(to_numpy(rows["seed"]))
        while (next_run := np.searchsorted(seed_starts, start + batch_size)) < len(
            seed_starts
        ):
            yield rows[start : seed_starts[next_run]]
            start = seed_starts[next_run]
        pending = [rows[start:]]
    yield from filter(len, pending)


def _drop_singleton_seeds(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Drop chunks whose seed occurs only once, since they cannot share a window with another chunk."""
    seed_counts = np.diff(find_run_starts(to_numpy(pieces["seed"])), append=len(pieces))
    return pieces.filter(np.repeat(seed_counts > 1, seed_counts))


def _find_collection_matches(window: int, pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Return each chunk's byte range, ``skip`` to ``reach``, of any windows that occur before its earliest document."""
    data, offsets = get_bytes_and_offsets(pieces["piece"])
    lengths = np.diff(offsets)
    earliest_ids = to_numpy(pieces["earliest"])
    suffix_array = build_suffix_array(data, lengths)
    has_full_window = suffix_array.starts + window <= lengths[suffix_array.strings]
    chunk_indices = suffix_array.strings[has_full_window]
    starts = suffix_array.starts[has_full_window].astype(np.int32)
    # Identical windows are adjacent in the suffix array, with an LCP of at least the window length.
    is_new_window = suffix_array.lcp[has_full_window] < window
    first_seen_ids = np.minimum.reduceat(
        earliest_ids[chunk_indices], np.flatnonzero(is_new_window)
    )[np.cumsum(is_new_window) - 1]
    is_repeated = first_seen_ids < earliest_ids[chunk_indices]
    match_starts = lengths.astype(np.int32)
    match_ends = np.zeros(len(pieces), np.int32)
    np.minimum.at(match_starts, chunk_indices[is_repeated], starts[is_repeated])
    np.maximum.at(match_ends, chunk_indices[is_repeated], starts[is_repeated] + window)
    return pa.record_batch(
        {"piece": pieces["piece"], "skip": match_starts, "reach": match_ends}
    ).filter(match_ends > 0)


def _chunk_digest() -> Column:
    """Return the first 128 bits of a chunk's SHA-256, used as a compact key where its bytes are not needed."""
    return unhex(substring(sha2("piece", 256), 1, 32))


def _deduplicate_chunks(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("seed", "piece").agg(
        F.min("first_id").alias("earliest"), count("*").alias("count")
    )


def _find_matches(distinct_chunks: DataFrame, window: int) -> DataFrame:
    """Find repeated byte ranges in distinct chunks using suffix arrays, returning ``digest, skip, reach``."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = map(
            _drop_singleton_seeds, _rebatch_by_seed(batches, _CHUNKS_PER_BATCH)
        )
        return map(
            partial(_find_collection_matches, window),
            _rebatch_by_seed(candidates, _CHUNKS_PER_BATCH),
        )

    sorted_chunks = (
        distinct_chunks.select("seed", "piece", "earliest")
        .repartition("seed")
        .sortWithinPartitions("seed")
    )
    return sorted_chunks.mapInArrow(match_partition, _MATCH_SCHEMA).select(
        _chunk_digest().alias("digest"), "skip", "reach"
    )


def _apply_matches(
    pieces: DataFrame, distinct_chunks: DataFrame, matches: DataFrame, stage: Stage
) -> DataFrame:
    """Return the repeated span, as offsets into its text, of each chunk that shares windows with an earlier document.

    A match range applies to the chunk's earliest document; in later documents, the whole chunk is a duplicate.
    """
    duplicate_chunks = distinct_chunks.where(col("count") > 1).select(
        _chunk_digest().alias("digest"), "earliest", "count"
    )
    match_lookup = stage(duplicate_chunks.join(matches, "digest", "full"))
    keyed_chunks = pieces.withColumns(
        {"digest": _chunk_digest(), "length": length("piece")}
    ).drop("seed", "piece")
    joined = salted_join(
        keyed_chunks, match_lookup.drop("count"), "digest", match_lookup, ["first_id"]
    )
    start = col("start")
    is_later_doc = col("first_id") > col("earliest")
    repeated_span = when(is_later_doc, make_span(start, start + col("length")))
    repeated_span = repeated_span.otherwise(
        make_span(start + col("skip"), start + col("reach"))
    )
    return joined.where(is_later_doc | col("reach").isNotNull()).select(
        "node", repeated_span.alias("covered")
    )


def _find_matches_by_window(
    distinct_chunks: DataFrame, window: int, stage: Stage
) -> DataFrame:
    """Run ``_find_matches`` for seeds too frequent for one task, making each window a chunk with its own seed."""
    parent_chunks = distinct_chunks.select(
        _chunk_digest().alias("node"), col("earliest").alias("first_id"), "piece"
    )
    exploded = parent_chunks.withColumn(
        "start", explode(sequence(lit(0), length("piece") - window))
    )
    window_bytes = substring("piece", col("start") + 1, window)
    windows = exploded.withColumns(
        {"piece": window_bytes, "seed": xxhash64(window_bytes)}
    )
    distinct_windows = stage(_deduplicate_chunks(windows))
    repeated_spans = _apply_matches(
        windows, distinct_windows, _find_matches(distinct_windows, window), stage
    )
    by_chunk = repeated_spans.groupBy(col("node").alias("digest"))
    return by_chunk.agg(
        F.min("covered.start").alias("skip"), F.max("covered.end").alias("reach")
    )


def _find_repeated_spans(
    pieces: DataFrame, window: int, collection_size: int, stage: Stage
) -> DataFrame:
    distinct_chunks = stage(_deduplicate_chunks(pieces))
    hot_seeds = stage(
        distinct_chunks.groupBy("seed").count().where(col("count") > collection_size)
    )
    join_hot_seeds = partial(
        broadcast_or_salted_join,
        distinct_chunks,
        hot_seeds.drop("count"),
        "seed",
        hot_seeds,
        ["piece"],
    )
    matches = _find_matches(join_hot_seeds("left_anti"), window)
    if not hot_seeds.isEmpty():
        matches = matches.unionByName(
            _find_matches_by_window(stage(join_hot_seeds("left_semi")), window, stage)
        )
    return _apply_matches(pieces, distinct_chunks, matches, stage)


def _find_repeats_per_text(
    docs: DataFrame, window: int, collection_size: int
) -> DataFrame:
    """Return ``key, count, removed`` per distinct text, with its first document id and the spans to remove from it."""
    with scratch_tables(docs.sparkSession) as stage:
        with scratch_tables(docs.sparkSession) as temp_stage:
            valid_docs = docs.select(col("doc_id").cast("long"), "text").where(
                col("doc_id").isNotNull()
            )
            distinct_texts = temp_stage(
                collapse_exact_duplicates(
                    valid_docs, text_hash_key(), "doc_id", text=text_or_empty()
                )
            )
            text_metadata = stage(distinct_texts.drop("text"))
            chunks = stage(_find_shared_chunks(distinct_texts, window, temp_stage))
        repeated_spans = _find_repeated_spans(chunks, window, collection_size, stage)
        merged_spans = repeated_spans.groupBy("node").agg(
            merge_spans(collect_list("covered")).alias("spans")
        )
        removed = struct("first_id", "spans").alias("removed")
        return store(
            text_metadata.join(merged_spans, "node", "left").select(
                "key", "count", removed
            )
        )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_remaining_slices(text_bytes: Column) -> Column:
        gaps = gaps_around(spans, length(text_bytes))
        return transform(
            gaps,
            lambda gap: substring(
                text_bytes, gap["start"] + 1, gap["end"] - gap["start"]
            ),
        )

    # array_join only accepts strings; casting to string and back preserves the bytes.
    return array_join(
        bind_once(data, extract_remaining_slices).cast("array<string>"), ""
    ).cast("binary")


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, collection_size: int = 32_768
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches are found in the original input, may overlap, and never cross documents. Adds ``removed``, the maximal
    removed spans as ``start, end`` byte offsets, and ``kept_bytes``, the remaining content. The latter is binary
    because a span may end inside a multi-byte character. ``collection_size`` is the approximate maximum number of
    chunks that a task indexes at once, at about 2 kB of memory each.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with the same id, such as
    duplicate rows, are not matched against each other, nor is a text matched against itself. Rows with a null id are
    excluded from matching. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    text_bytes = text_or_empty().cast("binary")
    is_duplicate = (col("doc_id") > col("removed.first_id")) & (
        length(text_bytes) >= window
    )
    removed_spans = when(is_duplicate, array(make_span(lit(0), length(text_bytes))))
    removed_spans = removed_spans.when(
        col("doc_id") == col("removed.first_id"), col("removed.spans")
    )
    joined = lookup_join(
        docs, text_hash_key(), _find_repeats_per_text(docs, window, collection_size)
    )
    return joined.withColumn(
        "removed", coalesce(removed_spans, array().cast(_SPANS_SCHEMA))
    ).withColumn("kept_bytes", _remove_spans(text_bytes, col("removed")))
