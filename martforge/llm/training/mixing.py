"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

Sampling rates are ``exp(tilt * size)``, capped at the maximum number of copies. Among the rates that meet each source's
target word count, these minimise the relative entropy to sampling every document once. The tilts minimise the convex
dual, whose gradient is each source's excess word count and whose Hessian is diagonal, so a single aggregation performs
one Newton step for all sources.

Per-source state stays in DataFrames, so any number of sources is supported.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    nullif,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from martforge.llm.support.columns import text_or_empty
from martforge.llm.support.scratch import scratch_tables, store
from martforge.llm.support.skew import (
    lookup_join,
    broadcast_or_salted_join,
    with_global_index,
)
from martforge.llm.support.words import WORD_PATTERN
from martforge.workspace import Stage

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_TICKET_ROWS = _TICKETS_PER_ROW = 256


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _uniform_hash() -> Column:
    """Hash the document id and text to a deterministic uniform value between 0 and 1."""
    return (shiftrightunsigned(xxhash64("doc_id", text_or_empty()), 12) + 0.5) / 2.0**52


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    return when(
        col("size") > 0, least(exp(tilt * col("size")), lit(max_copies))
    ).otherwise(0.0)


def _pareto_priority(rate: Column, uniform: Column) -> Column:
    """Return the priority bucket for rounding ``rate`` up (lowest first), or null if ``rate`` is an integer.

    Uses Pareto sampling (Rosén, 1997): the probability of a bucket in the lower half is the rate's fractional part.
    """
    fraction = rate - floor(rate)
    priority = (
        uniform * (1 - fraction) / (uniform * (1 - fraction) + fraction * (1 - uniform))
    )
    return when(fraction > 0, floor(priority * (_TICKET_ROWS * _TICKETS_PER_ROW - 1)))


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return ``source, weight``, cycling through ``weights`` with sources in code point order, nulls last."""
    sources_df = with_global_index(
        docs_df.select("source").distinct(), asc_nulls_last("source"), "place"
    )
    return sources_df.select(
        "source", lit(list(weights))[col("place") % len(weights)].alias("weight")
    )


def _allocate_budget(
    sources_df: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its limit."""
    limit = max_copies * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight >= limit
        remaining_words = F.sum(
            budget * col("source_size") - when(is_capped, limit).otherwise(0)
        )
        next_estimate = sources_df.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight * (1 + 1e-12):
            return sources_df.withColumn(
                "target", least(words_per_weight * weight, limit)
            )
        words_per_weight = next_estimate


def _solve_tilts(
    sources_df: DataFrame, size_counts_df: DataFrame, max_copies: int, stage: Stage
) -> DataFrame:
    """Solve the dual with Newton's method, falling back to bisection when a step would leave the bracket."""
    target = col("target")
    tilt = col("tilt")
    low = col("low")
    high = col("high")
    boundary_tilt = when(target <= 0, -math.inf).when(
        target >= max_copies * col("source_size"), math.inf
    )
    state_df = sources_df.select(
        "key",
        "target",
        boundary_tilt.otherwise(0.0).alias("next_tilt"),
        least(
            log(try_divide("target", "source_size")) / col("smallest"), lit(0.0)
        ).alias("low"),
        (math.log(max_copies) / col("smallest")).alias("high"),
    )
    rate = _sampling_rate(tilt, max_copies)
    expected_words = rate * col("size") * col("count")
    for _ in range(_MAX_NEWTON_STEPS):
        trial_df = size_counts_df.join(
            state_df.select(
                "key", "target", col("next_tilt").alias("tilt"), "low", "high"
            ),
            "key",
        )
        dual_df = trial_df.groupBy("key", "target", "tilt", "low", "high").agg(
            (F.sum(expected_words) - target).alias("gradient"),
            F.sum(when(rate < max_copies, expected_words * col("size"))).alias(
                "curvature"
            ),
        )
        exceeds_target = col("gradient") > 0
        bracket = {
            "low": when(exceeds_target, low).otherwise(tilt),
            "high": when(exceeds_target, tilt).otherwise(high),
        }
        newton_tilt = tilt - try_divide("gradient", "curvature")
        converged = F.abs("gradient") <= _TOLERANCE * target
        next_tilt = (
            when(converged, tilt)
            .when(newton_tilt.between(low, high), newton_tilt)
            .otherwise((low + high) / 2)
        )
        state_df = stage(
            dual_df.withColumns(bracket).withColumn("next_tilt", next_tilt)
        )
        if state_df.where(~converged).isEmpty():
            return sources_df.join(state_df.select("key", "tilt"), "key")
    raise RuntimeError("entropy balancing did not converge")


def _find_priority_cutoffs(
    doc_sizes_df: DataFrame, sources_df: DataFrame, max_copies: int, stage: Stage
) -> DataFrame:
    """Return ``key, last_ticket``: the priority cutoff that brings each source closest to its target word count."""
    rate = _sampling_rate(col("tilt"), max_copies)
    joined_df = broadcast_or_salted_join(
        doc_sizes_df,
        sources_df.select("key", "tilt", "target"),
        "key",
        sources_df,
        ["luck"],
    )
    bucket_totals_df = joined_df.groupBy(
        "key", "target", _pareto_priority(rate, col("luck")).alias("ticket")
    ).agg(
        F.sum(floor(rate) * col("size")).alias("certain"), F.sum("size").alias("words")
    )
    # Compute the running total in two levels, so no window partition is larger than one block of priority buckets.
    buckets_df = stage(
        bucket_totals_df.withColumn("row", floor(col("ticket") / _TICKETS_PER_ROW))
    )
    blocks_df = buckets_df.groupBy("key", "row").agg(
        F.sum("certain").alias("certain"), F.sum("words").alias("words")
    )
    source_window = Window.partitionBy("key")
    preceding_words = F.sum("words").over(
        source_window.orderBy(asc_nulls_last("row"))
    ) - col("words")
    block_offset = F.sum("certain").over(source_window) + preceding_words
    offsets_df = buckets_df.join(
        blocks_df.select("key", "row", block_offset.alias("ahead")), ["key", "row"]
    )
    block_running_total = F.sum("words").over(
        Window.partitionBy("key", "row").orderBy("ticket")
    )
    midpoints_df = offsets_df.withColumn(
        "midpoint", col("ahead") + block_running_total - col("words") / 2
    )
    return (
        midpoints_df.where(col("midpoint") <= col("target"))
        .groupBy("key")
        .agg(F.max("ticket").alias("last_ticket"))
    )


def _build_sampling_plan(
    docs_df: DataFrame, weights_df: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    with scratch_tables(docs_df.sparkSession) as stage:
        doc_sizes_df = stage(
            docs_df.select(
                _source_key(),
                _word_count().alias("size"),
                _uniform_hash().alias("luck"),
            )
        )
        size_counts_df = stage(doc_sizes_df.groupBy("key", "size").count())
        totals_df = size_counts_df.groupBy("key").agg(
            F.sum("count").alias("count"),
            F.sum(col("size") * col("count")).alias("source_size"),
            F.min(nullif("size", lit(0))).alias("smallest"),
        )
        weighted_df = totals_df.join(
            weights_df.groupBy(_source_key()).agg(F.sum("weight").alias("weight")),
            "key",
            "left",
        )
        sources_df = stage(
            weighted_df.withColumn(
                "weight", greatest(col("weight").cast("double"), lit(0.0))
            )
        )
        sources_df = stage(
            _solve_tilts(
                _allocate_budget(sources_df, budget, max_copies),
                size_counts_df,
                max_copies,
                stage,
            )
        )
        plan_df = sources_df.join(
            _find_priority_cutoffs(doc_sizes_df, sources_df, max_copies, stage),
            "key",
            "left",
        )
        rate_params = struct("tilt", "last_ticket").alias("rate")
        return store(
            plan_df.select("key", "count", "source_size", "target", rate_params)
        )


def balance_sources(
    docs_df: DataFrame, weights_df: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Compute how many times to sample each ``doc_id, text, source`` row for a mix ``budget`` times the corpus size.

    ``weights_df`` has ``source, weight``. Adds ``size`` (word count), ``source_size``, ``target`` (the source's target
    word count, capped at ``max_copies`` times its size), ``rate`` and ``copies`` (the rate rounded up or down). A
    source deviates from its target by at most half the words in one of its 65,536 priority buckets, which for a small
    source is half a document. The tilt favours long documents when upsampling and short ones when downsampling.
    Results are deterministic and independent of partitioning.

    Null is treated as a separate source, and sources without a positive weight get no copies. Text that is null or has
    no words gets size 0 and no copies. Rows with the same id, text and source get the same number of copies. Empty
    input gives empty output.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError("budget must not be negative, and max_copies must be positive")
    plan_df = _build_sampling_plan(docs_df, weights_df, budget, max_copies)
    joined_df = lookup_join(
        docs_df, _source_key(), plan_df, broadcast_or_salted_join
    ).withColumn("size", _word_count())
    rate = _sampling_rate(col("rate.tilt"), max_copies)
    should_round_up = coalesce(
        _pareto_priority(rate, _uniform_hash()) <= col("rate.last_ticket"), lit(False)
    )
    return joined_df.withColumns(
        {"rate": rate, "copies": floor(rate).cast("int") + should_round_up.cast("int")}
    )


def mix_sources(
    docs_df: DataFrame, weights_df: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Resample ``docs_df``, emitting each row once per copy assigned by ``balance_sources``. No columns are added."""
    packed_df = docs_df.select("doc_id", "text", "source", struct("*").alias("doc"))
    balanced_df = balance_sources(packed_df, weights_df, budget, max_copies)
    return balanced_df.select(inline(array_repeat("doc", col("copies"))))
