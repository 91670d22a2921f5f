"""Generate candidate PII spans (proposals) and apply the labeling functions to each. All operations are row-wise."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat_ws,
    flatten,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from martforge.llm.privacy.kinds import PII_TYPES, PiiType
from martforge.llm.privacy.labelers import LABELERS, SHAPE_FEATURES
from martforge.llm.support.columns import bind_once, text_or_empty
from martforge.llm.support.spans import running_totals

_CONTEXT_CHARS = 40
_PREFILTER_PATTERNS = sorted({pii_type.hint for pii_type in PII_TYPES})
_PII_TYPE_RANKS = {pii_type.name: rank for rank, pii_type in enumerate(PII_TYPES)}


def _find_matches(text: Column, prefilter_hits: Column, pii_type: PiiType) -> Column:
    """Return the regex matches for a PII type and the gaps around them, or null if there are no matches."""

    def attach_gaps(values: Column) -> Column:
        rank = lit(_PII_TYPE_RANKS[pii_type.name])
        gaps = split(text, pii_type.pattern)
        return when(
            size(values) > 0,
            struct(rank.alias("rank"), values.alias("values"), gaps.alias("gaps")),
        )

    return when(
        prefilter_hits[_PREFILTER_PATTERNS.index(pii_type.hint)],
        bind_once(regexp_extract_all(text, lit(pii_type.pattern), 0), attach_gaps),
    )


def _find_all_matches(text: Column) -> Column:
    prefilter_hits = array(*[text.rlike(pattern) for pattern in _PREFILTER_PATTERNS])
    return array_compact(
        bind_once(
            prefilter_hits,
            lambda hits: array(
                *[_find_matches(text, hits, pii_type) for pii_type in PII_TYPES]
            ),
        )
    )


def _compute_match_offsets(matches: Column) -> Column:
    """Compute offsets from cumulative gap and match lengths, since Spark's regex extraction returns no positions."""
    values, gaps = matches["values"], matches["gaps"]

    def build_proposal(end: Column, i: Column) -> Column:
        before = concat_ws("", get(gaps, i - 1), get(values, i - 1), gaps[i])
        return struct(
            (end - length(values[i])).alias("start"),
            matches["rank"].alias("rank"),
            end.alias("end"),
            values[i].alias("value"),
            right(before, lit(_CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
        )

    end_offsets = running_totals(
        transform(values, lambda value, i: length(gaps[i]) + length(value))
    )
    return transform(end_offsets, build_proposal)


def _passes_validation(proposal: Column) -> Column:
    rank, value = proposal["rank"], proposal["value"]
    checks = [
        when(rank == _PII_TYPE_RANKS[pii_type.name], pii_type.proof(value))
        for pii_type in PII_TYPES
        if pii_type.proof
    ]
    return coalesce(*checks, lit(True))


def _bits(flags: Iterable[Column]) -> Column:
    return reduce(
        operator.add, (flag.cast("long") * (1 << bit) for bit, flag in enumerate(flags))
    )


def _apply_labelers(proposal: Column) -> Column:
    votes = (
        proposal["rank"].isin(*map(_PII_TYPE_RANKS.get, labeler.kinds))
        & labeler.test(proposal)
        for labeler in LABELERS
    )
    span_fields = [proposal[field].alias(field) for field in ("start", "rank", "end")]
    return struct(
        *span_fields,
        _bits(votes).alias("votes"),
        _bits(feature(proposal) for feature in SHAPE_FEATURES).alias("shapes")
    )


def propose_spans(docs: DataFrame) -> DataFrame:
    """Add ``proposals``: each PII type's leftmost non-overlapping matches in ``text``, sorted by start and type.

    Each has ``start`` and ``end`` code point offsets, the ``rank`` of its type in ``PII_TYPES``, and the bitmasks
    ``votes`` (one bit per labeler) and ``shapes`` (one per shape feature). A match that fails its type's validator is
    dropped, and its substrings are not retried. The full text is searched; null or empty text has no proposals.
    """
    proposals = flatten(
        transform(bind_once(text_or_empty(), _find_all_matches), _compute_match_offsets)
    )
    return docs.withColumn(
        "proposals",
        sort_array(transform(F.filter(proposals, _passes_validation), _apply_labelers)),
    )
