"""Operations on arrays of half-open ``[start, end)`` spans, using built-in expressions that scale to large arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from martforge.llm.support.columns import bind_once


def make_span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _running_totals_from(initial: Column, values: Column) -> Column:
    return aggregate(
        values,
        F.array(initial),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
    )


def running_totals(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Appending copies the array, so the sums are computed in blocks of ``sqrt(n)`` elements.
    """

    def split_into_blocks(array: Column) -> Column:
        block_size = ceil(sqrt(size(array))).cast("int")
        return transform(
            sequence(lit(1), size(array), block_size),
            lambda start: F.slice(array, start, block_size),
        )

    def compute_prefix_sums(blocks: Column) -> Column:
        def accumulate_blocks(offsets: Column) -> Column:
            return transform(
                blocks,
                lambda block, i: F.slice(
                    _running_totals_from(offsets[i], block), 2, size(block)
                ),
            )

        block_sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return flatten(
            bind_once(_running_totals_from(lit(0), block_sums), accumulate_blocks)
        )

    return bind_once(bind_once(values, split_into_blocks), compute_prefix_sums)


def gaps_around(spans: Column, length: Column) -> Column:
    """Return the gap before each span, ordered by span start, followed by the trailing gap up to ``length``.

    Spans may overlap. A span that starts inside another produces a gap with ``end < start``.
    """
    gap_starts = concat(F.array(lit(0)), sort_array(spans["end"]))
    return zip_with(
        gap_starts, concat(sort_array(spans["start"]), F.array(length)), make_span
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def invert_gaps(gaps: Column) -> Column:
        n_spans = size(gaps) - 1
        return zip_with(
            F.slice(gaps["end"], 1, n_spans),
            F.slice(gaps["start"], 2, n_spans),
            make_span,
        )

    def find_gaps(input_spans: Column) -> Column:
        return F.filter(
            gaps_around(input_spans, lit(2**31 - 1)),
            lambda gap, i: (i == 0) | (gap["end"] > gap["start"]),
        )

    return bind_once(bind_once(spans, find_gaps), invert_gaps)
