"""Column-wise construction of the Burrows-Wheeler transform (BWT), LCP array and suffix array of many short strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). It never compares suffixes: each iteration inserts
one more symbol from every string and rewrites the arrays sequentially.
"""

from dataclasses import dataclass

import numpy as np

from martforge.llm.support.arrays import lengths_to_offsets, ranges

_START_SENTINEL = 0


@dataclass(frozen=True)
class GeneralizedSuffixArray:
    """All suffixes in lexicographic order, with ties broken by string index.

    Suffix ``i`` starts at ``starts[i]`` in string ``strings[i]`` and shares an ``lcp[i]``-byte prefix with the previous
    suffix. ``bwt[i]`` is the preceding byte plus one, or zero if the suffix is the entire string.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    strings: np.ndarray
    starts: np.ndarray


def _extend_lcp(
    bwt: np.ndarray, lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix pair after prepending their BWT symbols."""
    matches = np.flatnonzero(
        (bwt[start_rows] == bwt[end_rows]) & (start_rows < end_rows)
    )[::-1]
    # Descending order minimizes the work reduceat does between consecutive ranges.
    bounds = np.stack([start_rows[matches], end_rows[matches]], axis=1).ravel()
    prefix_lengths = np.zeros(len(start_rows), lcp.dtype)
    prefix_lengths[matches] = np.minimum.reduceat(lcp[1:], bounds)[::2] + 1
    return prefix_lengths


def _insert_values(
    values: np.ndarray,
    is_existing: np.ndarray,
    new_rows: np.ndarray,
    new_values: np.ndarray,
) -> np.ndarray:
    merged = np.empty(len(is_existing), values.dtype)
    merged[is_existing] = values
    merged[new_rows] = new_values
    return merged


def build_suffix_array(data: np.ndarray, lengths: np.ndarray) -> GeneralizedSuffixArray:
    """Build the suffix array of the strings in ``data``, split by ``lengths``. As in UTF-8, no byte may be 255."""
    num_strings = len(lengths)
    offsets = lengths_to_offsets(lengths + 1)
    # preceding_symbols[offsets[s] + i] is the symbol before position i of string s.
    preceding_symbols = np.full(offsets[-1], _START_SENTINEL, np.uint8)
    preceding_symbols[ranges(offsets[:-1] + 1, lengths)] = data + 1

    suffixes = (offsets[1:] - 1).astype(np.int32)
    new_rows = np.arange(num_strings)
    bwt = preceding_symbols[suffixes]
    # Allocate one extra entry so that the last row has a successor.
    lcp = np.zeros(num_strings + 1, np.min_scalar_type(lengths.max(initial=0)))
    for _ in range(lengths.max(initial=0)):
        # LF mapping: prepending the BWT symbols orders the rows by symbol, with ties keeping their current order.
        symbol_order = np.argsort(bwt, kind="stable")[
            np.count_nonzero(bwt == _START_SENTINEL) :
        ]
        is_last_inserted = np.zeros(len(bwt), bool)
        is_last_inserted[new_rows] = True
        ranks = np.flatnonzero(is_last_inserted.take(symbol_order))
        source_rows = symbol_order[ranks]
        lcp_with_previous = _extend_lcp(
            bwt, lcp, symbol_order.take(ranks - 1, mode="clip"), source_rows
        )
        lcp_with_next = _extend_lcp(
            bwt, lcp, source_rows, symbol_order.take(ranks + 1, mode="clip")
        )

        new_rows = num_strings + ranks
        extended_suffixes = suffixes[source_rows] - 1
        is_existing = np.ones(len(lcp) + len(new_rows), bool)
        is_existing[new_rows] = False
        suffixes = _insert_values(
            suffixes, is_existing[:-1], new_rows, extended_suffixes
        )
        bwt = _insert_values(
            bwt, is_existing[:-1], new_rows, preceding_symbols[extended_suffixes]
        )
        lcp = _insert_values(lcp, is_existing, new_rows, lcp_with_previous)
        lcp[new_rows + 1] = lcp_with_next

    string_ids = np.repeat(np.arange(num_strings), lengths + 1)[suffixes]
    return GeneralizedSuffixArray(
        bwt, lcp[:-1], string_ids, suffixes - offsets[string_ids]
    )
