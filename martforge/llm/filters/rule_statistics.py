"""Exact per-document text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martforge.llm.support.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    ranges,
    to_struct_array,
    sum_by_row,
    to_numpy,
)
from martforge.llm.support.columns import map_slices, text_or_empty, expand_struct
from martforge.llm.support.words import (
    WORD_PATTERN,
    EncodedWords,
    first_occurrence_indices,
    factorize_pairs,
    factorize_ngrams,
    encode_words,
    split_words,
)

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3
_SHORT_WORD_LENGTH = 3
_STATISTICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_lines long, n_punctuation long, n_plain_words long, n_short_words long, n_capital_words long
"""


def _count_characters(texts: pa.Array, ascii_characters: str) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    is_target_byte = np.isin(np.arange(256), list(ascii_characters.encode()))
    return np.diff(np.searchsorted(np.flatnonzero(is_target_byte[data]), offsets))


def _is_repeated(words: EncodedWords) -> np.ndarray:
    starts = ranges(
        lengths_to_offsets(words.per_text)[:-1],
        np.maximum(words.per_text - _REPEAT_WINDOW + 1, 0),
    )
    window_ids = factorize_pairs(
        words.owners[starts], factorize_ngrams(words.ids, starts, _REPEAT_WINDOW)
    )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        starts[np.bincount(window_ids)[window_ids] > 1, None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return is_repeated


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = encode_words(pc.split_pattern(texts, "\n"))
    has_word = to_numpy(pc.match_substring_regex(lines.vocabulary, WORD_PATTERN))[
        lines.ids
    ]
    distinct_indices = first_occurrence_indices(
        factorize_pairs(lines.owners, lines.ids)
    )
    return sum_by_row(lines.owners, has_word, len(texts)), sum_by_row(
        lines.owners[distinct_indices], has_word[distinct_indices], len(texts)
    )


def compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the statistics described in ``add_rule_statistics`` for a batch of texts."""
    words = split_words(texts)
    lengths = to_numpy(pc.utf8_length(words.vocabulary))
    is_alpha = to_numpy(pc.utf8_is_alpha(words.vocabulary))
    n_lines, n_distinct_lines = _count_lines(texts)

    def sum_per_text(vocabulary_values: np.ndarray) -> np.ndarray:
        return sum_by_row(words.owners, vocabulary_values[words.ids], len(texts))

    return to_struct_array(
        n_words=words.per_text,
        word_chars=sum_per_text(lengths),
        n_symbols=_count_characters(texts, _SYMBOLS),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=sum_by_row(words.owners, _is_repeated(words), len(texts)),
        n_lines=n_lines,
        n_punctuation=_count_characters(texts, string.punctuation),
        n_plain_words=sum_per_text(is_alpha),
        n_short_words=sum_per_text(is_alpha & (lengths <= _SHORT_WORD_LENGTH)),
        n_capital_words=sum_per_text(
            to_numpy(pc.utf8_is_upper(words.vocabulary)) & (lengths > 1)
        ),
    )


def add_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over the full ``text``, with words delimited by ASCII whitespace.

    - ``n_words``, ``word_chars``: words, and their total length in code points.
    - ``n_symbols``, ``n_punctuation``: the characters ``#*$%&|<>``, and all ASCII punctuation.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs more than once, including its first occurrence.
    - ``n_plain_words``, ``n_short_words``: alphabetic words, and those with at most three letters.
    - ``n_capital_words``: uppercase words longer than one character.

    All counts are 0 for null or empty text. Rows are processed independently without a shuffle, so duplicates are
    preserved.
    """
    return expand_struct(
        docs, map_slices(text_or_empty(), compute_text_statistics, _STATISTICS_SCHEMA)
    )
