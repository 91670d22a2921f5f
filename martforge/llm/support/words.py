"""Dictionary encoding of the words in a batch of texts, for exact, vectorised comparison."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martforge.llm.support.arrays import lengths_to_row_indices, to_numpy

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: word ``i`` of the batch is ``vocabulary[ids[i]]`` and belongs to text ``owners[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray


def encode_words(word_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode the words of pre-split texts, dropping empty strings."""
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_non_empty).dictionary_encode()
    text_indices = lengths_to_row_indices(to_numpy(word_lists.value_lengths()))[
        to_numpy(is_non_empty)
    ]
    word_counts = np.bincount(text_indices, minlength=len(word_lists))
    return EncodedWords(
        encoded.dictionary,
        to_numpy(encoded.indices).astype(np.int64),
        text_indices,
        word_counts,
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace, equivalent to matching ``WORD_PATTERN``, and encode the words."""
    return encode_words(pc.ascii_split_whitespace(texts))


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode ``(left, right)`` pairs as zero-based integer codes, one code per distinct pair."""
    return to_numpy(pa.array(left << 32 | right).dictionary_encode().indices).astype(
        np.int64
    )


def factorize_ngrams(
    ids: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Encode the n-gram at each start position as an integer code, one code per distinct n-gram."""
    codes = ids[starts]
    for offset in range(1, ngram_size):
        codes = factorize_pairs(codes, ids[starts + offset])
    return codes


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the first index of each code. Relies on ``factorize_pairs`` assigning new codes in ascending order."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
