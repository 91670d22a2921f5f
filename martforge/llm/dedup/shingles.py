"""Word shingle sets and their partition-based (pigeonhole) signatures (Deng, Li, Wen and Feng, 2015).

Shingles are hash-partitioned into segments. Two sets that differ in at most ``h`` shingles cannot differ in ``h + 1``
segments, so all matches of a set can be found by allocating ``h + 1`` units across its segments. One unit on a segment
matches sets with an identical subset in that segment; a second also matches subsets with one shingle added or deleted.
"""

import math
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from martforge.llm.support.arrays import (
    lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    to_struct_array,
    splitmix64_hash,
)
from martforge.llm.support.words import (
    first_occurrence_indices,
    factorize_pairs,
    factorize_ngrams,
    split_words,
)

SKETCH_SCHEMA = "size long, bands array<struct<units long, signatures array<long>>>"
ENTRIES_SCHEMA = "array<struct<band int, spare_units int, is_home boolean, segment int, is_deletion boolean, signature long>>"

# Maximum set size in each size band. All sets in a band use the same segments.
_BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(54)).astype(np.int64))
# Segments per unit. The extra segments let a set skip the few subsets that it shares with others by chance.
_SEGMENT_COUNT_FACTOR = 1.15
_COLUMNS_PER_BATCH = 2048
_MAX_DENOMINATOR = 1_000_000


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch. ``ids`` encode exact words, so they have no hash collisions."""

    sizes: np.ndarray
    ids: np.ndarray
    words: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a hash for each shingle that is stable across batches."""
        word_bytes = [*self.vocabulary.cast(pa.large_binary()).to_pylist(), b""]
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        hashes = np.zeros(len(self.ids), np.uint64)
        for word_ids in self.words:
            hashes = splitmix64_hash(hashes ^ word_hashes[word_ids])
        return hashes

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise intersection sizes of the ``left`` and ``right`` sets. Not valid for self-pairs."""
        row_indices = lengths_to_row_indices(self.sizes)
        is_shared = np.bincount(self.ids) > 1
        row_indices = row_indices[is_shared[self.ids]]
        columns = (np.cumsum(is_shared) - 1)[self.ids[is_shared[self.ids]]]
        counts = np.zeros((len(left), len(right)), np.int64)
        for batch_start in range(0, is_shared.sum(), _COLUMNS_PER_BATCH):
            in_batch = (columns >= batch_start) & (
                columns < batch_start + _COLUMNS_PER_BATCH
            )
            membership = np.zeros((len(self.sizes), _COLUMNS_PER_BATCH), np.float32)
            membership[row_indices[in_batch], columns[in_batch] - batch_start] = 1
            counts += (membership[left] @ membership[right].T).astype(np.int64)
        return counts


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles after lowercasing ASCII letters.

    A text with fewer than ``width`` words yields a single shingle, and an empty text yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(words.per_text + width)
    padded_ids = np.full(offsets[-1], len(words.vocabulary))
    padded_ids[ranges(offsets[:-1], words.per_text)] = words.ids
    window_counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    starts = ranges(offsets[:-1], window_counts)
    row_indices = lengths_to_row_indices(window_counts)
    shingle_ids = factorize_ngrams(padded_ids, starts, width)
    distinct_indices = first_occurrence_indices(
        factorize_pairs(row_indices, shingle_ids)
    )
    shingle_words = padded_ids[starts[distinct_indices] + np.arange(width)[:, None]]
    return ShingleSets(
        np.bincount(row_indices[distinct_indices], minlength=len(texts)),
        shingle_ids[distinct_indices],
        shingle_words,
        words.vocabulary,
    )


@dataclass(frozen=True)
class _SegmentLayouts:
    """Sets partitioned into segments, with one layout for a set's own band and one per lower band it can match."""

    per_set: np.ndarray
    bands: np.ndarray
    is_home: np.ndarray
    units: np.ndarray
    segments: np.ndarray
    signatures: np.ndarray
    shingle_hashes: np.ndarray
    shingle_subsets: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if their sets of ``width``-word shingles have a Jaccard index of at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(_MAX_DENOMINATOR)

    def twice_as_close(self) -> Self:
        """Return a copy with half the maximum Jaccard distance.

        By the triangle inequality, two texts that match a third at the new threshold match at the original one.
        """
        return replace(
            self,
            threshold=math.ceil((1 + self._ratio) / 2 * _MAX_DENOMINATOR)
            / _MAX_DENOMINATOR,
        )

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * self._ratio.denominator
            >= (size + other_size - overlap) * self._ratio.numerator
        )

    def _lay_out(self, sets: ShingleSets) -> _SegmentLayouts:
        numerator, denominator = self._ratio.as_integer_ratio()
        home_bands = np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes)
        min_bands = np.searchsorted(
            _BAND_UPPER_BOUNDS, -(-sets.sizes * numerator // denominator)
        )
        layout_counts = np.where(sets.sizes > 0, home_bands - min_bands + 1, 0)
        set_indices = lengths_to_row_indices(layout_counts)
        bands = ranges(min_bands, layout_counts)
        sizes = sets.sizes[set_indices]
        upper_bounds = _BAND_UPPER_BOUNDS[bands]
        is_home = bands == home_bands[set_indices]
        # A pair is matched in the band of its smaller set. Bound the size of the symmetric difference for each side.
        max_diff_as_smaller = sizes * (denominator - numerator) // numerator
        max_diff_as_larger = (
            (sizes + upper_bounds)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        max_diffs = np.where(is_home, max_diff_as_smaller, max_diff_as_larger)
        segment_counts = np.ceil(
            _SEGMENT_COUNT_FACTOR
            * (upper_bounds * (denominator - numerator) // numerator + 1)
        ).astype(np.int64)

        hashes = sets.hashes()[
            ranges(lengths_to_offsets(sets.sizes)[set_indices], sizes)
        ]
        segment_indices = (hashes >> np.uint64(1)).astype(np.int64) % np.repeat(
            segment_counts, sizes
        )
        subset_indices = (
            np.repeat(lengths_to_offsets(segment_counts)[:-1], sizes) + segment_indices
        )
        # Signatures are sums of hashes, so a shingle can be deleted by subtracting its hash.
        signatures = splitmix64_hash(
            np.repeat(bands, segment_counts) << 48 | ranges(0, segment_counts)
        )
        np.add.at(signatures, subset_indices, hashes)
        return _SegmentLayouts(
            layout_counts,
            bands,
            is_home,
            max_diffs + 1,
            segment_counts,
            signatures,
            hashes,
            subset_indices,
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set size and, per band, the units to allocate and the subset signatures."""
        sets = build_shingle_sets(texts, self.width)
        layouts = self._lay_out(sets)
        bands = to_struct_array(
            units=layouts.units,
            signatures=lists(layouts.segments, layouts.signatures.view(np.int64)),
        )
        return to_struct_array(size=sets.sizes, bands=lists(layouts.per_set, bands))

    def entries(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's signatures for all its subsets and for every single-shingle deletion from them."""
        layouts = self._lay_out(build_shingle_sets(texts, self.width))
        n_subsets = len(layouts.signatures)
        deletion_signatures = (
            layouts.signatures[layouts.shingle_subsets] - layouts.shingle_hashes
        )
        subset_indices = np.r_[np.arange(n_subsets), layouts.shingle_subsets]
        layout_indices = lengths_to_row_indices(layouts.segments)[subset_indices]
        order = np.argsort(layout_indices, kind="stable")
        subset_indices = subset_indices[order]
        layout_indices = layout_indices[order]
        entries = to_struct_array(
            band=layouts.bands.astype(np.int32)[layout_indices],
            spare_units=(2 * layouts.segments - layouts.units).astype(np.int32)[
                layout_indices
            ],
            is_home=layouts.is_home[layout_indices],
            segment=ranges(0, layouts.segments).astype(np.int32)[subset_indices],
            is_deletion=order >= n_subsets,
            signature=np.r_[layouts.signatures, deletion_signatures].view(np.int64)[
                order
            ],
        )
        return lists(
            np.bincount(
                lengths_to_row_indices(layouts.per_set)[layout_indices],
                minlength=len(texts),
            ),
            entries,
        )
