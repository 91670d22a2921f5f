"""Split texts into short overlapping chunks so that identical byte windows fall in chunks with the same seed.

A window's seed is its minimiser (Roberts et al., 2004): the smallest hash among its fixed-length substrings. It
depends only on the window's contents, and adjacent windows usually share it. A chunk holds a run of such windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from martforge.llm.support.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    to_struct_array,
    to_numpy,
)
from martforge.llm.support.words import first_occurrence_indices, factorize_pairs

CHUNKS_SCHEMA = "array<struct<start int, seed long, piece binary>>"
FLAGS_PER_WORD = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _doubling_steps(width: int, covered: int = 1) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from ``covered`` to ``width`` positions by repeated doubling."""
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _seed_length(window: int) -> int:
    return max(1, 2 * window // 5)


def _compute_window_seeds(data: np.ndarray, window: int) -> np.ndarray:
    seed_length = _seed_length(window)
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = uint64_view << np.uint64(8 * max(0, 8 - seed_length))
    for step in _doubling_steps(seed_length, covered=8):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed
    hashes *= _HASH_MULTIPLIER
    for step in _doubling_steps(window - seed_length + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes.view(np.int64)


@dataclass(frozen=True)
class _SeedRuns:
    """Runs of consecutive windows with the same seed. ``numbers`` holds sequential ids of the (text, seed) pairs."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    seeds: np.ndarray
    numbers: np.ndarray


def _find_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> _SeedRuns:
    seeds = _compute_window_seeds(data, window)
    is_run_start = np.ones(len(seeds), bool)
    is_run_start[1:] = seeds[1:] != seeds[:-1]
    is_run_start[offsets[offsets < len(seeds)]] = True
    starts = np.flatnonzero(is_run_start)
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    n_windows = np.minimum(
        np.diff(starts, append=len(seeds)),
        offsets[row_indices + 1] - window + 1 - starts,
    )
    row_indices = row_indices[n_windows > 0]
    starts = starts[n_windows > 0]
    n_windows = n_windows[n_windows > 0]
    seed_ids = factorize_pairs(
        row_indices, to_numpy(pa.array(seeds[starts]).dictionary_encode().indices)
    )
    return _SeedRuns(row_indices, starts, n_windows, seeds[starts], seed_ids)


def get_distinct_seeds(window: int, texts: pa.Array) -> pa.ListArray:
    """Return the distinct seeds of each text, in order of first occurrence."""
    runs = _find_runs(*get_bytes_and_offsets(texts), window)
    first_indices = first_occurrence_indices(runs.numbers)
    return lists(
        np.bincount(runs.owners[first_indices], minlength=len(texts)),
        runs.seeds[first_indices],
    )


def split_into_chunks(window: int, rows: pa.StructArray) -> pa.ListArray:
    """Split each ``text`` into chunks, skipping those whose seed is flagged in the ``private`` bitmap.

    ``private`` lists ``word, flags`` pairs: bit ``b`` of the flags marks seed ``64 * word + b`` of
    ``get_distinct_seeds``. Long runs of one seed in repetitive text are also split, so all windows in a chunk overlap.
    """
    data, offsets = get_bytes_and_offsets(rows.field("text"))
    runs = _find_runs(data, offsets, window)
    seed_offsets = lengths_to_offsets(
        np.bincount(
            runs.owners[first_occurrence_indices(runs.numbers)], minlength=len(rows)
        )
    )
    bitmap_words = rows.field("private").flatten()
    row_indices = lengths_to_row_indices(
        to_numpy(rows.field("private").value_lengths())
    )
    word_indices, bit_indices = np.nonzero(
        to_numpy(bitmap_words.field("flags"))[:, None] >> np.arange(FLAGS_PER_WORD) & 1
    )
    is_shared = np.ones(seed_offsets[-1], bool)
    is_shared[
        (
            seed_offsets[row_indices]
            + FLAGS_PER_WORD * to_numpy(bitmap_words.field("word"))
        )[word_indices]
        + bit_indices
    ] = False

    max_windows = window - _seed_length(window) + 1
    chunks_per_run = np.where(
        is_shared[runs.numbers], -(-runs.windows // max_windows), 0
    )
    run_indices = lengths_to_row_indices(chunks_per_run)
    offsets_in_run = max_windows * ranges(0, chunks_per_run)
    starts = runs.starts[run_indices] + offsets_in_run
    row_indices = runs.owners[run_indices]
    lengths = (
        np.minimum(runs.windows[run_indices] - offsets_in_run, max_windows) + window - 1
    )
    max_length = max_windows + window - 1
    chunk_bytes = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )[starts]
    chunks = to_struct_array(
        start=(starts - offsets[row_indices]).astype(np.int32),
        seed=runs.seeds[run_indices],
        piece=to_binary_array(
            lengths, chunk_bytes[np.arange(max_length) < lengths[:, None]]
        ),
    )
    return lists(np.bincount(row_indices, minlength=len(rows)), chunks)
