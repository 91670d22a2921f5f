"""The merge step of byte-pair encoding, vectorised over a batch of words."""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from martforge.llm.support.arrays import lists, ranges

_NO_MERGE = np.iinfo(np.int32).max
# Scanning for the lowest rank takes quadratic time, so words with more tokens than this use a heap instead.
_SHORT_WORD_THRESHOLD = 128


class Merges:
    """Ranked BPE merge rules ``(left_id, right_id, merged_id)``, applied lowest rank first and leftmost on ties."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._merged_ids = np.array([merged for _, _, merged in rules], np.int32)
        self._pairs = np.array([*sorted(self._rank_of), np.iinfo(np.int64).max])
        self._pair_ranks = np.array(
            [self._rank_of.get(pair, _NO_MERGE) for pair in self._pairs.tolist()],
            np.int32,
        )

    def apply(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        """Apply the merge rules to each word ``ids[start : start + length]`` and return its token ids."""
        merged, counts = ids.copy(), lengths.copy()
        for word_indices, tokens in self._merge_short_words(ids, starts, lengths):
            (
                merged[starts[word_indices, None] + np.arange(tokens.shape[1])],
                counts[word_indices],
            ) = (tokens, tokens.shape[1])
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_THRESHOLD):
            tokens = self._merge_long_word(
                ids[starts[word_idx] : starts[word_idx] + lengths[word_idx]].tolist()
            )
            (
                merged[starts[word_idx] : starts[word_idx] + len(tokens)],
                counts[word_idx],
            ) = tokens, len(tokens)
        return lists(counts, merged[ranges(starts, counts)])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word indices with a matrix of their fully merged token ids.

        Words with the same token count share a token matrix and a matrix of adjacent-pair ranks. Each step merges the
        lowest-ranked pair in each row and recomputes the ranks on either side of it. The word then moves to the batch
        with one token fewer.
        """
        max_width = lengths[lengths <= _SHORT_WORD_THRESHOLD].max(initial=1)
        word_indices = np.empty(0, int)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            unmerged = ids[starts[new_indices, None] + np.arange(width)]
            word_indices = np.r_[word_indices, new_indices]
            tokens = np.vstack([tokens, unmerged])
            ranks = np.vstack([ranks, self._ranks(unmerged[:, :-1], unmerged[:, 1:])])

            can_merge = ranks.min(1) < _NO_MERGE
            yield word_indices[~can_merge], tokens[~can_merge]
            word_indices = word_indices[can_merge]
            tokens = tokens[can_merge]
            ranks = ranks[can_merge]
            rows = np.arange(len(word_indices))
            merge_pos = ranks.argmin(1)
            tokens[rows, merge_pos] = self._merged_ids[ranks[rows, merge_pos]]
            tokens = tokens[np.arange(width) != merge_pos[:, None] + 1].reshape(
                len(word_indices), width - 1
            )
            ranks = ranks[np.arange(width - 1) != merge_pos[:, None]].reshape(
                len(word_indices), width - 2
            )
            for pair_pos in (merge_pos - 1, merge_pos):
                valid_rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                ranks[valid_rows, pair_pos[valid_rows]] = self._ranks(
                    tokens[valid_rows, pair_pos[valid_rows]],
                    tokens[valid_rows, pair_pos[valid_rows] + 1],
                )
        yield word_indices, tokens

    def _merge_long_word(self, tokens: list[int | None]) -> list[int]:
        next_idx = list(range(1, len(tokens) + 1))
        prev_idx = list(range(-1, len(tokens)))

        def get_pair_rank(i: int) -> int:
            if i < 0 or tokens[i] is None or next_idx[i] == len(tokens):
                return _NO_MERGE
            return self._rank_of.get(tokens[i] << 32 | tokens[next_idx[i]], _NO_MERGE)

        heap = [(get_pair_rank(i), i) for i in range(len(tokens))]
        heapq.heapify(heap)
        while heap[0][0] < _NO_MERGE:
            rank, i = heapq.heappop(heap)
            if rank == get_pair_rank(i):
                tokens[i], tokens[next_idx[i]] = int(self._merged_ids[rank]), None
                next_idx[i] = next_idx[next_idx[i]]
                prev_idx[next_idx[i]] = i
                heapq.heappush(heap, (get_pair_rank(i), i))
                heapq.heappush(heap, (get_pair_rank(prev_idx[i]), prev_idx[i]))
        return [token for token in tokens if token is not None]
