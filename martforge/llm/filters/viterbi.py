"""Viterbi decoding for sequence labeling with a constant label-switch penalty."""

import numpy as np

from martforge.llm.support.arrays import find_run_starts


def _find_forced_steps(
    scores: np.ndarray, sequence_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Flag steps in runs where one label's total margin exceeds ``2 * penalty``; every optimal path uses that label."""
    run_starts = find_run_starts(sequence_ids, scores.argmax(1))
    second_best, best = np.sort(np.c_[scores, np.full(len(scores), -np.inf)], axis=1)[
        :, -2:
    ].T
    return np.repeat(
        np.add.reduceat(best - second_best, run_starts) > 2 * penalty,
        np.diff(run_starts, append=len(scores)),
    )


def viterbi_decode(
    scores: np.ndarray, sequence_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the per-step labels that maximise the sum of ``scores[step, label]`` minus ``penalty`` per switch.

    ``sequence_ids`` identifies each step's sequence. Sequences are split into segments wherever the label is forced,
    and the Viterbi recursion is vectorised across segments, so the loop count depends only on the longest segment.
    """
    is_forced = _find_forced_steps(scores, sequence_ids, penalty)
    path_scores = np.where(
        is_forced[:, None] & (np.arange(scores.shape[1]) != scores.argmax(1)[:, None]),
        -np.inf,
        scores,
    )
    starts = find_run_starts(sequence_ids, np.cumsum(is_forced & np.roll(is_forced, 1)))
    lengths = np.diff(starts, append=len(scores))

    frontiers = []
    while (is_active := lengths > len(frontiers) + 1).any():
        starts = starts[is_active]
        lengths = lengths[is_active]
        steps = starts + len(frontiers)
        path_scores[steps + 1] += np.maximum(
            path_scores[steps], path_scores[steps].max(1, keepdims=True) - penalty
        )
        frontiers.append(steps)
    labels = path_scores.argmax(1)
    for steps in reversed(frontiers):
        no_switch_steps = steps[
            path_scores[steps, labels[steps + 1]]
            >= path_scores[steps, labels[steps]] - penalty
        ]
        labels[no_switch_steps] = labels[no_switch_steps + 1]
    return labels
