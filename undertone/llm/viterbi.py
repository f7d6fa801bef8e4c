"""Batched Viterbi decoding with a constant penalty for switching states.

Each step depends on the previous one, but the effect of the starting point fades quickly. Long texts are therefore
split into segments that are decoded in parallel, and each pass continues into the next segment until it matches the
values already computed there (Maleki, Musuvathi and Mytkowicz, "Parallelizing Dynamic Programming Through Rank
Convergence", 2014). The result is identical to sequential decoding from the first word.
"""

from collections.abc import Callable

import numpy as np

SHORTEST_STRETCH = 500
# Passes that never converge run to the end of the text. Capping the segment count keeps that worst case linear.
_MAX_SEGMENTS = 64


def best_paths(
    scores: np.ndarray, n_words: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the best state per word, given the concatenated ``scores`` of all texts. Ties keep the current state."""
    word_offsets = np.arange(len(scores)) - np.repeat(
        np.cumsum(n_words) - n_words, n_words
    )
    segment_lengths = np.repeat(
        np.maximum(n_words // _MAX_SEGMENTS + 1, SHORTEST_STRETCH), n_words
    )
    is_text_start = word_offsets == 0
    is_segment_start = word_offsets % segment_lengths == 0

    def step_forward(prev_scores: np.ndarray, indices: np.ndarray) -> np.ndarray:
        # Transpose first: NumPy reduces across long rows much faster than within short ones.
        max_scores = np.ascontiguousarray(prev_scores.T).max(axis=0)[:, None]
        return scores.take(indices, axis=0) + np.maximum(
            prev_scores - max_scores, -switch_penalty
        )

    path_scores = np.where(is_segment_start[:, None], scores, np.nan)
    _sweep(path_scores, is_segment_start, np.roll(is_text_start, -1), 1, step_forward)
    best_states = path_scores.argmax(axis=1)
    keep_state = (
        path_scores - np.take_along_axis(path_scores, best_states[:, None], axis=1)
        >= -switch_penalty
    )

    def backtrack(next_states: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return np.where(
            keep_state[indices, next_states], next_states, best_states[indices]
        )

    is_segment_end = np.roll(is_segment_start, -1)
    path = np.where(is_segment_end, best_states, -1)
    _sweep(path, is_segment_end, is_text_start, -1, backtrack)
    return path


def _sweep(
    values: np.ndarray,
    is_start: np.ndarray,
    is_end: np.ndarray,
    step: int,
    recurrence: Callable,
) -> None:
    """Apply ``recurrence`` in place from all start positions at once, until each pass converges or reaches an end."""
    indices = np.flatnonzero(is_start & ~is_end)
    while len(indices):
        indices = indices + step
        new_values = recurrence(values.take(indices - step, axis=0), indices)
        has_changed = (
            (new_values != values.take(indices, axis=0))
            .reshape(len(indices), -1)
            .any(axis=1)
        )
        values[indices] = new_values
        indices = indices[has_changed & ~is_end[indices]]
