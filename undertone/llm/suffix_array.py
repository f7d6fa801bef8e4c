"""Suffix array construction for a single text shard, using two-stage sorting.

Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays", SPIRE 1999. Only S-type suffixes
(those smaller than their successor) are sorted by comparison. The order of the rest is induced from their successors.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARE_BATCH_SIZE = 2048


def sort_suffixes(text: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions selected by ``mask``, sorted by the first ``depth`` bytes of their suffixes."""
    is_s_type = _s_type_mask(text)
    # A suffix is induced from its successor, so all suffixes up to the next S-type suffix are also required.
    is_required = (
        _last_marked_positions(mask)
        > np.append(0, _last_marked_positions(is_s_type))[:-1]
    )
    s_suffixes = np.flatnonzero(is_required & is_s_type)
    is_induced = is_required & ~is_s_type
    s_suffixes = s_suffixes[
        np.argsort(
            _prefixes(text, depth)[s_suffixes].view(f"V{depth}").ravel(), kind="stable"
        )
    ]

    # Each byte value has a bucket that holds its induced (L-type) suffixes followed by its S-type suffixes.
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    bucket_sizes = s_counts + np.bincount(text[is_induced], minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    suffix_array = np.empty(bucket_ends[-1], np.int64)
    next_free = bucket_ends - bucket_sizes
    _append_to_buckets(suffix_array, bucket_ends - s_counts, s_suffixes, text)
    follows_induced = np.append(False, is_induced)

    def induce(successors: np.ndarray) -> None:
        predecessors = successors[follows_induced[successors]] - 1
        _append_to_buckets(
            suffix_array,
            next_free,
            predecessors[np.argsort(text[predecessors], kind="stable")],
            text,
        )

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        while cursor < next_free[byte]:
            start, cursor = cursor, next_free[byte]
            induce(suffix_array[start:cursor])
        induce(suffix_array[cursor : bucket_ends[byte]])
    return suffix_array[mask[suffix_array]]


def common_prefix_lengths(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes, capped at ``depth`` bytes."""
    prefixes = _prefixes(text, depth)
    lengths = np.empty(max(len(suffix_array) - 1, 0), np.int64)
    for start in range(0, len(lengths), _COMPARE_BATCH_SIZE):
        batch = prefixes[suffix_array[start : start + _COMPARE_BATCH_SIZE + 1]]
        differs = batch[:-1] != batch[1:]
        first_diff = differs.argmax(axis=1)
        lengths[start : start + len(first_diff)] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return np.minimum(
        lengths, len(text) - np.maximum(suffix_array[:-1], suffix_array[1:])
    )


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. The next differing byte determines the type, so a run of equal bytes shares one type."""
    boundaries = np.flatnonzero(text[:-1] != text[1:]) + 1
    is_s_run = np.append(text[boundaries - 1] < text[boundaries], False)
    return np.repeat(is_s_run, np.diff(boundaries, prepend=0, append=len(text)))


def _last_marked_positions(mask: np.ndarray) -> np.ndarray:
    """Return the 1-based index of the last true value at or before each position, or 0 if there is none."""
    return np.maximum.accumulate(np.arange(1, len(mask) + 1, dtype=np.int32) * mask)


def _append_to_buckets(
    suffix_array: np.ndarray,
    next_free: np.ndarray,
    suffixes: np.ndarray,
    text: np.ndarray,
) -> None:
    """Append ``suffixes``, which must be grouped by first byte, to their buckets and advance ``next_free``."""
    counts = np.bincount(text[suffixes], minlength=256)
    suffix_array[
        np.repeat(next_free - np.cumsum(counts) + counts, counts)
        + np.arange(len(suffixes))
    ] = suffixes
    next_free += counts
