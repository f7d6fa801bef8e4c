"""Bit-sliced Hamming distances between 64-bit fingerprints, computed 64 at a time.

A *block* is 64 consecutive fingerprints transposed into bit planes: word ``b`` holds bit ``b`` of each fingerprint,
one per *lane*. The distances from a probe to all lanes are accumulated in parallel in a bit-sliced counter.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np

_PROBE_BATCH_SIZE = 1024
_LANE_PREFIX_MASKS = np.array([(1 << lane) - 1 for lane in range(65)], np.uint64)


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    bits = unpack_bits(
        np.append(fingerprints, np.zeros(-len(fingerprints) % 64, fingerprints.dtype))
    )
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )
    rows_with_candidates = np.flatnonzero(ends > np.arange(1, len(ends) + 1))
    for start in range(0, len(rows_with_candidates), _PROBE_BATCH_SIZE):
        rows = rows_with_candidates[start : start + _PROBE_BATCH_SIZE]
        first_block = (rows + 1) // 64
        n_blocks = (ends[rows] - 1) // 64 - first_block + 1
        probe = np.repeat(rows, n_blocks)
        block = np.repeat(
            first_block - np.cumsum(n_blocks) + n_blocks, n_blocks
        ) + np.arange(len(probe))
        lane_masks = _lane_mask_before(ends[probe], block) & ~_lane_mask_before(
            probe + 1, block
        )
        probe, block, lane_masks = _filter_within_radius(
            bits, planes, probe, block, lane_masks, radius
        )
        matched_pairs, lane = np.nonzero(unpack_bits(lane_masks))
        yield probe[matched_pairs], block[matched_pairs] * 64 + lane


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _lane_mask_before(position: np.ndarray, block: np.ndarray) -> np.ndarray:
    return _LANE_PREFIX_MASKS[np.clip(position - block * 64, 0, 64)]


def _filter_within_radius(
    bits: np.ndarray,
    planes: np.ndarray,
    probe: np.ndarray,
    block: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clear lanes whose distance exceeds ``radius`` and drop (probe, block) pairs with no active lanes."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    n_digits = max(3, radius.bit_length())
    bias = 2**n_digits - 1 - radius
    counter = [
        np.full(len(probe), _LANE_PREFIX_MASKS[64 * (bias >> digit & 1)])
        for digit in range(n_digits)
    ]
    for bit_batch in batched(range(64), 2**n_digits):
        carries = [
            planes[bit, block] ^ -bits[probe, bit].astype(np.uint64)
            for bit in bit_batch
        ]
        for digit in counter:
            carries = [_carry_save_add(digit, a, b) for a, b in batched(carries, 2)]
        lane_masks = lane_masks & ~carries[0]
        active_pairs = np.flatnonzero(lane_masks)
        probe, block, lane_masks, *counter = (
            values[active_pairs] for values in (probe, block, lane_masks, *counter)
        )
    return probe, block, lane_masks


def _carry_save_add(digit: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add ``a`` and ``b`` to ``digit`` in place in each lane, and return the carries without propagating them."""
    partial_sum = a ^ b
    carries = (a & b) | (partial_sum & digit)
    digit ^= partial_sum
    return carries
