"""Wavelet matrix for a single token shard (Claude, Navarro and Ordóñez, "The Wavelet Matrix", 2015).

The matrix has one plane per bit of the ids, most significant first. After each plane, the ids are stably partitioned
on that bit, zeros first. The planes use the same space as the bit-packed ids, and their ``rank`` and ``select``
operations support token access, counting and search in time proportional to the number of planes.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

_REORDER_BATCH_SIZE = 1 << 15
_BLOCK_BITS = 512
# Row n is a mask for the first n bits of a block.
_PREFIX_MASKS = np.packbits(
    np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view(np.uint64)


class BitPlane:
    """A packed bit vector, indexed by the cumulative popcount before each block."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return np.frombuffer(self.packed, np.uint8)[positions // 8] >> positions % 8 & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        ones_in_block = np.bitwise_count(
            self._blocks[block] & _PREFIX_MASKS[offset]
        ).sum(axis=-1, dtype=np.int64)
        ones = self._ones_before[block] + ones_in_block
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._blocks)) * _BLOCK_BITS - self._ones_before
        )
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map the positions of ids with the given ``bit`` to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.n_zeros

    @cached_property
    def n_zeros(self) -> int:
        """The number of zero bits."""
        return int(self.rank(0, np.array(self.size)))

    @cached_property
    def _blocks(self) -> np.ndarray:
        n_blocks = self.size // _BLOCK_BITS + 1
        return np.frombuffer(
            self.packed.ljust(n_blocks * _BLOCK_BITS // 8, b"\0"), np.uint64
        ).reshape(n_blocks, -1)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        ones = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return np.cumsum(ones) - ones


class WaveletMatrix:
    """A sequence of ``size`` unsigned ids, stored as bit planes."""

    def __init__(self, planes: Sequence[bytes], size: int):
        self.planes = [BitPlane(packed, size) for packed in planes]
        self.size = size

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix with one plane per bit of the largest id."""
        max_id, planes = int(ids.max(initial=1)), []
        ids = ids.astype(np.min_scalar_type(max_id))
        for level in reversed(range(max_id.bit_length())):
            bits = ids & (1 << level) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            reordered = np.empty_like(ids)
            for src_slice, indices, dest_slice in _reorder_steps(bits):
                ids[src_slice].take(indices, out=reordered[dest_slice], mode="clip")
            ids = reordered
        return cls(planes, len(ids))

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's stable partition."""
        ids = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        for level, plane in enumerate(reversed(self.planes)):
            bits, restored = plane.bits(), np.empty_like(ids)
            ids[self.size - np.count_nonzero(bits) :] |= 1 << level
            for src_slice, indices, dest_slice in _reorder_steps(bits):
                restored[src_slice][indices] = ids[dest_slice]
            ids = restored
        return ids

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = ids << 1 | bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in the range ``[start, end)``."""
        return len(self._run(token, start, self.size if end is None else end))

    def positions(self, token: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        leaf_range = self._run(token, 0, self.size)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for level, plane in enumerate(reversed(self.planes)):
            bit = token >> level & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _run(self, token: int, start: int, end: int) -> range:
        """Map a token's occurrences in ``[start, end)`` to the contiguous range they occupy after the last plane."""
        if not 0 <= token < 2 ** len(self.planes):
            return range(0)
        bounds = np.clip([start, end], 0, self.size)
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(token >> level & 1, bounds)
        return range(*bounds)


def _reorder_steps(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield cache-sized steps of a stable partition: ``indices`` within ``src_slice`` move to a destination slice."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _REORDER_BATCH_SIZE):
        src_slice = slice(start, start + _REORDER_BATCH_SIZE)
        for bit, mask in enumerate((~bits[src_slice], bits[src_slice])):
            indices = np.flatnonzero(mask)
            yield src_slice, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
