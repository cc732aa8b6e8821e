"""NumPy helpers for processing ragged arrays within a Spark task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the finalizer multipliers and the increment.
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets using its most significant bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors / np.where(norms > 0, norms, 1)


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node ID in each node's connected component, given edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


@dataclass(frozen=True)
class Ragged:
    """Array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        if isinstance(list_array, pa.ChunkedArray):
            list_array = list_array.combine_chunks()
        sizes = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Build a ragged array from the rows of a 2D array."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array, which avoids per-element serialization in Spark."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row offsets and the given ``values``."""
        return Ragged(values, self.bounds)

    def slices(self, starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build new rows from slices of the flat values. Slices may overlap."""
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index."""
        return self.slices(
            self.bounds[indices], self.bounds[indices + 1] - self.bounds[indices]
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for empty rows."""
        is_nonempty = self.sizes > 0
        nonempty_sums = np.add.reduceat(self.values, self.bounds[:-1][is_nonempty])
        sums = np.zeros(len(self), nonempty_sums.dtype)
        sums[is_nonempty] = nonempty_sums
        return sums


def sorted_buckets(
    hash_arrays: list[Ragged], bits: int, max_repeats: int = 1
) -> Ragged:
    """Return each row's sorted buckets across ``hash_arrays``, each at most ``max_repeats`` times."""
    keys = np.concatenate(
        [
            hashes.owners << bits | top_bits(hashes.values, bits)
            for hashes in hash_arrays
        ]
    )
    keys.sort()
    mask = np.ones(len(keys), bool)
    mask[max_repeats:] = keys[max_repeats:] != keys[:-max_repeats]
    keys = keys[mask]
    offsets = np.searchsorted(keys, np.arange(len(hash_arrays[0]) + 1) << bits)
    return Ragged((keys & ((1 << bits) - 1)).astype(np.int32), offsets)
