"""NumPy helpers for ragged arrays, stored as flat values split into segments by ``offsets``."""

from functools import cached_property

import numpy as np
import pyarrow as pa

# LOW_BYTE_MASKS[n] selects the n least significant bytes.
LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 if it is empty. Rounding is independent of other segments."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integer codes, assigned in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary array that has no nulls."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and row offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the row offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finaliser, which is collision-free."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


class HashGroups:
    """Sort-based grouping of well-mixed 64-bit hashes, optionally restricted to ``indices``.

    ``order`` holds the indices sorted by hash and then by index, ``offsets`` delimits its groups
    of equal hashes, and ``hashes`` and ``firsts`` hold each group's hash and first index.
    """

    def __init__(self, hashes: np.ndarray, indices: np.ndarray | None = None) -> None:
        # sort is several times faster than argsort, so pack each index into its hash's low bits.
        # Fall back to a stable argsort if a rare high-bit collision leaves hashes out of order.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        order = (hashes if indices is None else hashes.take(indices)) & ~index_mask
        order |= (np.arange(len(hashes)) if indices is None else indices).view(
            np.uint64
        )
        order.sort()
        order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
        sorted_hashes = hashes.take(order)
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            permutation = np.argsort(sorted_hashes, kind="stable")
            order = order.take(permutation)
            sorted_hashes = sorted_hashes.take(permutation)
        self.order = order
        self.offsets = run_offsets(sorted_hashes)
        self.hashes, self.firsts = sorted_hashes.take(self.offsets[:-1]), order.take(
            self.offsets[:-1]
        )

    @cached_property
    def inverse(self) -> np.ndarray:
        """The group index of each input element."""
        group_ids = np.zeros(len(self.order), np.int32)
        group_ids[self.offsets[1:-1]] = 1
        group_ids[self.order] = np.cumsum(group_ids, dtype=np.int32)
        return group_ids.astype(np.int64)

    def leaders(self, segments: np.ndarray) -> np.ndarray:
        """Map each element to the index of the first occurrence of its hash in its segment.

        ``segments`` holds each element's segment id and must be non-decreasing.
        """
        is_first = run_start_mask(segments.take(self.order))
        is_first[self.offsets[:-1]] = True
        first_indices = np.arange(len(is_first))
        duplicates = np.flatnonzero(~is_first)
        run_starts = np.maximum.accumulate((duplicates - 1) * is_first[duplicates - 1])
        first_indices[self.order[duplicates]] = self.order[run_starts]
        return first_indices


class HashArray:
    """A read-only map from distinct 64-bit hashes to values, backed by sorted arrays.

    Hashes are uniformly distributed, so a bucket index on their leading bits finds an entry in one
    or two probes, where a binary search would take about twenty.
    """

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: float) -> None:
        order = np.argsort(hashes)
        prefix_bits = max(len(hashes), 1).bit_length()
        self._shift = 64 - prefix_bits
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], values.dtype.type(default))
        bucket_sizes = np.bincount(self._leading(hashes), minlength=1 << prefix_bits)
        self._directory = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def _leading(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        slots = self._directory[self._leading(hashes)].astype(np.int64)
        pending = np.flatnonzero(self._hashes[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._hashes[slots[pending]] < hashes[pending]]
        return self._values[np.where(self._hashes[slots] == hashes, slots, len(self))]
