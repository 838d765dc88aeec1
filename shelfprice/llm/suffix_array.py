"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) construction for one text shard.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (DCC
2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (CPM 2009).

A suffix is S-type if it sorts before the next suffix and L-type otherwise. An LMS (leftmost S-type)
suffix is an S-type suffix that follows an L-type one. The LMS order induces the order of the rest.
"""

import numpy as np

from shelfprice.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    sums,
)

_PENDING = -1
_STRIDE_BITS = 15
_STEPS = np.arange(1 << _STRIDE_BITS)


def _induce_pass(
    suffix_array: np.ndarray, predecessor_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``suffix_array`` and append each suffix's predecessor to its bucket, in place.

    ``predecessor_buckets`` holds that bucket, or a negative value to skip the predecessor. All
    entries before the first pending slot are final, so they are processed in one vectorised step.
    """
    position, stride = 0, 256
    while position < len(suffix_array):
        chunk = suffix_array[position : position + stride]
        min_index = chunk.argmin()
        if chunk[min_index] == _PENDING:
            chunk = chunk[:min_index]
        position = position + len(chunk)
        stride = min(2 * len(chunk) + 1024, len(_STEPS))
        buckets = predecessor_buckets.take(chunk)
        valid_indices = (buckets >= 0).nonzero()[0]
        if len(valid_indices):
            keys = (
                buckets.take(valid_indices).astype(np.int64) << _STRIDE_BITS
                | valid_indices
            )
            keys.sort()
            buckets = keys >> _STRIDE_BITS
            # Slots are consecutive from each bucket's head, and heads increase with the bucket id.
            slots = np.maximum.accumulate(heads.take(buckets) - _STEPS[: len(keys)])
            slots += _STEPS[: len(keys)]
            suffix_array[slots] = chunk[keys & (len(_STEPS) - 1)] - 1
            heads[buckets] = slots + 1


class _InducedSorter:
    """Induces the order of all suffixes of a text from a given order of its LMS suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * (text.max() + 1))
        self._text = text
        self._buckets = lengths_to_offsets(sizes)[::2]
        self._smaller_slots = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        prev_symbols = np.roll(text.astype(np.min_scalar_type(-len(sizes))), 1)
        prev_is_s_type = np.roll(is_s_type, 1).view(np.int8)
        self._induces_larger = prev_symbols | -prev_is_s_type
        # S-type suffixes are induced from right to left, so their buckets are numbered in reverse.
        self._induces_smaller = (prev_symbols.max() - prev_symbols) | (
            prev_is_s_type - 1
        )
        self._induces_smaller[0] = -1

    def __call__(self, lms_order: np.ndarray) -> np.ndarray:
        starts = self._buckets[:-1]
        ends = self._buckets[1:]
        symbols = self._text[lms_order]
        suffix_array = np.where(self._smaller_slots, 0, _PENDING)
        slot_offsets = ends - np.bincount(symbols, minlength=len(ends)).cumsum()
        suffix_array[np.arange(len(lms_order)) + slot_offsets[symbols]] = lms_order
        _induce_pass(suffix_array, self._induces_larger, starts.copy())
        suffix_array[1:][self._smaller_slots[1:]] = _PENDING
        _induce_pass(
            suffix_array[::-1], self._induces_smaller, len(suffix_array) - ends[::-1]
        )
        return suffix_array


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return dense ranks for substrings given in sorted order."""
    differs = run_start_mask(lengths)
    same_length = np.flatnonzero(~differs)
    positions = expand_ranges(starts[same_length], lengths[same_length])
    prev_positions = positions + np.repeat(
        starts[same_length - 1] - starts[same_length], lengths[same_length]
    )
    differs[same_length] = (
        sums(
            text[positions] != text[prev_positions],
            lengths_to_offsets(lengths[same_length]),
        )
        > 0
    )
    return differs.cumsum() - 1


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique zero sentinel."""
    runs = run_offsets(text)
    is_s_type = np.repeat(np.append(np.diff(text[runs[:-1]]) > 0, True), np.diff(runs))
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    induce = _InducedSorter(text, is_s_type)

    substring_order = induce(
        np.sort(text[lms_positions] << 32 | lms_positions) & 0xFFFFFFFF
    )
    substring_order = substring_order.compress(is_lms.take(substring_order))
    lms_indices = is_lms.cumsum(dtype=np.int32).take(substring_order) - 1
    lengths = np.diff(lms_positions, append=len(text) - 1) + 1
    ranks = _rank_substrings(text, lms_positions[lms_indices], lengths[lms_indices])
    if ranks[-1] < len(ranks) - 1:
        reduced_text = np.empty_like(ranks)
        reduced_text[lms_indices] = ranks
        lms_indices = _sort_suffixes(reduced_text)
    return induce(lms_positions[lms_indices])


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each suffix of a byte array, in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int64)
    return _sort_suffixes(np.append(data.astype(np.int64) + 1, 0))[1:]


def build_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, in text order.

    If both suffixes are preceded by the same byte, the value is the previous one minus one. Only
    the remaining (irreducible) values are computed by comparison, eight bytes at a time.
    """
    size, words = len(data), sliding_uint64(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    prev_bytes = np.append(-1, data.astype(np.int16))
    prev_bytes[size] = -2
    starts = np.flatnonzero(prev_bytes[:size] != prev_bytes[predecessors])
    ends = np.zeros(size, np.int64)
    positions = starts
    prev_positions = predecessors[starts]
    while len(starts):
        diff_bits = words[positions] ^ words[prev_positions]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        matched_bytes = np.minimum(
            matched_bytes, size - np.maximum(positions, prev_positions)
        )
        ends[starts] = positions + matched_bytes
        active = matched_bytes == 8
        starts = starts[active]
        positions = positions[active] + 8
        prev_positions = prev_positions[active] + 8
    return np.maximum.accumulate(ends) - np.arange(size)
