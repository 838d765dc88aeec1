"""A bit-level language model with logistic mixing of byte contexts and online learning.

See Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). Each bit of
a byte is predicted in four steps:

1. For each order, a logit is computed from exact bit counts, conditioned on that many preceding
   bytes and the current byte's bit prefix.
2. The logits are mixed using a weight vector selected by a gate, based on the bit position and
   the counts of the two longest contexts.
3. An adaptive probability map (APM) refines the mixed logit, conditioned on the bit prefix.
4. During scoring, a per-text mixer learns online how to weight that result against the more
   conservative prediction of the shortest context.

Steps 1 to 3 depend only on an "event": a byte and its history, packed into 64 bits. Spark counts
events, and each distinct event is evaluated once. The result is its "code": the logits of its
eight observed bits, quantized in steps of 1/8 to one byte each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from shelfprice.llm.arrays import (
    LOW_BYTE_MASKS,
    binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    sigmoid,
    sums,
)
from shelfprice.llm.words import is_space, to_newline_terminated_bytes

SHORT_ORDERS, LONG_ORDERS = (1, 2), (4, 6)
ORDERS = SHORT_ORDERS + LONG_ORDERS
LOGIT_STEP = 1 / 8
_POSITIONS = np.arange(8)[:, None]
_CONFIDENCE_LEVELS = 8
_NUM_GATES = 8 * _CONFIDENCE_LEVELS**2
_NUM_WEIGHTS = _NUM_GATES * len(ORDERS)
_NUM_KNOTS = 25
_EVENTS_PER_UPDATE = 512
_EVENT_BATCH_SIZE = 4096
_BYTES_PER_UPDATE = 128
_TEXT_BATCH_SIZE = 64
_MIXER_RATE = 0.05
_MAP_RATE = 0.02
_TEXT_RATE = 2e-4
_LARGEST_TEXT_STEP = 0.02


def spelled(texts: pa.Array) -> pa.Array:
    """Normalize each text to words separated by single spaces, with a trailing newline."""
    data, bounds = to_newline_terminated_bytes(texts)
    space_mask = is_space(data)
    keep_mask = ~(space_mask & np.roll(space_mask, 1))
    sizes = np.diff(bounds - np.flatnonzero(~keep_mask).searchsorted(bounds))
    keep_mask[bounds[:-1][sizes == 0]] = True
    data = (data * ~space_mask + space_mask.view(np.uint8) * ord(" "))[keep_mask]
    offsets = lengths_to_offsets(np.maximum(sizes, 1))
    data[offsets[1:] - 1] = ord("\n")
    return binary_array(data, offsets).view(pa.string())


def byte_events(
    texts: pa.Array, history: int = max(ORDERS)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the events, in the smallest dtype that fits, and offsets for ``spelled`` output."""
    data, offsets = to_byte_buffer(texts)
    width = 1 << history.bit_length()
    padded = np.append(np.zeros(width - 1, np.uint8), data)
    events = np.ndarray(len(data), f">u{width}", padded, strides=(1,)).astype(
        f"u{width}"
    )
    masks = LOW_BYTE_MASKS.astype(events.dtype)
    head_sizes = np.minimum(np.diff(offsets), history)
    events &= masks[history + 1]
    events[expand_ranges(offsets[:-1], head_sizes)] &= masks[
        expand_ranges(np.ones_like(head_sizes), head_sizes)
    ]
    return events, offsets


def hash_events(events: np.ndarray) -> np.ndarray:
    """Hash events without collisions. The top 24 bits depend only on the shortest long context."""
    context_hash = (events >> 8) * 0x9E3779B1 << 32
    low_bits = (
        context_hash | events >> 40 << 16 | (events & 255) << 8
    ) * 0xC2B2AE3D & LOW_BYTE_MASKS[5]
    return context_hash & ~LOW_BYTE_MASKS[5] | low_bits


def _quantize_logits(logits: np.ndarray, bits: np.ndarray) -> np.ndarray:
    quantized = np.rint(logits * (2 * bits - 1) / LOGIT_STEP).clip(-127, 127)
    return np.ascontiguousarray(quantized.T, np.int8).view(np.uint64).ravel()


def _unpack_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit prefixes and bits, indexed by bit position and event."""
    with_sentinel = (events & 255 | 256).view(np.int64)
    return with_sentinel >> (8 - _POSITIONS), (
        with_sentinel >> (7 - _POSITIONS) & 1
    ).astype(np.float32)


def _logits(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.25) / (zeros + 0.25))


class ContextCounts:
    """Next-byte counts for each context of ``order`` bytes.

    After sorting, events with the same context and bit prefix are contiguous, so per-bit counts
    can be read from prefix sums.
    """

    def __init__(self, order: int, events: np.ndarray, counts: np.ndarray) -> None:
        self._mask = LOW_BYTE_MASKS[order + 1]
        sort_idx = np.argsort(events := events & self._mask)
        runs = run_offsets(events[sort_idx])
        self._events = events[sort_idx[runs[:-1]]]
        self._totals = lengths_to_offsets(counts[sort_idx])[runs]

    def _below(self, events: np.ndarray) -> np.ndarray:
        return self._totals[self._events.searchsorted(events)]

    def __getitem__(self, events: np.ndarray) -> np.ndarray:
        """Return the counts of zeros and ones, indexed by bit position and event."""
        events, inverse = np.unique(events & self._mask, return_inverse=True)
        shifts = (8 - _POSITIONS).astype(np.uint64)
        mids = self._below(((events >> shifts << 1 | 1) << shifts - 1).T).T
        low = self._below(events >> 8 << 8)
        high = self._below((events | 255) + 1)
        counts = np.empty((2, 8, len(events)), np.float32)
        for position, (mid, bit) in enumerate(zip(mids, _unpack_bits(events)[1] > 0)):
            counts[:, position] = mid - low, high - mid
            low = np.where(bit, mid, low)
            high = np.where(bit, high, mid)
        return counts.take(inverse, axis=2)


def count_contexts(
    events: np.ndarray, counts: np.ndarray, orders=ORDERS
) -> list[ContextCounts]:
    """Build one ``ContextCounts`` per order from events and their counts."""
    return [ContextCounts(order, events, counts) for order in orders]


def _encode_and_update_weights(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the code length in bits of one chunk per text, then update ``weights`` in place."""
    inputs = codes.view(np.int8).astype(np.float32)
    odds_against = inputs[0] * (-LOGIT_STEP * weights[0])
    odds_against -= inputs[1] * (LOGIT_STEP * weights[1])
    np.exp(np.minimum(odds_against, 60, out=odds_against), out=odds_against)
    inv_probs = 1 + odds_against
    errors = np.divide(odds_against, inv_probs, out=odds_against)
    updates = _TEXT_RATE * LOGIT_STEP * np.vecdot(inputs, errors)
    weights[..., 0] += updates.clip(-_LARGEST_TEXT_STEP, _LARGEST_TEXT_STEP)
    return np.log(inv_probs, out=inv_probs).sum(axis=1, dtype=np.float64) / np.float32(
        np.log(2)
    )


def _slice_padded_chunks(
    values: np.ndarray, offsets: np.ndarray, chunk_offsets: np.ndarray, pad_value: int
) -> np.ndarray:
    """Split each text's values into fixed-size rows, padding its last row with ``pad_value``."""
    padded = np.full(chunk_offsets[-1] * _BYTES_PER_UPDATE, pad_value, values.dtype)
    for dest, start, end in zip(
        (chunk_offsets * _BYTES_PER_UPDATE).tolist(), offsets, offsets[1:]
    ):
        padded[dest : dest + end - start] = values[start:end]
    return padded.reshape(-1, _BYTES_PER_UPDATE)


@dataclass
class ContextMixer:
    """Context counters and a single parameter vector holding the gated weights and the APM."""

    counters: list[ContextCounts]
    parameters: np.ndarray

    @classmethod
    def untrained(cls, counters: list[ContextCounts]) -> "ContextMixer":
        """Create a mixer with uniform weights and no APM correction."""
        parameters = np.zeros(_NUM_WEIGHTS + 256 * _NUM_KNOTS, np.float32)
        parameters[:_NUM_WEIGHTS] = 1 / len(ORDERS)
        return cls(counters, parameters)

    def _predictors(
        self, events: np.ndarray, *, counted: bool
    ) -> tuple[np.ndarray, ...]:
        """Return logits, gates, bit prefixes and bits, with leave-one-out counts if ``counted``."""
        prefixes, bits = _unpack_bits(events)
        zeros, ones = np.stack([counter[events] for counter in self.counters], axis=1)
        if counted:
            zeros = np.maximum(zeros - (1 - bits), 0)
            ones = np.maximum(ones - bits, 0)
        confidence = np.minimum(
            np.frexp(zeros[-2:] + ones[-2:])[1] + 1 >> 1, _CONFIDENCE_LEVELS - 1
        )
        gates = (confidence[0] * _CONFIDENCE_LEVELS + confidence[1]) * 8 + _POSITIONS
        return _logits(zeros, ones), gates, prefixes, bits

    def _mix(
        self, logits: np.ndarray, gates: np.ndarray, prefixes: np.ndarray
    ) -> tuple:
        """Return the mixed and refined logits, lower APM knots and interpolation fractions."""
        weights = self.parameters[:_NUM_WEIGHTS].reshape(-1, _NUM_GATES)
        mixed = (weights.take(gates, axis=1) * logits).sum(axis=0)
        position = np.clip(mixed + _NUM_KNOTS // 2, 0, _NUM_KNOTS - 1.001)
        lower = np.floor(position)
        knots = _NUM_WEIGHTS + prefixes * _NUM_KNOTS + lower.astype(np.int64)
        frac = position - lower
        left = self.parameters.take(knots)
        right = self.parameters[1:].take(knots)
        return mixed, mixed + left + frac * (right - left), knots, frac

    def _lessons(
        self, events: np.ndarray, weights: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield mini-batches of leave-one-out predictors and weights, looking up counts in bulk."""
        for start in range(0, len(events), _EVENT_BATCH_SIZE):
            batch = slice(start, start + _EVENT_BATCH_SIZE)
            columns = *self._predictors(events[batch], counted=True), weights[batch]
            for offset in range(0, len(events[batch]), _EVENTS_PER_UPDATE):
                yield [
                    column[..., offset : offset + _EVENTS_PER_UPDATE]
                    for column in columns
                ]

    def learn(self, events: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Train on already counted events in the given order, using mini-batch AdaGrad.

        Returns each parameter's accumulated gradient norm, for use as a model-averaging weight.
        """
        size = len(self.parameters)
        rates = np.where(np.arange(size) < _NUM_WEIGHTS, _MIXER_RATE, _MAP_RATE)
        grad_sq_sum = np.ones(size)
        for logits, gates, prefixes, bits, weight in self._lessons(events, weights):
            *predictions, knots, frac = self._mix(logits, gates, prefixes)
            mixer_error, map_error = weight * (bits - sigmoid(np.array(predictions)))
            weight_indices = np.add.outer(np.arange(0, _NUM_WEIGHTS, _NUM_GATES), gates)
            grad_terms = (
                mixer_error * logits,
                map_error * (1 - frac),
                map_error * frac,
            )
            gradient = np.bincount(
                np.concatenate((weight_indices, knots, knots + 1), axis=None),
                np.concatenate(grad_terms, axis=None),
                size,
            )
            grad_sq_sum += gradient**2
            self.parameters += rates * gradient / np.sqrt(grad_sq_sum)
        return np.sqrt(grad_sq_sum)

    def codes(self, events: np.ndarray) -> np.ndarray:
        """Compute each event's code (its packed, quantized logits)."""
        codes = np.empty(len(events), np.uint64)
        for start in range(0, len(events), _EVENT_BATCH_SIZE):
            batch = slice(start, start + _EVENT_BATCH_SIZE)
            logits, gates, prefixes, bits = self._predictors(
                events[batch], counted=False
            )
            codes[batch] = _quantize_logits(self._mix(logits, gates, prefixes)[1], bits)
        return codes

    @cached_property
    def _cautious_codes(self) -> np.ndarray:
        """Lookup table of shortest-context codes for all byte pairs, plus a final padding entry."""
        pairs = np.arange(1 << 16, dtype=np.uint64)
        return np.pad(
            _quantize_logits(_logits(*self.counters[0][pairs]), _unpack_bits(pairs)[1]),
            (0, 1),
        )

    def code_lengths(self, texts: pa.Array, codes: np.ndarray) -> np.ndarray:
        """Return each text's code length in bits, given its event codes.

        Texts must be normalized with ``spelled`` and are scored independently.
        """
        pairs, offsets = byte_events(texts, history=1)
        padding = -np.diff(offsets) % _BYTES_PER_UPDATE
        chunk_counts = (np.diff(offsets) + padding) // _BYTES_PER_UPDATE
        chunk_offsets = lengths_to_offsets(chunk_counts)
        codes = _slice_padded_chunks(codes, offsets, chunk_offsets, 0)
        pairs = _slice_padded_chunks(pairs.astype(np.int32), offsets, chunk_offsets, -1)
        first_rows = chunk_offsets[np.argsort(-chunk_counts)]
        bits = np.zeros(len(codes))
        weights = np.zeros((2, len(texts), 1), np.float32)
        weights[0] = 1
        for step, num_active in enumerate(
            len(texts) - np.bincount(chunk_counts).cumsum()
        ):
            for start in range(0, num_active, _TEXT_BATCH_SIZE):
                batch = slice(start, min(start + _TEXT_BATCH_SIZE, num_active))
                rows = first_rows[batch] + step
                inputs = np.stack([codes[rows], self._cautious_codes.take(pairs[rows])])
                bits[rows] = _encode_and_update_weights(inputs, weights[:, batch])
        # Subtract the padding in each text's last chunk: every padding bit costs exactly one bit.
        return sums(bits, chunk_offsets) - 8 * padding
