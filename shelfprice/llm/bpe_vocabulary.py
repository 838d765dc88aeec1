"""A byte-level BPE vocabulary for batch encoding of pre-tokens and decoding of token ids."""

import base64
import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfprice.llm.arrays import (
    HashArray,
    binary_array,
    to_byte_buffer,
    list_array,
    list_offsets,
    splitmix64,
)

_UNMERGEABLE = 2**31 - 1
# Vectorised merging is quadratic in pre-token length, so longer pre-tokens use a heap instead.
_MAX_BATCHED_LENGTH = 48


class ByteVocabulary:
    """A mapping from byte strings to merge ranks, which also serve as token ids.

    A pre-token found in the vocabulary is encoded directly. Any other is split into bytes, and the
    lowest-ranked adjacent pair is merged repeatedly, leftmost first, until no merge applies.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs = np.fromiter(merges, np.int64)
        merged_ids = np.fromiter(merges.values(), np.int32)
        self._merges = HashArray(splitmix64(pairs), merged_ids, _UNMERGEABLE)

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteVocabulary":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges[
            splitmix64(left.astype(np.int64) << 32 | right).ravel()
        ].reshape(left.shape)

    def _merge_short(self, pretokens: pa.Array, mask: np.ndarray) -> Iterator[tuple]:
        """Yield row indices and a matrix of their token ids as pre-tokens finish merging.

        Pre-tokens with the same number of symbols are processed as one matrix. Each iteration
        applies one merge per row and carries the merged rows into the next narrower matrix.
        """
        data, offsets = to_byte_buffer(pretokens)
        lengths = np.where(mask, np.diff(offsets), 0)
        max_width = lengths.max(initial=0)
        rows, (ids, ranks) = np.empty(0, np.int64), np.empty(
            (2, 0, max_width), np.int32
        )
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_ids = self._byte_ids[data[offsets[new_rows, None] + np.arange(width)]]
            new_ranks = np.full_like(new_ids, _UNMERGEABLE)
            new_ranks[:, :-1] = self._merged(new_ids[:, :-1], new_ids[:, 1:])
            rows, ids, ranks = map(
                np.concatenate, ((rows, new_rows), (ids, new_ids), (ranks, new_ranks))
            )
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            can_merge = min_ranks != _UNMERGEABLE
            yield rows[~can_merge], ids[~can_merge]
            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            rows, merge_pos = rows[can_merge], merge_pos[can_merge]
            ids, ranks = (
                matrix[keep_mask].reshape(len(rows), width - 1)
                for matrix in (ids, ranks)
            )
            ids[np.arange(len(rows)), merge_pos] = min_ranks[can_merge]
            for pair_pos in (merge_pos - 1, merge_pos):
                in_bounds = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                left = pair_pos[in_bounds]
                ranks[in_bounds, left] = self._merged(
                    ids[in_bounds, left], ids[in_bounds, left + 1]
                )

    def _merge_long(self, pretoken: bytes) -> list[int]:
        size, heap = len(pretoken), []
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def push_candidate(start: int) -> None:
            end = next_pos[next_pos[start]]
            if end <= size and pretoken[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[pretoken[start:end]], start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_pos[start]
            if middle and next_pos[middle] == end:
                next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
                push_candidate(start)
                if start:
                    push_candidate(prev_pos[start])
        return [
            self._ranks[pretoken[pos:end]]
            for pos, end in enumerate(next_pos[:size])
            if end
        ]

    def _encode_each(self, pretokens: pa.Array) -> pa.Array:
        vocab_ids = pc.index_in(pretokens, self._tokens).fill_null(-1).to_numpy()
        is_short = pc.binary_length(pretokens).to_numpy() <= _MAX_BATCHED_LENGTH
        encoded = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0, None])]
        encoded += self._merge_short(pretokens, (vocab_ids < 0) & is_short)
        for row in np.flatnonzero((vocab_ids < 0) & ~is_short):
            encoded.append(
                ([row], np.array([self._merge_long(pretokens[row].as_py())], np.int32))
            )
        id_lists = [
            list_array(ids.ravel(), ids.shape[1] * np.arange(len(ids) + 1))
            for _, ids in encoded
        ]
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.concatenate([rows for rows, _ in encoded]))
        )

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Encode each list of pre-tokens as token ids, merging each distinct pre-token once."""
        distinct = pretokens.flatten().cast(pa.binary()).dictionary_encode()
        id_lists = self._encode_each(distinct.dictionary).take(distinct.indices)
        return list_array(
            id_lists.flatten(), list_offsets(id_lists)[list_offsets(pretokens)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes."""
        data, offsets = to_byte_buffer(self._tokens.take(ids.flatten()))
        return binary_array(data, offsets[list_offsets(ids)])
