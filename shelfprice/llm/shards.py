"""Skew-resistant aggregation of keyed counts by hash shard, shuffled as packed blocks (pieces).

Each sender sorts its records by hash, pre-aggregates them by key and emits one piece per shard, so
even a hot key is shuffled only once per sender. When there are too many senders for one group,
intermediate relays first merge the pieces of sender subsets (the ``crew`` column), as in a tree
aggregation, and responses return along the same path. This keeps both the pieces a group receives
from senders and the pieces a sender emits to roughly ``FAN_IN`` at most.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from shelfprice.llm.arrays import (
    HashGroups,
    splitmix64,
    lengths_to_offsets,
    run_offsets,
)
from shelfprice.llm.packing import pack, unpack
from shelfprice.llm.tasks import release_arrow_memory
from shelfprice.workspace import materialize

FAN_IN = 1 << 9
PIECE_SCHEMA = "part long, target long, source long, n long, data binary"
# ``part`` tags for requests, stored records and responses. Shard outputs are numbered from 0.
ASKED, STORED, ANSWERED = -1, -2, -3

Columns = Sequence[np.ndarray]


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a shard id, preserving sort order."""
    return ((hashes >> 32) * n_shards >> 32).view(np.int64)


def key_hashes(keys: Columns) -> np.ndarray:
    """Hash each key. A single-column key is assumed to be a hash already."""
    hashes = keys[0]
    for column in keys[1:]:
        hashes = hashes * 0xD1342543DE82EF95 + column
    return splitmix64(hashes) if len(keys) > 1 else hashes


class RecordLayout(NamedTuple):
    """Layout of uint64 records: ``keys`` key columns followed by ``sums`` additive columns."""

    keys: int = 1
    sums: int = 1
    hashing: Callable[[Columns], np.ndarray] = key_hashes


class Tally(NamedTuple):
    """Distinct keys and their sums, sorted by key hash."""

    hashes: np.ndarray
    keys: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def of(
        cls, records: Columns, layout: RecordLayout, runs: HashGroups | None = None
    ) -> "Tally":
        """Sum records by key. If ``runs`` is given, include only the records it covers."""
        runs = runs or HashGroups(layout.hashing(records[: layout.keys]))
        prefix_sums = (
            lengths_to_offsets(column.take(runs.order))
            for column in records[layout.keys :]
        )
        sums = [np.diff(prefix_sum[runs.offsets]) for prefix_sum in prefix_sums]
        return cls(
            runs.hashes, [key.take(runs.firsts) for key in records[: layout.keys]], sums
        )

    def find(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Look up the sums for distinct, sorted hashes, returning 0 for missing ones."""
        positions = hashes.searchsorted(self.hashes)
        positions = positions[positions < len(hashes)]
        matches = np.flatnonzero(hashes[positions] == self.hashes[: len(positions)])
        result = np.zeros((len(self.sums), len(hashes)), np.int64)
        for row, sums in zip(result, self.sums):
            row[positions[matches]] = sums[matches]
        return list(result)


def pieces(
    part: int, targets: np.ndarray, source: int, sizes: np.ndarray, data: list
) -> pa.Table:
    """Build a ``PIECE_SCHEMA`` table for one source."""
    metadata = {"part": part, "target": targets, "source": source, "n": sizes}
    columns = {
        name: np.full(len(data), value, np.int64) for name, value in metadata.items()
    }
    return pa.table(columns | {"data": pa.array(data, pa.binary())})


def kept(part: int, shard: int, records: Columns) -> pa.Table:
    """Pack a shard's output records into one piece, or return an empty table if there are none."""
    offsets = np.unique([0, len(records[0])])
    return pieces(part, shard, shard, np.diff(offsets), pack(records, offsets))


def get_part(group: pa.Table, part: int) -> tuple[list[bytes], np.ndarray]:
    """Return the payloads and sources of a group's pieces tagged ``part``, sorted by source."""
    indices = np.flatnonzero(pc.equal(group["part"], part).to_numpy())
    indices = indices[np.argsort(group["source"].to_numpy()[indices])]
    data = [memoryview(group["data"][i].as_buffer()) for i in indices]
    return data, group["source"].to_numpy()[indices]


def merge_tallies(data: Sequence[bytes], layout: RecordLayout) -> Tally:
    """Unpack pieces and sum their records by key."""
    return Tally.of(unpack(data, layout.keys + layout.sums)[0], layout)


def _answer_lookups(
    group: pa.Table, layout: RecordLayout, lookup_fn: Callable[[Tally], Columns]
) -> pa.Table:
    """Return one response piece per request piece, looking up each distinct key once."""
    data, requesters = get_part(group, ASKED)
    records, offsets = unpack(data, layout.keys + layout.sums)
    runs = HashGroups(layout.hashing(records[: layout.keys]))
    responses = [
        column.take(runs.inverse)
        for column in lookup_fn(Tally.of(records, layout, runs))
    ]
    source = group["target"][0].as_py()
    return pieces(
        ANSWERED, requesters, source, np.diff(offsets), pack(responses, offsets)
    )


def _in_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    def process_group(group: pa.Table) -> pa.Table:
        release_arrow_memory()
        return work(group)

    return rows.groupBy(*keys).applyInArrow(process_group, PIECE_SCHEMA)


@dataclass(frozen=True)
class Route:
    """A shuffle plan for ``shards`` shards, where a piece's ``target`` spans ``stride`` shards."""

    shards: int
    stride: int

    @classmethod
    def of(cls, n_shards: int, n_senders: int) -> "Route":
        """Create a route that limits each group to roughly ``FAN_IN`` senders."""
        return cls(
            n_shards, max((1 << max(n_senders - 1, 0).bit_length()) // FAN_IN, 1)
        )

    def deal(self, part: int, source: int, tally: Tally) -> pa.Table:
        """Partition a sender's records into one piece per target."""
        targets = assign_shards(tally.hashes, self.shards) // self.stride
        offsets = run_offsets(targets)
        data = pack([*tally.keys, *tally.sums], offsets)
        return pieces(part, targets[offsets[:-1]], source, np.diff(offsets), data)

    def _crewed(self, pieces_df: DataFrame) -> DataFrame:
        return pieces_df.withColumn("crew", pmod(xxhash64("source"), lit(self.stride)))

    def _relayed(
        self, pieces_df: DataFrame, part: int, layout: RecordLayout
    ) -> tuple["Route", DataFrame]:
        """Run one tree aggregation level and return the next route and its repartitioned pieces."""
        next_route = Route.of(self.shards, self.stride)

        def merge_pieces(group: pa.Table) -> pa.Table:
            tally = merge_tallies(get_part(group, part)[0], layout)
            return next_route.deal(part, group["crew"][0].as_py(), tally)

        return next_route, _in_groups(
            self._crewed(pieces_df), ["target", "crew"], merge_pieces
        )

    def _arrived(self, pieces_df: DataFrame, layout: RecordLayout) -> DataFrame:
        route = self
        while route.stride > 1:
            route, pieces_df = route._relayed(pieces_df, STORED, layout)
        return pieces_df

    def reduce(
        self,
        pieces_df: DataFrame,
        layout: RecordLayout,
        reduce_fn: Callable[[list[bytes]], Columns],
    ) -> DataFrame:
        """Apply ``reduce_fn`` to each shard's ``STORED`` pieces and return the output as part 0."""

        def reduce_shard(group: pa.Table) -> pa.Table:
            return kept(
                0, group["target"][0].as_py(), reduce_fn(get_part(group, STORED)[0])
            )

        return _in_groups(self._arrived(pieces_df, layout), ["target"], reduce_shard)

    def answer(
        self,
        requests: DataFrame,
        layout: RecordLayout,
        stored: DataFrame,
        stored_layout: RecordLayout,
        handler: Callable[[Tally, Tally, range], Sequence[Columns]],
    ) -> DataFrame:
        """Serve lookups, returning ``ANSWERED`` pieces for the requesters and any shard outputs.

        ``handler`` receives a shard's requests, its stored records and a range of ids unique to
        that shard. It returns the response columns, followed by any output records.
        """

        def process_shard(group: pa.Table) -> pa.Table:
            shard, results = group["target"][0].as_py(), []
            lookup_table = merge_tallies(get_part(group, STORED)[0], stored_layout)

            def look_up(queries: Tally) -> Columns:
                responses, *outputs = handler(
                    queries, lookup_table, range(shard, 2**62, self.shards)
                )
                results.extend(
                    kept(part, shard, records) for part, records in enumerate(outputs)
                )
                return responses

            return pa.concat_tables([_answer_lookups(group, layout, look_up), *results])

        stored = self._arrived(stored, stored_layout)
        return self._round_trip(
            requests,
            layout,
            lambda routed: _in_groups(routed.union(stored), ["target"], process_shard),
        )

    def _round_trip(
        self,
        requests: DataFrame,
        layout: RecordLayout,
        shard_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if self.stride == 1:
            return shard_fn(requests)
        next_route, forwarded = self._relayed(requests, ASKED, layout)
        results = materialize(
            next_route._round_trip(forwarded, layout, shard_fn), "relayed"
        )
        relay_target = expr(f"source DIV {self.stride // next_route.stride}")
        is_response = col("part") == ANSWERED
        responses = results.filter(is_response).withColumns(
            {"crew": col("target"), "target": relay_target}
        )

        def fan_out_responses(group: pa.Table) -> pa.Table:
            return _answer_lookups(
                group, layout, lambda _: unpack(get_part(group, ANSWERED)[0])[0]
            )

        combined = self._crewed(requests).unionByName(responses)
        return _in_groups(combined, ["target", "crew"], fan_out_responses).union(
            results.filter(~is_response)
        )
