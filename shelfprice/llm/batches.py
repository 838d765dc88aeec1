"""Sharded aggregations and lookups between stored text batches and tables of any size.

A model that is too large to broadcast has to be joined, and one join row per n-gram would be many
times larger than the text. Instead, the text is written once as compressed batches. Each batch
sends its distinct keys to their shards, and the responses come back in request order, so they can
omit the keys. The text is then shuffled only once, to join it with the responses.

Both steps can run in sequential slices, with shuffle files released in between. Using more slices
reduces disk usage but reads the batches more often. It does not affect the results.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelfprice.llm import shards
from shelfprice.llm.arrays import HashGroups
from shelfprice.llm.packing import pack_batch, unpack, unpack_batch
from shelfprice.llm.shards import (
    ANSWERED,
    ASKED,
    PIECE_SCHEMA,
    STORED,
    Columns,
    RecordLayout,
    Route,
    Tally,
)
from shelfprice.llm.tasks import (
    map_partitions,
    release_arrow_memory,
    releasing_shuffles,
    resize_batches,
)
from shelfprice.sources.folders import ScratchFolder
from shelfprice.workspace import new_scratch_path, get_scratch_root, scratch_scope

BATCH_BYTES = 6 << 20
SHARD_RECORDS = 1 << 20
# Stored batches are split into this many ``lot`` partitions, divided evenly among the slices.
MAX_SLICES = 6
# Target minimum number of batches per core in each slice.
_BATCHES_PER_CORE = 5
# Number of batches that hold about as much text as a typical input split.
_BATCHES_PER_SCAN = 48
# The values are large and already compressed.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


class Spool:
    """Temporary storage for serialised pieces in a dedicated scratch folder, removed after use."""

    def __init__(
        self, spark: SparkSession, label: str, columns: str = PIECE_SCHEMA
    ) -> None:
        self.spark, self._columns = spark, columns
        self.folder = ScratchFolder(spark, get_scratch_root(spark), label)

    def add(self, pieces: DataFrame, *partition_by: str) -> "Spool":
        """Materialise ``pieces`` and append them to the spool."""
        writer = (
            pieces.write.mode("append")
            .options(**_PLAIN_PARQUET_OPTIONS)
            .partitionBy(*partition_by)
        )
        with releasing_shuffles(self.spark):
            writer.parquet(self.folder.path)
        return self

    def part(self, number: int) -> DataFrame:
        """Read the shard output stored in the given ``part`` partition."""
        return self.read().filter(col("part") == number)

    def remove_part(self, number: int) -> None:
        """Delete the given ``part`` partition to free disk space."""
        self.folder.remove_entry(f"part={number}")

    def read(self) -> DataFrame:
        """Read the pieces currently in the spool."""
        return self.spark.read.schema(self._columns).parquet(self.folder.path)


def _sizes(pieces: DataFrame) -> tuple[int, int]:
    """Return the number of pieces and their total size in records or bytes."""
    return tuple(pieces.agg(F.count("*"), expr("coalesce(sum(n), 0)")).first())


def map_pieces(
    pieces: DataFrame, func: Callable[[int, bytes], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each piece's ``source`` and ``data``, and return the resulting rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, data in zip(batch["source"].to_pylist(), batch["data"]):
                yield from func(source, memoryview(data.as_buffer())).to_batches()

    return map_partitions(pieces.select("source", "data"), process_partition, schema)


@dataclass(frozen=True)
class Table:
    """Keyed records stored in pieces no larger than a shard. Values with equal keys are summed."""

    pieces: DataFrame
    layout: RecordLayout

    @classmethod
    def of(
        cls,
        df: DataFrame,
        to_records: Callable[[pa.RecordBatch], Columns],
        layout: RecordLayout,
    ) -> "Table":
        """Build a stored table by applying ``to_records`` to each batch of ``df``."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_id, batch in _assign_batch_ids(
                resize_batches(batches, BATCH_BYTES)
            ):
                yield from shards.kept(0, batch_id, to_records(batch)).to_batches()

        spool = Spool(df.sparkSession, "table").add(
            map_partitions(df, pack_partition, PIECE_SCHEMA)
        )
        return cls(spool.read(), layout)


def _assign_batch_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign batch ids that are unique across tasks and evenly distributed over slices."""
    return enumerate(batches, TaskContext.get().partitionId() * (2**24 + 1))


def _tally_slice(
    records: Columns, layout: RecordLayout, number: int, n_slices: int
) -> Tally:
    hashes = layout.hashing(records[: layout.keys])
    indices = (
        np.flatnonzero(shards.assign_shards(hashes, n_slices) == number)
        if n_slices > 1
        else None
    )
    return Tally.of(records, layout, HashGroups(hashes, indices))


@dataclass(frozen=True)
class Batches:
    """A collection of ``count`` stored record batches, with an original total of ``size`` bytes.

    The ``bytes_per_key`` argument estimates the number of input bytes per distinct key in a batch.
    It only affects the number of shards.
    """

    _spool: Spool
    count: int
    size: int

    @staticmethod
    def _new_spool(spark: SparkSession) -> Spool:
        return Spool(spark, "batches", f"{PIECE_SCHEMA}, lot long")

    @classmethod
    def of(
        cls,
        df: DataFrame,
        preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
        scale: float = 1,
    ) -> "Batches":
        """Store ``df`` in batches of ``scale * BATCH_BYTES``, measured on its first column."""
        batch_bytes = math.ceil(scale * BATCH_BYTES)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_id, batch in _assign_batch_ids(
                resize_batches(batches, batch_bytes)
            ):
                data = [pack_batch(preprocess(batch))]
                yield from shards.pieces(
                    STORED, batch_id, batch_id, batch.nbytes, data
                ).to_batches()

        packed = map_partitions(df, pack_partition, PIECE_SCHEMA).withColumn(
            "lot", col("target") % MAX_SLICES
        )
        spool = cls._new_spool(df.sparkSession).add(packed, "lot")
        return cls(spool, *_sizes(spool.read()))

    def _slices(self, requested: int) -> int:
        n_cores = self._spool.spark.sparkContext.defaultParallelism
        target = min(
            max(requested, 1),
            1 + self.count // (_BATCHES_PER_CORE * n_cores),
            MAX_SLICES,
        )
        return next(
            n_slices
            for n_slices in itertools.count(target)
            if MAX_SLICES % n_slices == 0
        )

    def scan(
        self,
        func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each coalesced partition, so it can aggregate across many batches."""

        def scan_partition(
            pieces: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches = (
                unpack_batch(data.as_buffer())
                for packed in pieces
                for data in packed["data"]
            )
            for table in func(batches):
                yield from table.to_batches()

        n_cores = self._spool.spark.sparkContext.defaultParallelism
        n_tasks = n_cores * (1 + self.count // (n_cores * _BATCHES_PER_SCAN))
        return map_partitions(
            self._spool.read().select("data").coalesce(n_tasks), scan_partition, schema
        )

    def _dealt(
        self, route: Route, part: int, aggregate: Callable[[pa.RecordBatch], Tally]
    ) -> DataFrame:
        def shard_batch(number: int, data: bytes) -> pa.Table:
            return route.deal(part, number, aggregate(unpack_batch(data)))

        return map_pieces(self._spool.read(), shard_batch, PIECE_SCHEMA)

    def gather(
        self,
        to_records: Callable[[pa.RecordBatch], Columns],
        layout: RecordLayout,
        bytes_per_key: float,
        reducer: Callable[[list[bytes]], Columns] | None = None,
    ) -> Table:
        """Reduce all batches' records to one piece per shard. The default reducer sums by key."""

        def sum_by_key(data: list[bytes]) -> Columns:
            totals = shards.merge_tallies(data, layout)
            return [*totals.keys, *totals.sums]

        route = Route.of(1 + int(self.size / bytes_per_key / SHARD_RECORDS), self.count)
        sharded = self._dealt(
            route, STORED, lambda batch: Tally.of(to_records(batch), layout)
        )
        spool = Spool(self._spool.spark, "table").add(
            route.reduce(sharded, layout, reducer or sum_by_key)
        )
        return Table(spool.read(), layout)

    def ask(
        self,
        to_records: Callable[[pa.RecordBatch], Columns],
        layout: RecordLayout,
        bytes_per_key: float,
        respond: Callable[[Tally, Tally, range], Sequence[Columns]],
        table: Table | None = None,
        n_slices: int = 1,
    ) -> Spool:
        """Send each batch's records to the shards as requests, and store the output of ``respond``.

        Each shard sees the sums over all batches and its part of ``table``. See ``Route.answer``.
        """
        spark, n_slices = self._spool.spark, self._slices(n_slices)
        n_pieces, n_records = _sizes(table.pieces) if table else (0, 0)
        shards_per_slice = 1 + int(
            (self.size / bytes_per_key + n_records) / SHARD_RECORDS / n_slices
        )
        route = Route.of(shards_per_slice * n_slices, max(self.count, n_pieces))
        table_layout = table.layout if table else layout
        responses = Spool(spark, "answers")
        for slice_id in range(n_slices):

            def shard_table_piece(source: int, data: bytes) -> pa.Table:
                return route.deal(
                    STORED,
                    source,
                    _tally_slice(unpack([data])[0], table_layout, slice_id, n_slices),
                )

            requests = self._dealt(
                route,
                ASKED,
                lambda batch: _tally_slice(
                    to_records(batch), layout, slice_id, n_slices
                ),
            )
            stored = (
                map_pieces(table.pieces, shard_table_piece, PIECE_SCHEMA)
                if table
                else requests.limit(0)
            )
            with scratch_scope(spark):
                responses.add(
                    route.answer(requests, layout, stored, table_layout, respond),
                    "part",
                )
        return responses

    def _met(
        self, responses: Sequence[Spool], func: Callable[..., pa.Table], schema: str
    ) -> Iterator[DataFrame]:
        """Yield one DataFrame per slice, applying ``func`` to each batch's id, rows and responses.

        The caller must materialise each slice before advancing, which deletes that slice's inputs.
        """
        n_responses = len(responses)
        n_slices = self._slices(MAX_SLICES)

        def process_group(group: pa.Table) -> pa.Table:
            (data,), (batch_id,) = shards.get_part(group, STORED)
            batch_responses = [
                unpack(shards.get_part(group, part)[0])[0]
                for part in range(n_responses)
            ]
            release_arrow_memory()
            return func(batch_id, unpack_batch(data), *batch_responses)

        for partition_ids in (
            range(slice_id, MAX_SLICES, n_slices) for slice_id in range(n_slices)
        ):
            slice_df = (
                self._spool.read().filter(col("lot").isin(*partition_ids)).drop("lot")
            )
            is_slice_response = (col("part") == ANSWERED) & (
                col("target") % MAX_SLICES
            ).isin(*partition_ids)
            for part, spool in enumerate(responses):
                slice_df = slice_df.unionByName(
                    spool.read().filter(is_slice_response).withColumn("part", lit(part))
                )
            yield slice_df.groupBy("target").applyInArrow(process_group, schema)
            for partition_id in partition_ids:
                self._spool.folder.remove_entry(f"lot={partition_id}")
        for spool in (self._spool, *responses):
            spool.folder.remove()

    def finish(
        self, responses: Sequence[Spool], func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each batch, store the result, and delete the batches and responses.

        ``func`` receives the batch followed by one matrix per spool in ``responses``. Each matrix
        has one column per distinct key that the batch requested, ordered by key hash.
        """
        spark = self._spool.spark
        path = new_scratch_path(spark, "finished")
        for slice_df in self._met(responses, lambda _, *args: func(*args), schema):
            with releasing_shuffles(spark):
                slice_df.write.mode("append").parquet(path)
        return spark.read.schema(schema).parquet(path)

    def rewrite(
        self, responses: Sequence[Spool], func: Callable[..., pa.RecordBatch]
    ) -> "Batches":
        """Like ``finish``, but transform each batch into a new stored batch."""

        def repack(number: int, *args) -> pa.Table:
            return shards.pieces(STORED, number, number, 0, [pack_batch(func(*args))])

        spool = self._new_spool(self._spool.spark)
        for slice_df in self._met(responses, repack, PIECE_SCHEMA):
            spool.add(slice_df.withColumn("lot", col("target") % MAX_SLICES), "lot")
        return Batches(spool, self.count, self.size)

    def remove(self) -> None:
        """Delete the stored batches. Use this when ``finish`` will not be called."""
        self._spool.folder.remove()
