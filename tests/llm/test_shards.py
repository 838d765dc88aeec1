"""Tests for column packing and batched shard lookups, both direct and through relays."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfprice.llm import shards
from shelfprice.llm.arrays import HashGroups, sums
from shelfprice.llm.batches import Batches
from shelfprice.llm.packing import pack, unpack
from shelfprice.llm.shards import RecordLayout, Route
from shelfprice.llm.words import Spans
from shelfprice.workspace import get_scratch_root
from tests.llm.corpora import TextGenerator, create_documents_df


def test_packing_round_trips_and_compresses_small_integers():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 500, 20_000])
    hashes = rng.integers(2**64, size=20_000, dtype=np.uint64)
    small_ints = [
        rng.geometric(0.9, 20_000).astype(np.uint64),
        np.zeros(20_000, np.uint64),
    ]
    for columns in (
        [hashes, *small_ints],
        [np.sort(hashes), *small_ints],
        small_ints[1:],
    ):
        unpacked, unpacked_offsets = unpack(chunks := pack(columns, offsets))
        assert np.array_equal(unpacked, columns) and np.array_equal(
            unpacked_offsets, offsets
        )
        assert sum(map(len, chunks)) < 8.5 * 20_000


def test_hash_grouping_is_stable_when_only_low_bits_differ():
    groups = HashGroups(np.uint64([3, 2**63, 1, 3, 2, 1, 3]))
    assert groups.order.tolist() == [2, 5, 4, 0, 3, 6, 1]
    assert groups.inverse.tolist() == [2, 3, 0, 2, 1, 0, 2]
    assert groups.leaders(np.array([0, 0, 1, 1, 1, 1, 1])).tolist() == [
        0,
        1,
        2,
        3,
        4,
        2,
        3,
    ]


def test_word_hash_depends_on_every_byte_and_length():
    words = {
        "a" * n + char + "a" * m
        for n in range(30)
        for m in range(30)
        for char in "ab\0"
    }
    hashes = Spans.of(pa.array([" ".join(words), "", "\t".join(words)])).hashes.reshape(
        2, -1
    )
    assert len(set(hashes[0])) == len(words) and np.array_equal(*hashes)


def test_stride_scales_with_sender_count_to_bound_fan_in():
    for num_senders in (1, 512, 513, 10**4, 10**8):
        assert num_senders / Route.of(num_senders, num_senders).stride <= shards.FAN_IN


def test_relays_bound_group_size_and_preserve_counts(spark, small_batches, monkeypatch):
    max_group_sizes = []
    original_in_groups = shards._in_groups

    def in_groups_spy(df, keys, func):
        group_sizes_df = (
            df.filter(col("part") != shards.ANSWERED).groupBy(*keys, "part").count()
        )
        max_group_sizes.append(group_sizes_df.agg(F.max("count")).first()[0])
        return original_in_groups(df, keys, func)

    def count_words(batch):
        return np.unique(Spans.of(batch["text"]).hashes, return_counts=True)

    def respond(request, stored, _):
        return [[request.sums[0] + stored.find(request.hashes)[0]]]

    def sum_counts_per_doc(batch, counts):
        words = Spans.of(batch["text"])
        totals = sums(
            counts[0].view(np.int64)[HashGroups(words.hashes).inverse], words.offsets
        )
        return pa.table({"doc_id": batch["doc_id"], "total": totals})

    monkeypatch.setattr(shards, "FAN_IN", 4)
    monkeypatch.setattr(shards, "_in_groups", in_groups_spy)
    generator = TextGenerator(1)
    scratch_dir = Path(get_scratch_root(spark))
    texts = [f"hot {generator.prose(250)}" for _ in range(60)]
    existing_paths = set(scratch_dir.iterdir())
    batches = Batches.of(
        create_documents_df(spark, enumerate(texts)).select("text", "doc_id")
    )
    responses = batches.ask(
        count_words,
        RecordLayout(),
        7,
        respond,
        batches.gather(count_words, RecordLayout(), 7),
    )
    totals_df = batches.finish(
        [responses], sum_counts_per_doc, "doc_id long, total long"
    )
    counts = Counter(" ".join(texts).split())
    assert sorted(totals_df.collect()) == [
        (n, 2 * sum(map(counts.get, text.split()))) for n, text in enumerate(texts)
    ]
    assert batches.count > 40 and max(max_group_sizes) <= 3 * 4
    leftover_prefixes = {
        path.name.split("-")[0] for path in set(scratch_dir.iterdir()) - existing_paths
    }
    assert leftover_prefixes <= {"code", "table", "finished"}
