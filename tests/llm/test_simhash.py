"""Tests for SimHash fingerprints and near-duplicate grouping against brute-force references."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from shelfprice.llm import simhash
from tests.chains import create_df
from tests.llm.corpora import TextGenerator, create_documents_df, with_edge_case_rows
from tests.support import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(rows: list[tuple], radius: int = 3) -> list[int]:
    bits = np.array([fingerprint for _, fingerprint in rows], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = np.array([10**9 if doc_id is None else doc_id for doc_id, _ in rows])
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, 10**9).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def test_fingerprints_and_components_match_reference(spark):
    generator = TextGenerator(2)
    base = generator.prose(900)
    texts = [
        base,
        base.upper(),
        f"{base} more",
        "two words",
        "TWO\twords",
        "ÉA b",
        "éA b",
    ]
    rows = with_edge_case_rows(
        [*texts, "a b c d", generator.prose(200_000), generator.prose(40)]
    )
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = [
        (n, f"{bits:016x}", label)
        for (n, bits), label in zip(fingerprints, reference_components(fingerprints))
    ]
    assert [label for _, _, label in expected[:7]] == [0, 0, 0, 3, 3, 5, 6]
    assert_same_rows(
        simhash.find_near_duplicates(create_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize("radius", [0, 3])
def test_small_tiles_and_many_buckets_preserve_connected_components(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "_LINKS_PER_TASK", 700)
    rng, fingerprints = random.Random(3), []
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(rng.randrange(20)):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            )
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for _ in range(400)
    ]
    rows = list(zip(rng.sample(range(5000), len(fingerprints)), fingerprints))
    signed_rows = [(doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in rows]
    components_df = simhash.group_fingerprints(
        create_df(spark, {"doc_id": "bigint", "bits": "bigint"}, signed_rows), radius, 8
    )
    expected = zip([doc_id for doc_id, _ in rows], reference_components(rows, radius))
    assert_same_rows(components_df.select("doc_id", "component_id"), expected)


def test_prunes_tile_pairs_with_distant_popcounts(spark):
    fingerprints_df = spark.range(4000).select(xxhash64("id").alias("bits"))
    pairs = simhash.build_tile_pairs(fingerprints_df, radius=3, tile_rows=50).collect()
    popcounts = [
        [np.bitwise_count(np.array(tile).view(np.uint64)) for tile in pair]
        for pair in pairs
    ]
    assert max(int(right.min()) - int(left.max()) for left, right in popcounts) <= 4
    assert sum(len(left) * len(right) for left, right in pairs) < 0.4 * 4000**2 / 2


def test_deduplication_keeps_one_row_per_component(spark):
    first, second, third = (TextGenerator(seed).prose(500) for seed in range(3))
    rows = [
        (5, first),
        (None, first),
        *[(n, first) for n in range(6, 300)],
        (1, second),
        (1, second),
    ]
    docs_df = create_documents_df(spark, [*rows, (None, third), (400, None), (401, "")])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df["doc_id", "text"],
        [(5, first), (1, second), (None, third), (400, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).collect() == []
