"""Exact and near-duplicate detection, so that a model can count each text once.

MinHash LSH over word bigrams generates candidate pairs, which are verified by Jaccard similarity.
Candidate generation shuffles only keys and bands. Texts without duplicates avoid the shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from shelfprice.llm.arrays import run_start_mask, list_array, splitmix64
from shelfprice.llm.documents import text_or_empty
from shelfprice.llm.tasks import make_batch_udf, settle
from shelfprice.llm.words import Spans
from shelfprice.operators.joins import skew_safe_join

MIN_SIMILARITY = 0.5
_BANDS, _HASHES_PER_BAND = 24, 3
_BLOOM_FILTER_SIZE = 1 << 20


def text_key(*columns: str) -> Column:
    """Hash ``text`` and the given columns into a 128-bit ``key`` for exact deduplication."""
    values = [text_or_empty(name) for name in (*columns, "text")]
    return concat_ws(
        "-", *[F.hex(xxhash64(lit(seed), *values)) for seed in (0, 1)]
    ).alias("key")


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose column ``name`` may match ``lookup_df`` and rows that cannot.

    Uses a fixed-size Bloom filter, so ``df`` is not shuffled and the broadcast size is bounded.
    The false positive rate grows with the size of ``lookup_df``.
    """
    bucket = pmod(xxhash64(name), lit(_BLOOM_FILTER_SIZE))
    bits = " | ".join(
        f"shiftleft(1L, int(xxhash64({name}) >> {shift} & 63))" for shift in (30, 36)
    )
    bloom = lookup_df.groupBy(bucket.alias("_cell")).agg(
        expr(f"bit_or({bits}) AS _known")
    )
    joined = df.join(broadcast(bloom), bucket == col("_cell"), "left")
    may_match = expr(f"(coalesce(_known, 0) & ({bits})) = ({bits})")
    return tuple(
        joined.filter(cond).drop("_cell", "_known") for cond in (may_match, ~may_match)
    )


def find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return each ``key`` that appears in more than one row."""
    return keys.groupBy("key").count().filter("count > 1").select("key")


def deduplicate_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``texts`` by ``key``, given a narrow table with the same multiset of keys."""
    candidates, unique = split_by_bloom_filter(texts, find_duplicate_keys(keys), "key")
    return unique.unionByName(candidates.dropDuplicates(["key"]))


def _hash_bigrams(words: Spans) -> np.ndarray:
    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[words.offsets[:-1][words.counts > 0]] = 0
    return splitmix64(3 * prev_hashes + words.hashes)


def _bands(texts: pa.Array) -> pa.Array:
    words = Spans.of(texts)
    bigrams = _hash_bigrams(words)
    non_empty = np.flatnonzero(words.counts)
    minhashes = np.empty((_HASHES_PER_BAND * _BANDS, len(non_empty)), np.uint64)
    starts = words.offsets[non_empty]
    for row in minhashes:
        bigrams *= 0xD1342543DE82EF95
        np.minimum.reduceat(bigrams, starts, out=row)
    bands = np.zeros((len(texts), _BANDS), np.uint64)
    bands[non_empty] = minhashes.reshape(_HASHES_PER_BAND, _BANDS, -1).sum(axis=0).T
    return list_array(bands.ravel().view(np.int64), _BANDS * np.arange(len(texts) + 1))


def _jaccard_similarities(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Compute the word-bigram Jaccard similarity of each pair. Two texts with no words score 1."""

    def build_bigram_sets(words: Spans) -> list[np.ndarray]:
        sorted_bigrams = map(
            np.sort, np.split(_hash_bigrams(words), words.offsets[1:-1])
        )
        return [bigrams[run_start_mask(bigrams)] for bigrams in sorted_bigrams]

    def jaccard(left: np.ndarray, right: np.ndarray) -> float:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        union_size = len(left) + len(right) - intersection_size
        return intersection_size / union_size if union_size else 1.0

    scores = map(
        jaccard, build_bigram_sets(Spans.of(texts)), build_bigram_sets(Spans.of(others))
    )
    return pa.array(scores, pa.float64())


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each ``id`` with the lowest ID (``first``) in each of its LSH buckets, except itself."""
    bands = signatures.select("id", "lang", explode("bands").alias("band"))
    bands = bands.select("id", xxhash64("band", "lang").alias("band"))
    id_ranges = bands.groupBy("band").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    shared = settle(id_ranges.filter("first < last").drop("last"), "shared-bands")
    pairs = skew_safe_join(
        split_by_bloom_filter(bands, shared, "band")[0], shared, ["band"], "inner"
    )
    return settle(
        pairs.filter("id != first").select("id", "first").distinct(), "suspects"
    )


def mark_originals(texts: DataFrame) -> DataFrame:
    """Return distinct (``key``, ``text``, ``lang``) rows with an ``original`` flag.

    Each text is compared with one other text per band, so the cost is linear in the size of a
    duplicate cluster. If any comparison reaches ``MIN_SIMILARITY``, the text is a near-duplicate
    and ``original`` is false.
    """
    bands_udf = make_batch_udf(texts.sparkSession, _bands, "array<long>", 1 << 19)
    jaccard_udf = make_batch_udf(texts.sparkSession, _jaccard_similarities, "double")
    texts = texts.select("key", "text", "lang", xxhash64("key").alias("id"))
    signatures = settle(
        texts.withColumn("bands", bands_udf("text")).drop("text"), "bands"
    )
    candidate_pairs = _find_candidate_pairs(signatures)
    candidate_ids = candidate_pairs.selectExpr("explode(array(id, first)) AS id")
    candidate_ids = candidate_ids.union(
        find_duplicate_keys(signatures).select(xxhash64("key"))
    )
    candidates, unique = split_by_bloom_filter(
        texts, settle(candidate_ids.distinct(), "involved"), "id"
    )
    candidates = settle(candidates.dropDuplicates(["key"]), "copied-texts")

    others = candidates.selectExpr("id AS first", "text AS other")
    pairs = skew_safe_join(
        candidate_pairs.join(candidates, "id"), others, ["first"], "inner"
    )
    duplicates = (
        pairs.filter(jaccard_udf("text", "other") >= MIN_SIMILARITY)
        .select("key")
        .distinct()
    )
    duplicates = settle(duplicates, "copies").withColumn("original", lit(False))
    flagged = unique.unionByName(
        candidates.join(duplicates, "key", "left"), allowMissingColumns=True
    )
    return flagged.fillna(True, ["original"]).drop("id")
