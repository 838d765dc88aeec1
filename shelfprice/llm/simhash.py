"""SimHash near-duplicate detection with an exact, tiled Hamming distance search.

Fingerprints are ordered by popcount and split into tiles. Each pair of tiles is compared
exhaustively with XOR and popcount, unless their popcounts alone differ by more than the radius. To
keep the number of tile pairs linear in the corpus size, tiles are built within buckets. Bucketing
misses no matches, because fingerprints within the radius agree on some blocks of their bits (Manku
et al., "Detecting Near-Duplicates for Web Crawling", WWW 2007).
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from shelfprice.llm.arrays import list_array, lengths_to_offsets, expand_ranges, sums
from shelfprice.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    text_or_empty,
    join_findings,
)
from shelfprice.llm.tasks import make_batch_udf, map_batches, map_partitions
from shelfprice.llm.words import Words, xxh64
from shelfprice.operators.components import find_component_roots
from shelfprice.operators.joins import skew_safe_join
from shelfprice.workspace import materialize

_TILES_PER_BUCKET = 8
_LINKS_PER_TASK = 1_000_000


def _build_shingles(words: Words, width: int) -> tuple[pa.Array, np.ndarray]:
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    widths = np.repeat(np.minimum(words.counts, width), counts)
    tokens = words.vocabulary.take(
        words.ids[expand_ranges(expand_ranges(words.offsets[:-1], counts), widths)]
    )
    return pc.binary_join(
        list_array(tokens, lengths_to_offsets(widths)), " "
    ), lengths_to_offsets(counts)


def _compute_simhash(texts: pa.Array, shingle_words: int) -> pa.Array:
    shingles, offsets = _build_shingles(Words.of(pc.ascii_lower(texts)), shingle_words)
    hash_bytes = xxh64(shingles).view(np.uint8).reshape(-1, 8).T.copy()
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = sums((hash_bytes[bit // 8] >> bit % 8) & 1, offsets)
        fingerprints |= (2 * votes > np.diff(offsets)).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = make_batch_udf(
        docs.sparkSession, lambda texts: _compute_simhash(texts, shingle_words), "long"
    )
    return docs.select(*identity_columns(), simhash_udf(text_or_empty()).alias("bits"))


def _block_masks(radius: int, n_buckets: int) -> list[int]:
    """Return bit masks wide enough to populate ``n_buckets`` buckets.

    Fingerprints within ``radius`` of each other are equal under at least one mask.
    """
    if n_buckets == 1 or radius >= 32:
        return [0]
    blocks_per_mask = next(
        (n for n in (1, 2) if 2 ** (64 * n // (radius + n)) >= n_buckets), 3
    )
    n_blocks = radius + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(first, 64, n_blocks)) for first in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_tile_pairs(distinct: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return candidate tile pairs as columns ``one`` and ``other``, each an array of ``bits``."""
    n_buckets = max(1, math.ceil(distinct.count() / (_TILES_PER_BUCKET * tile_rows)))
    bucket_ids = [
        pmod(xxhash64(col("bits").bitwiseAND(mask)), lit(n_buckets)) + i * n_buckets
        for i, mask in enumerate(_block_masks(radius, n_buckets))
    ]
    bucketed = distinct.select(
        "bits",
        bit_count("bits").alias("ones"),
        explode(array(*bucket_ids)).alias("bucket"),
    )
    # Derive positions from a histogram (at most 65 rows per bucket) to avoid sorting a hot bucket.
    popcount_window = Window.partitionBy("bucket").orderBy("ones")
    radius_window = popcount_window.rangeBetween(Window.unboundedPreceding, radius)
    histogram = bucketed.groupBy("bucket", "ones").agg(count("*").alias("n"))
    histogram = histogram.withColumns(
        {
            "first": F.sum("n").over(popcount_window) - col("n"),
            "last_partner": floor((F.sum("n").over(radius_window) - 1) / tile_rows),
        }
    )
    position = col("first") + pmod(xxhash64("bits", "bucket"), col("n"))
    tiles = materialize(
        skew_safe_join(bucketed, histogram, ["bucket", "ones"], "inner")
        .groupBy("bucket", floor(position / tile_rows).alias("tile"))
        .agg(
            collect_list("bits").alias("members"),
            F.max("last_partner").alias("last_partner"),
        ),
        "tiles",
    )
    candidate_tiles = explode(sequence("tile", "last_partner"))
    return (
        tiles.select(
            "bucket", candidate_tiles.alias("tile"), col("members").alias("one")
        )
        .join(
            tiles.select("bucket", "tile", col("members").alias("other")),
            ["bucket", "tile"],
        )
        .select("one", "other")
    )


def _reduce_to_star_edges(one: np.ndarray, other: np.ndarray) -> dict:
    """Reduce each connected component to a minimal set of edges pointing to its lowest node."""
    nodes, node_indices = np.unique(np.concatenate([one, other]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[roots] != nodes
    return {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}


def _build_edges(tile_pairs: DataFrame, radius: int) -> DataFrame:
    """Build edges with the same connected components as all fingerprint pairs within ``radius``."""

    def compare_tiles(batch: pa.RecordBatch) -> Iterator[dict]:
        tile_edges = []
        for tile, other_tile in zip(batch["one"], batch["other"]):
            left = tile.values.to_numpy()
            right = other_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            tile_edges.append(
                _reduce_to_star_edges(left[rows], right[columns]).values()
            )
        yield _reduce_to_star_edges(*map(np.concatenate, zip(*tile_edges)))

    def reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            edges = pa.concat_batches(buffered)
            yield pa.record_batch(
                _reduce_to_star_edges(
                    edges["one"].to_numpy(), edges["other"].to_numpy()
                )
            )

    schema = "one long, other long"
    edges = materialize(map_batches(tile_pairs, compare_tiles, schema), "links")
    n_partitions = max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    return map_partitions(edges.repartition(n_partitions), reduce_edges, schema)


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tile_rows: int = 512
) -> DataFrame:
    """Add ``component_id``, the lowest ``doc_id`` in each row's connected component.

    The input must have ``doc_id`` and ``bits`` columns.
    """
    distinct = materialize(
        fingerprints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct"
    )
    edges = _build_edges(build_tile_pairs(distinct, radius, tile_rows), radius)
    roots = find_component_roots(edges, "one", "other").withColumnRenamed(
        "node", "bits"
    )
    with_roots = skew_safe_join(distinct, roots, ["bits"]).withColumn(
        "root", coalesce("root", "bits")
    )
    component_ids = with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return skew_safe_join(
        fingerprints,
        skew_safe_join(with_roots, component_ids, ["root"]).drop("first"),
        ["bits"],
    )


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    A fingerprint bit is set if it is set in the XXH64 of more than half of the text's shingles,
    after ASCII lowercasing. Documents are connected if their Hamming distance is at most
    ``radius``, and ``component_id`` is the lowest id in the connected component. Fingerprints are
    deduplicated first, so exact duplicates add no search cost.

    A text shorter than a shingle counts as one shingle. Null or blank text has fingerprint zero and
    is matched like any other. Long texts are not truncated. Duplicate rows are all returned. Null
    ids are ignored when labelling a component, so ``component_id`` is null only if all its ids are.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        _compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    hex_fingerprint = lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return group_fingerprints(fingerprints, radius).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the lowest id is kept, with null ids sorted last. Ties are broken by content
    hashes.
    """
    fingerprints = materialize(
        _compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    doc_counts = fingerprints.groupBy(*IDENTITY_COLUMNS, "bits").agg(
        count("*").alias("n_rows")
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), *IDENTITY_COLUMNS, "n_rows")
    components = group_fingerprints(doc_counts, radius).groupBy("root")
    canonical_keys = materialize(
        components.agg(F.min(sort_key).alias("best")).select("best.*"), "keepers"
    )
    canonical_docs = join_findings(docs, canonical_keys)
    unique_docs = canonical_docs.filter("found.n_rows = 1").select("doc.*")
    if canonical_keys.filter("n_rows > 1").isEmpty():
        return unique_docs
    tiebreaker = min_by("doc", xxhash64(to_json("doc"))).alias("doc")
    return unique_docs.union(
        canonical_docs.filter("found.n_rows > 1")
        .groupBy("found")
        .agg(tiebreaker)
        .select("doc.*")
    )
