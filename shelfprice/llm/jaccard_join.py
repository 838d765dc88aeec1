"""Exact Jaccard similarity self-join on word shingles, using signature trees of bounded size.

Every matching pair (an edge) is found by a dual-tree traversal (see ``signature_tree``). This module
only partitions sets into trees and selects the tree pairs to compare, with no false negatives:

1. Count shingles across the corpus. Each set keeps those that also occur in other sets, rarest
   first. Two matching sets must share a shingle in their prefixes (Chaudhuri et al., "A Primitive
   Operator for Similarity Joins in Data Cleaning", ICDE 2006).
2. Group each set under the lowest set id with which it shares a prefix shingle. Large groups are
   split into several trees, each compared with itself and the next. This connects near-duplicates
   at linear cost.
3. Only prefix shingles that span different components can yield further edges. Repartition their
   sets into trees, and compare each set with the candidate trees that its prefix matches.

Shingles are represented by 64-bit hashes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    every,
    least,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shelfprice.llm import signature_tree
from shelfprice.llm.arrays import (
    HashGroups,
    list_array,
    list_offsets,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    expand_ranges,
)
from shelfprice.llm.batches import Batches
from shelfprice.llm.copies import deduplicate_texts, text_key
from shelfprice.llm.documents import text_or_empty
from shelfprice.llm.shards import Columns, RecordLayout
from shelfprice.llm.tasks import settle
from shelfprice.llm.words import BYTES_PER_WORD, Spans
from shelfprice.operators.components import find_component_roots
from shelfprice.operators.joins import skew_safe_join

# Token budget per tree, and the fixed overhead added to each set's token count.
TREE_TOKENS, _SET_TOKENS = 1 << 16, 64
# Prefixes are extended so that matching sets share at least this many prefix shingles.
_MIN_PREFIX_MATCHES = 3


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, including duplicates, and each text's offsets into them."""
    words = Spans.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    starts = expand_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(size):
        word_hashes = words.hashes.take(starts + step, mode="clip")
        hashes = splitmix64(hashes + word_hashes * (starts + step < ends))
    return hashes, lengths_to_offsets(counts)


def _build_shingle_sets(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Return each text's ``key``, ``id``, shingle set ``size`` and shared ``tokens``, rarest first.

    ``tokens`` is empty if a set shares too few shingles with the corpus to match any other text.
    """

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        return np.unique(_hash_shingles(batch["text"], size)[0], return_counts=True)

    def select_shared_shingles(batch: pa.RecordBatch, totals: np.ndarray) -> pa.Table:
        hashes, offsets = _hash_shingles(batch["text"], size)
        hash_groups = HashGroups(hashes)
        set_ids = segment_ids(offsets)
        local_counts = np.bincount(hash_groups.leaders(set_ids), minlength=len(set_ids))
        totals = totals[0][hash_groups.inverse]
        shared = np.flatnonzero(
            (local_counts > 0) & (totals.view(np.int64) > local_counts)
        )
        sizes, n_shared = (
            np.bincount(set_ids[selector], minlength=len(batch))
            for selector in (local_counts > 0, shared)
        )
        n_shared *= 100 * n_shared >= percent * sizes
        shared = shared[n_shared[set_ids[shared]] > 0]
        shared = shared[np.lexsort((hashes[shared], totals[shared], set_ids[shared]))]
        tokens = list_array(hashes[shared].view(np.int64), lengths_to_offsets(n_shared))
        return pa.table(
            {"key": batch["key"], "id": batch["id"], "size": sizes, "tokens": tokens}
        )

    batches = Batches.of(
        texts.select("text", "key", monotonically_increasing_id().alias("id"))
    )
    totals = batches.ask(
        count_shingles,
        RecordLayout(),
        BYTES_PER_WORD,
        lambda requests, *_: [requests.sums],
    )
    schema = "key string, id long, size long, tokens array<long>"
    return batches.finish([totals], select_shared_shingles, schema)


def _extract_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Explode each set's prefix tokens, with the overlap upper bound (``most``) for a match on each."""
    min_overlap = f"({percent} * size + 99) DIV 100"
    max_overlap = f"n_shared - at + {_MIN_PREFIX_MATCHES - 1}"
    prefix = (
        f"slice(tokens, 1, int(size(tokens) - {min_overlap} + {_MIN_PREFIX_MATCHES}))"
    )
    exploded = sets.selectExpr(
        "*", "size(tokens) AS n_shared", f"posexplode({prefix}) (at, token)"
    )
    return exploded.selectExpr(
        "id",
        "size",
        "token",
        f"least({max_overlap}, n_shared) AS most",
        f"least({min_overlap}, {_MIN_PREFIX_MATCHES}) AS needed",
    )


def _assign_trees(members: DataFrame, group: str) -> DataFrame:
    """Hash-partition each group, adding its tree count (``trees``) and each member's ``part``."""
    tree_counts = members.groupBy(group).agg(
        ceil(F.sum("weight") / TREE_TOKENS).alias("trees")
    )
    return skew_safe_join(members, tree_counts, [group]).withColumn(
        "part", pmod(xxhash64("id"), "trees")
    )


def _traversed(
    visits: DataFrame, sets: DataFrame, meeting: Sequence[str], percent: int
) -> DataFrame:
    """Traverse each ``meeting`` group's one or two trees to find label edges (``one``, ``other``)."""

    def traverse(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("side", "size", "label")]
        )
        tokens = group["tokens"].combine_chunks()
        n_left = group["side"].to_pylist().count(False)
        leaves = signature_tree.build_leaves(
            tokens.flatten().to_numpy(),
            list_offsets(tokens),
            *(group[name].to_pylist() for name in ("size", "label")),
        )
        trees = [
            signature_tree.build_tree(side)
            for side in (leaves[:n_left], leaves[n_left:])
            if side
        ]
        traversal = signature_tree.Traversal(percent)
        edges = (
            traversal.between(*trees) if len(trees) == 2 else traversal.within(*trees)
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    rows = skew_safe_join(visits, sets.select("id", "size", "tokens"), ["id"], "inner")
    return settle(
        rows.groupBy(*meeting).applyInArrow(traverse, "one long, other long"), "links"
    )


def _build_neighbourhoods(sets: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Group sets by the lowest id with which they share a prefix token, and assign them to trees."""
    token_stats = prefixes.groupBy("token").agg(
        F.min("id").alias("lowest"), count("*").alias("n")
    )
    anchors = skew_safe_join(
        prefixes.select("id", "token"), token_stats.filter("n > 1"), ["token"], "inner"
    )
    anchors = anchors.groupBy("id").agg(F.min("lowest").alias("anchor"))
    weights = sets.select("id", (F.size("tokens") + _SET_TOKENS).alias("weight"))
    return settle(
        _assign_trees(settle(anchors.join(weights, "id"), "anchors"), "anchor"), "trees"
    )


def _find_unresolved_prefixes(
    members: DataFrame, roots: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return prefix tokens that may yield new edges, with their sets' ``label``, ``clan`` and ``tree``.

    ``clan`` identifies a cluster: either a large component or the remainder of a neighbourhood. A
    cluster is ``closed`` if it cannot contain any new edges.
    """
    labelled = members.join(roots.toDF("id", "label"), "id", "left")
    labelled = labelled.withColumn("label", coalesce("label", "id"))
    size_flags = labelled.groupBy("label").agg(
        (4 * F.sum("weight") > TREE_TOKENS).alias("large")
    )
    clusters = skew_safe_join(labelled, size_flags, ["label"]).selectExpr(
        "id",
        "weight",
        "label",
        "if(large, ~label, anchor) clan",
        "large OR trees <= 3 closed",
    )
    candidates = prefixes.join(settle(clusters, "clans"), "id")
    is_resolved = (F.min("clan") == F.max("clan")) & every("closed")
    unresolved_tokens = (
        candidates.groupBy("token")
        .agg(is_resolved.alias("settled"))
        .filter("NOT settled")
    )
    candidates = settle(
        skew_safe_join(candidates, unresolved_tokens, ["token"], "left_semi"),
        "open-prefixes",
    )
    trees = _assign_trees(candidates.select("id", "clan", "weight").distinct(), "clan")
    return candidates.join(
        trees.select("id", xxhash64("clan", "part").alias("tree")), "id"
    )


def _find_candidate_trees(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pair each set with every tree that shares enough of its prefix tokens to allow a match."""

    def overlap_slack(overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + percent) * overlap - percent * (size + other_size)

    prefixes = prefixes.withColumn(
        "slack", overlap_slack(col("most"), col("size"), col("size"))
    )
    token_index = prefixes.groupBy(
        "token", col("clan").alias("host"), col("tree").alias("other")
    ).agg(
        F.min("size").alias("smallest"),
        F.max("most").alias("largest"),
        F.max("slack").alias("spare"),
    )
    token_index = settle(token_index, "hosts")
    # Join by cluster first so sets in a large component do not fan out to each of its own trees.
    candidates = skew_safe_join(
        prefixes, token_index.select("token", "host").distinct(), ["token"], "inner"
    )
    candidates = skew_safe_join(
        candidates.filter("clan != host OR NOT closed"),
        token_index,
        ["token", "host"],
        "inner",
    )
    can_match = (
        overlap_slack(least("most", "largest"), col("size"), col("smallest")) >= 0
    )
    return (
        candidates.filter(can_match & (col("slack") + col("spare") >= 0))
        .groupBy("id", "label", "needed", "tree", "other")
        .count()
        .filter("count >= needed")
        .selectExpr(
            "id",
            "label",
            "least(tree, other) AS low",
            "greatest(tree, other) AS high",
            "tree > other AS side",
        )
    )


def _find_component_roots(sets: DataFrame, percent: int) -> DataFrame:
    """Return the connected component ``root`` of each matched, non-root set (``node``)."""
    prefixes = _extract_prefixes(sets, percent)
    members = _build_neighbourhoods(sets, prefixes)
    ring_expr = "explode(array_distinct(array(part, (part + 1) % trees))) ring"
    assignments = members.selectExpr(
        "id", "id label", "anchor", ring_expr, "false side"
    )
    roots = find_component_roots(
        _traversed(assignments, sets, ["anchor", "ring"], percent), "one", "other"
    )
    assignments = _find_candidate_trees(
        _find_unresolved_prefixes(members, roots, prefixes), percent
    )
    new_edges = _traversed(assignments, sets, ["low", "high"], percent)
    return (
        roots
        if new_edges.isEmpty()
        else find_component_roots(new_edges.union(roots), "one", "other")
    )


def find_jaccard_components(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and its component's lowest id (``component_id``).

    A document's set contains its distinct shingles of ``shingle_words`` words, ASCII-lowercased. A
    shorter document forms a single shingle. Two documents match if their Jaccard similarity is at
    least ``percent`` percent. ``component_size`` is the number of rows in the connected component.

    Null or blank text has no shingles and matches nothing. Long texts are not truncated. Rows that
    share an id are each evaluated on their own text, and a component's id is null only if all its
    ids are null. Duplicate rows are preserved, other columns are ignored, and empty input returns
    an empty result.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be at least 1, and percent from 1 to 100")
    rows = settle(docs.select("doc_id", text_key()), "keys")
    texts = deduplicate_texts(docs.select(text_key(), text_or_empty()), rows)
    sets = _build_shingle_sets(texts, shingle_words, percent)
    roots = _find_component_roots(sets.filter("size(tokens) > 0"), percent).toDF(
        "id", "root"
    )
    roots_by_key = sets.join(roots, "id", "left").selectExpr(
        "key", "size", "coalesce(root, id) root"
    )
    rows = settle(skew_safe_join(rows, roots_by_key, ["key"]).drop("key"), "classes")
    component_stats = rows.filter("size > 0").groupBy("root")
    component_stats = component_stats.agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    return skew_safe_join(rows, component_stats, ["root"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first, doc_id) AS component_id",
        "coalesce(n, 1) AS component_size",
    )
