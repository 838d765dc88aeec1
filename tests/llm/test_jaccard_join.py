"""Test the Jaccard join against an all-pairs reference, and check signature tree pruning."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.definitions import build_definition_sql
from shelfprice.llm import jaccard_join, signature_tree
from shelfprice.llm.arrays import lengths_to_offsets
from shelfprice.llm.jaccard_join import find_jaccard_components
from shelfprice.llm.queries import overlapping_documents
from tests.llm.corpora import TextGenerator, create_documents_df, with_edge_case_rows
from tests.support import assert_same_rows, open_duckdb_session


def reference_components(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - size + 1, bool(words)))
        return {tuple(words[i : i + size]) for i in starts}

    sets = [extract_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for (left_idx, left), (right_idx, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            for member in (merged := components[left_idx] | components[right_idx]):
                components[member] = merged
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(s), min_id, len(c))
        for (doc_id, _), s, min_id, c in zip(rows, sets, min_ids, components)
    ]


def replace_random_words(
    generator: TextGenerator, words: list[str], n_edits: int
) -> list[str]:
    positions = generator.sample(range(len(words)), n_edits)
    return [
        f"{generator.getrandbits(6):x}" if i in positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    ("size", "percent", "tree_tokens"), [(3, 90, 1500), (1, 60, 600)]
)
def test_components_match_reference(
    spark, small_batches, monkeypatch, size, percent, tree_tokens
):
    monkeypatch.setattr(jaccard_join, "TREE_TOKENS", tree_tokens)
    generator = TextGenerator(size)
    original = generator.words(100)
    chain = [generator.words(80)]
    for _ in range(40):
        chain.append(replace_random_words(generator, chain[-1], 1 if size == 3 else 12))
    texts = [
        *chain,
        *(replace_random_words(generator, original, n % 6) for n in range(120)),
    ]
    texts += [
        generator.sample("abcdefghijklmnopqrst", generator.randint(1, 9))
        for _ in range(200)
    ]
    # Boundary case: sharing 9 of 10 shingles exactly meets the 90% threshold; sharing 8 does not.
    texts += [[f"t{n}" for n in range(count)] for count in (12, 11, 10)]
    texts = [
        *map(" ".join, generator.sample(texts, len(texts))),
        "Two Words",
        "two\twords",
        "É",
        "é",
    ]
    rows = with_edge_case_rows(
        [*texts, long_text := generator.prose(50_000), f"{long_text} and more"]
    )
    actual = find_jaccard_components(
        create_documents_df(spark, rows), shingle_words=size, percent=percent
    )
    assert_same_rows(actual, reference_components(rows, size, percent))


def test_large_near_duplicate_cluster_has_bounded_tree_size_and_replication(
    spark, monkeypatch
):
    group_stats = []
    original_traverse = jaccard_join._traversed

    def traverse_spy(candidates, sets, group_cols, percent):
        sizes = (
            candidates.groupBy(*group_cols).count().agg(F.sum("count"), F.max("count"))
        )
        group_stats.append(sizes.fillna(0).first())
        return original_traverse(candidates, sets, group_cols, percent)

    monkeypatch.setattr(jaccard_join, "_traversed", traverse_spy)
    monkeypatch.setattr(jaccard_join, "TREE_TOKENS", 8000)
    text = TextGenerator(5).prose(100)
    texts = [f"{text} own{n}" for n in range(2000)]
    # These share 90% of their shingles with the corpus, but no pair meets the Jaccard threshold.
    prefix = text.replace(" ", "x ")
    texts += [" ".join([prefix, *(f"{n}.{m}" for m in range(8))]) for n in range(1000)]
    actual = find_jaccard_components(
        create_documents_df(spark, enumerate(texts)), shingle_words=3, percent=90
    )
    assert sorted(actual["doc_id", "component_id"].collect()) == [
        (n, n * (n >= 2000)) for n in range(3000)
    ]
    assert sum(total_rows for total_rows, _ in group_stats) <= 2 * 3000
    assert max(max_size for _, max_size in group_stats) < 150


@pytest.mark.parametrize(("shared", "links"), [(0, 256), (1000, 511)])
def test_traversal_prunes_most_pairs(monkeypatch, shared, links):
    sets = [
        [*range(-shared, 0), *range(n // 2 * 10, n // 2 * 10 + 10)] for n in range(512)
    ]
    sizes = list(map(len, sets))
    calls = []
    may_link = signature_tree.may_link
    monkeypatch.setattr(
        signature_tree, "may_link", lambda *args: calls.append(args) or may_link(*args)
    )
    nodes = signature_tree.build_leaves(
        np.concatenate(sets), lengths_to_offsets(sizes), sizes, range(512)
    )
    assert (
        len(list(signature_tree.Traversal(90).within(signature_tree.build_tree(nodes))))
        == links
    )
    assert len(calls) < 4 * len(sets)


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(create_documents_df(spark, [])).collect() == []


def test_sample_components_match_sql_definition(spark, folders):
    expected = open_duckdb_session(folders["sample"]).sql(
        build_definition_sql("overlapping_documents")
    )
    assert_same_rows(
        overlapping_documents(spark, folders["sample"]), expected.fetchall()
    )
