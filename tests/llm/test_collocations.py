"""Test Misra-Gries summaries and collocation mining against exact counts."""

import re
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest

from shelfprice.definitions import build_definition_sql
from shelfprice.llm import collocations
from shelfprice.llm.arrays import splitmix64
from shelfprice.llm.collocations import mine_collocations
from shelfprice.llm.misra_gries import Summary
from shelfprice.llm.queries import phrase_collocations
from tests.chains import create_df
from tests.llm.corpora import TextGenerator, create_documents_df, with_edge_case_rows
from tests.support import assert_same_rows, open_duckdb_session


@pytest.mark.parametrize("threshold", [1, 7, 100])
def test_merged_summaries_retain_frequent_keys_within_capacity(threshold):
    stream = splitmix64(np.random.default_rng(threshold).zipf(1.1, 30_000))
    empty = Summary(len(stream) // threshold + 1)
    partials = [
        Summary(1000, *np.unique(chunk, return_counts=True))
        for chunk in np.split(stream, 30)
    ]
    summary = reduce(
        Summary.merge, (reduce(Summary.merge, partials[n::3], empty) for n in range(3))
    )
    counts = Counter(stream)
    estimates = dict(zip(summary.keys, summary.counts))
    assert len(estimates) <= empty.capacity and (summary.deficit > 0) == (threshold > 1)
    assert all(
        0 <= count - estimates.get(key, 0) <= summary.deficit
        for key, count in counts.items()
    )
    assert {key for key, n in counts.items() if n >= threshold} <= set(
        summary.reaching(threshold)
    )


def reference_collocations(
    rows: list[tuple], min_count: int, percent: int, top_k: int
) -> list[tuple]:
    counts_by_lang, results = defaultdict(Counter), []
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for size in range(1, 6):
                counts_by_lang[lang or "und"].update(
                    zip(*(words[i:] for i in range(size)))
                )
    for lang, counts in counts_by_lang.items():
        total_words, scored = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        phrases = {
            b" %s " % b" ".join(w): w
            for w in counts
            if len(w) > 1 and counts[w] >= min_count
        }
        for padded, words in phrases.items():
            freq, superphrases = counts[words], [
                phrases[p] for p in phrases if padded in p and p != padded
            ]
            splits = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            scores = [
                1000 * freq * total_words // (left * right) for left, right in splits
            ]
            if all(
                100 * counts[superphrase] < percent * freq
                for superphrase in superphrases
            ):
                scored.append(
                    (
                        -min(scores),
                        -freq,
                        padded[1:-1],
                        splits[scores.index(min(scores))],
                    )
                )
        for rank, (score, freq, phrase, split) in enumerate(
            sorted(scored)[:top_k], start=1
        ):
            results.append(
                (lang, rank, phrase.decode(), -freq, *split, total_words, -score)
            )
    return results


@pytest.mark.parametrize(("max_broadcast", "percent"), [(10**6, 100), (0, 70)])
def test_collocations_match_reference(spark, small_batches, max_broadcast, percent):
    generator = TextGenerator(8)
    fragments = ["New York City", "new\tyork", "ha ha ha", "Éa\xa0b \U0001f34e", "￮ z"]
    fragments += [".", "a,b", "\r"]
    fragments += ["one two three four five six", *generator.words(25)]
    texts = [" ".join(generator.choices(fragments, k=60)) for _ in range(60)] + [
        "x y. " * 100_000
    ]
    rows = [
        (*row, ["en", "de", None, "und"][n % 4])
        for n, row in enumerate(with_edge_case_rows(texts))
    ]
    options = {"absorbed_percent": percent, "top": 70, "max_broadcast": max_broadcast}
    actual = mine_collocations(create_documents_df(spark, rows), min_count=4, **options)
    assert_same_rows(actual, expected := reference_collocations(rows, 4, percent, 70))
    assert max(rank for _, rank, *_ in expected) == 70


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    total_words = 3 * 10**14
    left = 10**14
    right = 10**14 + 1
    bigram_count = 10**14
    counts = [
        ("en", "", total_words),
        ("en", "a", left),
        ("en", "b", right),
        ("en", "a b", bigram_count),
    ]
    counts = create_df(
        spark, {"lang": "string", "phrase": "string", "count": "bigint"}, counts
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_, **__: counts)
    assert mine_collocations(counts).collect() == [
        ("en", 1, "a b", bigram_count, left, right, total_words, 2999)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "?!")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(create_documents_df(spark, rows)).collect() == []


def test_sample_collocations_match_sql_definition(spark, folders):
    expected = open_duckdb_session(folders["sample"]).sql(
        build_definition_sql("phrase_collocations")
    )
    actual = phrase_collocations(spark, folders["sample"])
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected.fetchall())
