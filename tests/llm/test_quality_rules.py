"""Tests for the Kneser-Ney model (against its textbook definition) and the quality rules using it."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfprice.definitions import build_definition_sql
from shelfprice.llm import copies, kneser_ney
from shelfprice.llm.quality_rules import fit_quality_rules, own_bits
from shelfprice.llm.queries import quality_verdicts
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, open_duckdb_session


def extract_trigrams(text: str) -> list[tuple]:
    tokens = ["<s>", "<s>", *text.split(), "</s>"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_ngram_counts(texts: list[str]) -> dict[int, Counter]:
    counts = {3: Counter(ngram for text in texts for ngram in extract_trigrams(text))}
    for order in (2, 1):
        counts[order] = Counter()
        for ngram, n in counts[order + 1].items():
            counts[order][ngram[1:]] += n if ngram[1] == "<s>" else 1
    return counts


def reference_probabilities(
    text: str, corpus: list[str], leave_one_out: bool
) -> list[float]:
    counts = reference_ngram_counts(corpus)
    discounts = {}
    successors = defaultdict(dict)
    for order, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        for k in (1, 2, 3):
            denom = (count_of_counts[1] + 2 * count_of_counts[2]) * count_of_counts[k]
            estimate = (
                k - (k + 1) * count_of_counts[1] * count_of_counts[k + 1] / denom
                if denom
                else 0
            )
            discounts[order, k] = estimate if 0 < estimate < k else k / 2
    for ngram_counts in reference_ngram_counts(
        [t for t in corpus if not leave_one_out or t != text]
    ).values():
        for ngram, n in ngram_counts.items():
            successors[ngram[:-1]][ngram[-1]] = n

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        if not (next_counts := successors[ngram[:-1]]):
            return probability(ngram[1:])
        token_discounts = {
            token: discounts[len(ngram), min(n, 3)] for token, n in next_counts.items()
        }
        discounted = next_counts.get(ngram[-1], 0) - token_discounts.get(ngram[-1], 0)
        return (
            discounted + sum(token_discounts.values()) * probability(ngram[1:])
        ) / sum(next_counts.values())

    if text in corpus[:3]:
        context = extract_trigrams(text)[-1][:2]
        vocabulary = [*counts[1], ("<unknown>",)]
        assert sum(probability(context + word) for word in vocabulary) == pytest.approx(
            1
        )
    return list(map(probability, extract_trigrams(text)))


def reference_entropy(text: str, corpus: list[str], leave_one_out: bool) -> float:
    return -np.log2(reference_probabilities(text, corpus, leave_one_out)).mean()


def reference_token_bits(tokens: list, probabilities: list[float]) -> list[float]:
    """Return the surprisal, in bits, of each token that counts towards the score.

    ``tokens`` begins with the start token, which has no entry in ``probabilities``.
    """
    bits = [-math.log2(probabilities[0])]
    successors = defaultdict(Counter)
    for context, token, probability in zip(tokens, tokens[2:], probabilities[1:]):
        if counts := successors[context]:
            probability = (
                max(counts[token] - 1, 0) + len(counts) * probability
            ) / counts.total()
        counts[token] += 1
        bits.append(-math.log2(probability))
    starts = [i for i in range(len(bits) - 7) if sum(bits[i : i + 8]) < 32]
    quoted_positions = {start + offset for start in starts for offset in range(8)}
    unquoted_bits = [value for i, value in enumerate(bits) if i not in quoted_positions]
    return unquoted_bits if len(unquoted_bits) >= 25 else bits


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    num_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_sharded_entropies_match_reference_per_language(spark, small_batches):
    texts = {
        lang: [TextGenerator(n, lang).prose(n) for n in range(60)]
        for lang in ("en", "de")
    }
    texts["en"] += [f"{texts['en'][20]} {texts['en'][9]} " * 3]
    cases = [
        (text, lang, leave_out)
        for lang in texts
        for text in texts[lang]
        for leave_out in (False, True)
    ]
    cases += [(f"{TextGenerator(99).prose(50)} never seen", "en", False)]
    rows = [(str(n), *case) for n, case in enumerate(cases)]
    texts_df = spark.createDataFrame(rows, ["key", "text", "lang", "counted"]).coalesce(
        3
    )
    batches = kneser_ney.store_text_batches(
        texts_df.withColumn("original", texts_df["counted"])
    )
    assert batches.count > 10
    entropies_df = kneser_ney.entropies(batches)
    expected = {
        key: reference_entropy(text, texts[lang], leave_out)
        for key, text, lang, leave_out in rows
    }
    assert dict(entropies_df["key", "entropy"].collect()) == pytest.approx(
        expected, rel=1e-5
    )


def test_token_bits_are_independent_of_other_texts_in_batch():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 2, 300, 3, 40, 9, 120])
    tokens = rng.integers(6, size=offsets[-1], dtype=np.uint64)
    probabilities = 2.0 ** -rng.integers(1, 30, offsets[-1])
    probabilities[offsets[:-1]] = 1
    texts = zip(np.split(tokens, offsets[1:-1]), np.split(probabilities, offsets[1:-1]))
    expected = [
        reference_token_bits(text_tokens, text_probs[1:])
        for text_tokens, text_probs in texts
    ]
    bits, counts = own_bits(probabilities, tokens, offsets)
    assert bits == pytest.approx(list(map(sum, expected)))
    assert counts.tolist() == list(map(len, expected))


def test_perplexities_bounds_and_verdicts_match_reference(spark):
    generator = TextGenerator(7)
    licence = TextGenerator(8).prose(40)
    corpus = [generator.prose(40 + 9 * n) for n in range(45)]
    corpus += [f"{generator.prose(100)} {licence}" for _ in range(4)]
    # Synthetic low-quality documents: a word list and gibberish.
    corpus += [" | ".join(generator.words(150)), " ".join(map(hex, range(99, 300)))]
    texts, bits = [*corpus, generator.prose(90)], []
    for text in texts:
        probabilities = reference_probabilities(text, corpus, text in corpus)
        bits.append(reference_token_bits(["<s>", *text.split(), "</s>"], probabilities))
    word_counts = np.array([len(text.split()) for text in texts])
    entropies, scored_counts = np.array(
        [(np.mean(text_bits), len(text_bits) - 1) for text_bits in bits]
    ).T
    median = np.median(np.round(entropies[:-1], 2))
    sqrt_counts = np.minimum(scored_counts, 400) ** 0.5
    robust_std = 1.4826 * np.median(
        np.round(abs(entropies - median) * sqrt_counts, 2)[:-1]
    )
    margin = 3.75 * robust_std / sqrt_counts
    lower_bounds = median - np.maximum(margin, 2)
    upper_bounds = median + np.maximum(margin, 1)

    rules = fit_quality_rules(create_documents_df(spark, enumerate(corpus)))
    actual = sorted(rules.judge(create_documents_df(spark, enumerate(texts))).collect())
    expected = np.column_stack([entropies, lower_bounds, upper_bounds])
    assert np.log2([row[-3:] for row in actual]) == pytest.approx(expected)
    keep_mask = (
        (word_counts >= 50) & (lower_bounds <= entropies) & (entropies <= upper_bounds)
    )
    assert [row.kept for row in actual] == keep_mask.tolist()
    assert keep_mask[45:].tolist() == [True] * 4 + [False, False, True]


def test_shuffling_rare_words_increases_perplexity(spark):
    generator = TextGenerator(6)
    phrases = [f"a{n} b{n} c{n} d{n}" for n in range(1500)]
    texts = [" ".join(generator.sample(phrases, 30)) for _ in range(400)]
    # Synthetic low-quality document: the words of the first text in random order.
    texts += [" ".join(generator.sample(texts[0].split(), 120))]
    docs_df = create_documents_df(spark, enumerate(texts))
    verdicts = collect_by_doc_id(fit_quality_rules(docs_df).judge(docs_df))
    assert (
        verdicts[0].kept and verdicts[400].perplexity > verdicts[400].highest_perplexity
    )


def test_rejects_high_and_low_perplexity_and_handles_edge_cases(spark):
    generator = TextGenerator(1)
    prose = [generator.prose(200) for _ in range(150)]
    duplicate_lines = "a b c\n\n \na b c\na b c\r\n#<> a b c\n \na b c"
    rows = with_edge_case_rows(
        [*prose, *[prose[1]] * 20, duplicate_lines, "a a a a", generator.prose(200_000)]
    )
    rows += [
        (900, " ".join(f"{generator.getrandbits(40):x}" for _ in range(200))),
        (901, " ".join(f"| | {word}" for word in dict.fromkeys(generator.words(200)))),
        (902, generator.prose(200), None),
    ]
    rows += [
        (1000 + n, " ".join(f"| | {word}" for word in generator.words(100)))
        for n in range(20)
    ]
    rules = fit_quality_rules(create_documents_df(spark, rows))
    docs_df = create_documents_df(
        spark, rows := [*rows, (903, generator.prose(200), "unheard of")]
    )
    verdict_rows = rules.judge(docs_df).collect()
    assert_same_rows(
        [row[:7] for row in verdict_rows],
        [(r[0], *reference_quality_metrics(r[1])) for r in rows],
    )

    verdicts = {row.doc_id: row for row in verdict_rows}
    assert all(verdicts[doc_id].kept for doc_id in [*range(170), 902, 903])
    assert not any(row.kept for row in verdict_rows if row.base_failed)
    assert verdicts[900].perplexity > verdicts[900].highest_perplexity
    assert verdicts[901].perplexity < verdicts[901].lowest_perplexity
    assert [(verdicts[n].base_failed, verdicts[n].kept) for n in (900, 901)] == [
        (False, False)
    ] * 2
    assert verdicts[903].perplexity is None
    filtered_df = rules.keep(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [row[:1] for row in verdict_rows if row.kept]
    )


def test_keeps_all_documents_when_duplicates_dominate_a_language(spark):
    generator = TextGenerator(2)
    texts = [generator.prose(200) for _ in range(100)]
    texts += [texts[0]] * 100 + [f"{texts[0]} {n % 5}" for n in range(100)]
    docs_df = create_documents_df(spark, enumerate(texts))
    assert fit_quality_rules(docs_df).keep(docs_df).count() == len(texts)


def test_rejects_boilerplate_regardless_of_duplicate_count(spark):
    generator = TextGenerator(3)
    texts = [generator.prose(200) for _ in range(150)]
    texts += [
        " ".join(f"| | {word}" for word in generator.words(100)) for _ in range(20)
    ]
    boilerplate = " ".join(f"| | {word}" for word in dict.fromkeys(generator.words(60)))

    def get_verdicts(num_copies: int) -> dict:
        docs_df = create_documents_df(
            spark, enumerate([*texts, *[boilerplate] * num_copies])
        )
        return collect_by_doc_id(fit_quality_rules(docs_df).judge(docs_df))

    baseline = get_verdicts(1)
    duplicated = get_verdicts(10)
    assert [
        (duplicated[n].base_failed, duplicated[n].kept) for n in range(170, 180)
    ] == [(False, False)] * 10
    assert_same_rows([duplicated[n] for n in baseline], list(baseline.values()))


def test_lsh_band_collisions_are_duplicates_only_if_texts_are_similar(
    spark, monkeypatch
):
    monkeypatch.setattr(copies, "_bands", lambda texts: pa.array([[0]] * len(texts)))
    text_a = TextGenerator(4).prose(100)
    text_b = TextGenerator(5).prose(100)
    rows = [
        (0, text_a, "en"),
        (1, text_b, "en"),
        (2, text_a, "de"),
        (3, text_a, "de"),
        (4, f"{text_a} x", "de"),
    ]
    texts_df = create_documents_df(spark, rows).withColumn(
        "key", copies.text_key("lang")
    )
    flagged_df = copies.mark_originals(texts_df)
    assert sorted(row.lang for row in flagged_df.collect() if row.original) == [
        "de",
        "en",
        "en",
    ]


def test_rules_fitted_on_empty_corpus_handle_empty_and_null_input(spark):
    rules = fit_quality_rules(create_documents_df(spark, []))
    assert rules.judge(create_documents_df(spark, [])).collect() == []
    assert [
        row.kept
        for row in rules.judge(create_documents_df(spark, [(1, None)])).collect()
    ] == [False]


def test_keeps_high_quality_and_rejects_most_low_quality_sample_documents(
    spark, folders
):
    verdicts = collect_by_doc_id(quality_verdicts(spark, folders["sample"]))
    database = open_duckdb_session(folders["sample"])
    expected = database.sql(build_definition_sql("text_measures")).fetchall()
    assert_same_rows([row[:7] for row in verdicts.values()], expected)
    labels = database.sql("SELECT doc_id, quality FROM labels").fetchall()
    high_quality_kept = [
        verdicts[n].kept
        for n, quality in labels
        if quality and not verdicts[n].base_failed
    ]
    assert np.mean(high_quality_kept) >= 0.99
    assert np.mean([verdicts[n].kept for n, quality in labels if not quality]) <= 0.1
