"""Test language identification on held-out text."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfprice.llm.language_id import fit_language_identifier
from shelfprice.llm.queries import document_languages
from tests.llm.corpora import (
    SYLLABLES,
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, open_duckdb_session


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(spark):
    training = [
        (n, TextGenerator(n, lang).prose(100), lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    training += [
        (0, "schkeitung " * 5, "en"),
        (1, "ъъъ", None),
        (2, None, "xx"),
        (3, "42", "yy"),
    ]
    identifier = fit_language_identifier(create_documents_df(spark, training))
    assert identifier.languages == ["en", "de", "ru"]
    cases = [
        ("Schkeitung!", "en"),
        ("schkeitungverlichtz", "de"),
        ("ßqßqß", "de"),
        ("СТНОТОНАЕНОВНИ 77", "ru"),
        (TextGenerator(99, "de").prose(200_000), "de"),
        ("漢字", "en"),
        ("ъъъ", "en"),
        *[(text, "und") for text in (None, "", " \n", "12 !? ́")],
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    docs = create_documents_df(
        spark, [(doc_id, text, "ru") for doc_id, (text, _) in rows]
    )
    actual = identifier.identify(docs).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(doc_id, lang) for doc_id, (_, lang) in rows]
    )
    assert all(
        (r.score == 0) if r.lang_pred == "und" else (0 < r.score <= 1) for r in actual
    )


def reference_features(word: str, size: int) -> list[str]:
    ngrams = [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]
    return [ngram for ngram in ngrams if ngram != " "] if size else [word]


def reference_identify_language(training: list[tuple], text: str) -> tuple:
    counts = defaultdict(Counter)
    words = re.findall(r"[^\W\d_]+", text.lower())
    for _, training_text, lang in training:
        for size in range(6):
            for word in training_text.split():
                counts[size, lang].update(reference_features(word, size))

    def score_feature(size: int, lang: str, feature: str) -> float:
        min_freq = min(
            min(counts[size, code].values()) / counts[size, code].total()
            for code in SYLLABLES
        )
        freq = counts[size, lang][feature] / counts[size, lang].total()
        return math.log10(freq / min_freq) + 0.5 if freq else 0

    scores = Counter(dict.fromkeys(SYLLABLES, 0))
    for word in words:
        for size in (0, 5, 4, 3, 2, 1):
            features = reference_features(word, size)
            if known := [
                f
                for f in features
                if any(f in counts[size, code] for code in SYLLABLES)
            ]:
                scores.update(
                    {
                        code: np.mean([score_feature(size, code, f) for f in known])
                        for code in SYLLABLES
                    }
                )
                break
    ((best_lang, best_score),) = scores.most_common(1)
    return best_lang, 1 / sum(
        10 ** ((score - best_score) / len(words) ** 0.5) for score in scores.values()
    )


def test_languages_and_scores_match_reference(spark, small_batches):
    training = [
        (n, TextGenerator(n, lang).prose(60), lang)
        for lang in SYLLABLES
        for n in range(5)
    ]
    generator, syllables = TextGenerator(9), [
        syllable for lang in SYLLABLES for syllable in SYLLABLES[lang]
    ]
    syllables += " ,7" * 5
    texts = [
        "".join(generator.choices(syllables, k=6)).title() + "a" for _ in range(60)
    ]
    identifier = fit_language_identifier(
        create_documents_df(spark, training), max_features=500
    )
    actual = sorted(
        identifier.identify(create_documents_df(spark, enumerate(texts))).collect()
    )
    for row, text in zip(actual, texts, strict=True):
        language, score = reference_identify_language(training, text)
        assert row[1:] == (language, pytest.approx(score, rel=1e-5))


def test_results_are_unchanged_when_features_exceed_broadcast_limit(spark):
    training = [
        (n, TextGenerator(n, lang).prose(100), lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    training = create_documents_df(spark, [*training, (0, "schkeitung", "en")])
    texts = [
        "schkeitung",
        "schkeitungverlichtz",
        *(TextGenerator(50, lang).prose(3) for lang in SYLLABLES),
    ]
    docs = create_documents_df(spark, with_edge_case_rows(texts))
    expected = fit_language_identifier(training).identify(docs)
    assert collect_by_doc_id(expected)[0].lang_pred == "en"
    for max_features in (0, 2000):
        identifier = fit_language_identifier(training, max_features=max_features)
        assert_same_rows(identifier.identify(docs), expected.collect())
    assert identifier.identify(create_documents_df(spark, [(1, None)])).collect() == [
        (1, "und", 0.0)
    ]


def test_empty_training_set_predicts_undetermined_language(spark):
    identifier = fit_language_identifier(create_documents_df(spark, []))
    assert identifier.identify(create_documents_df(spark, [(1, "word")])).collect() == [
        (1, "und", 0.0)
    ]
    assert identifier.identify(create_documents_df(spark, [])).collect() == []


def test_sample_accuracy_on_held_out_documents(spark, folders):
    predictions = collect_by_doc_id(document_languages(spark, folders["sample"]))
    labels = (
        open_duckdb_session(folders["sample"])
        .sql("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    correct = [
        predictions[doc_id].lang_pred == lang
        for doc_id, lang in labels
        if predictions[doc_id].held_out
    ]
    assert (
        len(predictions) == len(labels)
        and len(correct) > len(labels) / 5
        and np.mean(correct) >= 0.98
    )
