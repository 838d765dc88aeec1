"""Tests for the positive-unlabelled (PU) classifier: risk, class prior and held-out accuracy."""

import numpy as np
import pytest

from shelfprice.llm.arrays import sigmoid
from shelfprice.llm.quality_classifier import (
    extract_features,
    fit_quality_classifier,
    risk_gradient,
)
from shelfprice.llm.queries import quality_scores
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    with_edge_case_rows,
)
from tests.support import open_duckdb_session


@pytest.mark.parametrize(("shift", "overfitted"), [(0, False), (3, True)])
def test_risk_gradient_matches_finite_differences(shift, overfitted):
    rng = np.random.default_rng(0)
    prior = 0.6
    weights = np.array([0.5, 0.2])
    trusted = rng.normal(shift, 1, (50, 2))
    unlabelled = rng.normal(-shift, 1, (80, 2))

    def negative_risk(w: np.ndarray) -> float:
        return sigmoid(unlabelled @ w).mean() - prior * sigmoid(trusted @ w).mean()

    def objective(w: np.ndarray) -> float:
        risk = prior * sigmoid(-trusted @ w).mean() + negative_risk(w)
        return -negative_risk(w) if overfitted else risk

    assert (negative_risk(weights) < 0) == overfitted
    gradient = [
        (objective(weights + h) - objective(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(2)
    ]
    assert risk_gradient(weights, trusted, unlabelled, prior) == pytest.approx(
        gradient, abs=1e-6
    )


def test_learns_prior_and_classes_without_negative_labels(spark):
    generator = TextGenerator(4)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " 404 "),
        lambda text: text[:9] * 60,
    ]
    texts = [generator.prose(120) for _ in range(600)]
    texts += [corruptions[n % 3](generator.prose(120)) for n in range(400)]
    rows = with_edge_case_rows([*texts, generator.prose(200_000)])
    features_df = extract_features(create_documents_df(spark, rows))
    classifier = fit_quality_classifier(
        features_df.filter("doc_id < 200"), features_df, max_trusted=150
    )
    assert classifier.prior == pytest.approx(0.6, abs=0.05)
    scored_rows = classifier.score(features_df).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores = dict(scored_rows)
    assert np.mean([(scores[n] >= 0.5) == (n < 600) for n in range(200, 1000)]) >= 0.98
    assert scores[None] == scores[1000] and scores[1001] == scores[1002] < 0.1


def test_ranks_noise_below_prose_and_matches_reference_trainer(spark):
    generator = TextGenerator(5)
    texts = [generator.prose(150) for _ in range(300)]
    texts += [
        f"{generator.prose(100)} {generator.prose(1 + n % 3).join(' ' * 60)}"
        for n in range(100)
    ]
    # Synthetic noise types absent from the unlabelled data: shuffled characters and random letters.
    noise = ["".join(generator.sample(text, len(text))) for text in texts[:20]]
    noise += [
        "".join(generator.choices("abcdefghijklmnopqrstuvwxyz    ", k=900))
        for _ in range(20)
    ]
    features_df = extract_features(
        create_documents_df(spark, enumerate([*texts, *noise, ""]))
    )
    trusted_df = features_df.filter("doc_id < 150")
    unlabelled_df = features_df.filter("doc_id < 400")
    classifier = fit_quality_classifier(trusted_df, unlabelled_df, prior=0.75)
    scores = np.array(
        [score for _, score in sorted(classifier.score(features_df).collect())]
    )
    assert scores[400:].max() < 0.1 and scores[:300].min() > 0.5

    levels = [
        np.frombuffer(features, np.uint8)
        for _, features in sorted(features_df.collect())
    ]
    inputs = classifier.norms.inputs(np.array(levels[:400]))
    weights = np.zeros(inputs.shape[1])
    is_trusted = np.arange(400) < 150
    for step in range(1500):
        # As in the library, warm up on the balanced error, whose ranking is independent of the prior.
        probs = sigmoid(inputs @ weights)
        prior = 0.5 if step < 500 else 0.75
        overfitted = step >= 500 and probs.mean() < prior * probs[:150].mean()
        negative_coeffs = 1 / 400 - prior * is_trusted / 150
        loss_coeffs = (
            -negative_coeffs
            if overfitted
            else negative_coeffs - prior * is_trusted / 150
        )
        weights -= 5 * (loss_coeffs * probs * (1 - probs)) @ inputs
    assert np.mean((inputs @ weights > 0) == (scores[:400] > 0.5)) >= 0.99


def test_scores_default_to_one_half_without_trusted_documents(spark):
    empty_df, single_row_df = (
        extract_features(create_documents_df(spark, rows)) for rows in ([], [(1, None)])
    )
    assert fit_quality_classifier(empty_df, single_row_df).score(
        single_row_df
    ).collect() == [(1, 0.5)]
    assert fit_quality_classifier(empty_df, empty_df).score(empty_df).collect() == []


def test_held_out_accuracy_on_sample_data(spark, folders):
    results = collect_by_doc_id(quality_scores(spark, folders["sample"]))
    labels = (
        open_duckdb_session(folders["sample"])
        .sql("SELECT doc_id, quality FROM labels")
        .fetchall()
    )
    for label in (0, 1):
        held_out = [
            results[n]
            for n, quality in labels
            if quality == label and results[n].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9
