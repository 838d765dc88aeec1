"""A document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and there are no labelled negatives. The negative risk is the
risk on unlabelled text minus the contribution of the positives, weighted by the class prior. The
true value is non-negative, so training reverses the gradient whenever the estimate falls below zero
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", NeurIPS 2017). The
prior is estimated from the score range in which unlabelled text most resembles trusted text (Garg
et al., "Mixture Proportion Estimation and PU Learning", NeurIPS 2021).

Unlabelled data is hash-partitioned into shards. Each pass trains the linear model independently on
every shard, then averages the weights in Spark.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    xxhash64,
)

from shelfprice.llm.arrays import to_byte_buffer, sigmoid
from shelfprice.llm.documents import text_or_empty
from shelfprice.llm.tasks import make_batch_udf, map_batches, settle
from shelfprice.llm.text_features import N_FEATURES, Norms, feature_levels
from shelfprice.operators.joins import skew_safe_join

MAX_TRUSTED = 16_384
_SHARD_ROWS = 4096
_BATCH_ROWS = 512
_STEPS = 200
_RATE = 2.0
_MOMENTUM = 0.9
_DECAY = 1e-4
# Unlabelled data may contain no noise to learn from, so the anomaly weight starts out negative.
_ANOMALY_WEIGHT = -40


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``features``, computed only from its full text."""
    text = make_valid_utf8(text_or_empty())
    features = make_batch_udf(docs.sparkSession, feature_levels, "binary", 1 << 20)(
        text
    )
    return settle(docs.select("doc_id", features.alias("features")), "quality-features")


def _decode_feature_levels(features: pa.Array) -> np.ndarray:
    return to_byte_buffer(features)[0].reshape(-1, N_FEATURES)


def risk_gradient(
    weights: np.ndarray,
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    prior: float | None,
) -> np.ndarray:
    """Compute the gradient for minimizing the non-negative PU risk under the sigmoid loss.

    If ``prior`` is None, use the balanced error instead, whose ranking is independent of the prior.
    """
    trusted_scores = sigmoid(trusted @ weights)
    unlabelled_scores = sigmoid(unlabelled @ weights)
    trusted_grad = (trusted_scores * (1 - trusted_scores)) @ trusted / len(trusted)
    unlabelled_grad = (
        (unlabelled_scores * (1 - unlabelled_scores)) @ unlabelled / len(unlabelled)
    )
    if prior is None:
        return unlabelled_grad - trusted_grad
    negative_risk_grad = unlabelled_grad - prior * trusted_grad
    if unlabelled_scores.mean() < prior * trusted_scores.mean():
        return -negative_risk_grad
    return negative_risk_grad - prior * trusted_grad


def _run_gradient_descent(
    weights: np.ndarray,
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    prior: float | None,
) -> np.ndarray:
    def get_batch(rows: np.ndarray, step: int) -> np.ndarray:
        n_batches = max(1, len(rows) // _BATCH_ROWS)
        return rows[step % n_batches :: n_batches]

    velocity = np.zeros_like(weights)
    for step in range(_STEPS):
        gradient = risk_gradient(
            weights, get_batch(trusted, step), get_batch(unlabelled, step), prior
        )
        velocity = _MOMENTUM * velocity + gradient + _DECAY * weights
        weights = weights - _RATE * (1 - step / _STEPS) * velocity
    return weights


def _average_over_shards(
    shards_df: DataFrame, shard_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``shard_fn`` to each shard's feature levels and return the row-count-weighted mean."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for shard in batch["features"]:
            values = shard_fn(_decode_feature_levels(shard.values)).astype(np.float64)
            row_counts = np.full(len(values), len(shard))
            yield {"at": np.arange(len(values)), "value": values, "n": row_counts}

    means = map_batches(
        shards_df, process_batch, "at long, value double, n long"
    ).groupBy("at")
    means = sorted(means.agg(expr("sum(value * n) / sum(n)")).collect())
    return np.array([mean for _, mean in means], np.float32)


def _estimate_best_bin_prior(
    trusted_tail: np.ndarray, unlabelled_tail: np.ndarray, *sample_sizes: int
) -> float:
    """Estimate the prior as the ratio of tail fractions with the lowest 90% upper bound."""
    margin = sum(math.sqrt(math.log(40) / (2 * size)) for size in sample_sizes)
    best_bin = np.argmin((unlabelled_tail + margin) / trusted_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / trusted_tail[best_bin], 0.01, 0.99)
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over normalized features, with the class prior used in training."""

    norms: Norms
    weights: np.ndarray
    prior: float | None

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row of ``extract_features`` output.

        Scores range from 0 to 1, and higher is better. Null text is scored as empty, and identical
        texts get identical scores. Null ids and duplicate rows are preserved, extra columns are
        ignored, and empty input gives empty output.
        """

        def score_batch(features: pa.Array) -> pa.Array:
            terms = self.norms.inputs(_decode_feature_levels(features)) * self.weights
            return pa.array(sigmoid(terms.sum(axis=1, dtype=np.float64)))

        score_col = make_batch_udf(features_df.sparkSession, score_batch, "double")(
            "features"
        )
        return features_df.select("doc_id", score_col.alias("score"))


def _sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows, selected and ordered by hash."""
    distinct_df = settle(df.distinct(), "trusted")
    fraction = max_rows / max(distinct_df.count(), 1)
    return (
        distinct_df.filter(F.abs(hash_col / 2.0**63) <= fraction)
        .orderBy(hash_col)
        .limit(max_rows)
    )


def _sample_feature_levels(features_df: DataFrame, max_rows: int) -> np.ndarray:
    """Collect the feature levels of up to ``max_rows`` sampled rows to the driver."""
    sample = _sample_by_hash(
        features_df.select("features"), xxhash64("features"), max_rows
    ).toArrow()
    return _decode_feature_levels(sample["features"].combine_chunks())


def sample_trusted_rows(
    features_df: DataFrame, ids_df: DataFrame, max_trusted: int = MAX_TRUSTED
) -> DataFrame:
    """Return the ``features`` that training would sample from the ``doc_id`` values in ``ids_df``.

    Only ids and hashes are shuffled, and at most ``max_trusted`` hashes are broadcast. Null and
    unknown ids match nothing, duplicate ids count once, and extra columns are ignored.
    """
    hash_col = xxhash64("features")
    hashes_df = features_df.select("doc_id", hash_col.alias("hash"))
    # Use an inner join: Spark would push a semi join below the hashing and shuffle the features.
    matched_df = skew_safe_join(
        hashes_df, ids_df.select("doc_id").distinct(), ["doc_id"], "inner"
    )
    sample_df = broadcast(
        _sample_by_hash(matched_df.select("hash"), col("hash"), max_trusted)
    )
    return (
        features_df.select("features")
        .join(sample_df, hash_col == col("hash"), "left_semi")
        .distinct()
    )


def fit_quality_classifier(
    trusted_df: DataFrame,
    unlabelled_df: DataFrame,
    *,
    prior: float | None = None,
    max_trusted: int = MAX_TRUSTED,
    passes: int = 2,
) -> QualityClassifier:
    """Fit a classifier on ``extract_features`` output for trusted and mixed-quality documents.

    Uses at most ``max_trusted`` trusted rows and all unlabelled rows. Duplicates count once. The
    class ``prior`` is estimated unless provided. With fewer than two trusted texts or no unlabelled
    ones, training is skipped and every score is 0.5.
    """
    trusted_levels = _sample_feature_levels(trusted_df, max_trusted)
    n_unlabelled = unlabelled_df.count()
    norms = Norms.of(trusted_levels)
    weights = np.zeros(N_FEATURES + 2, np.float32)
    if len(trusted_levels) < 2 or not n_unlabelled:
        return QualityClassifier(norms, weights, prior)
    normalize, weights[N_FEATURES] = norms.inputs, _ANOMALY_WEIGHT
    trusted_broadcast = unlabelled_df.sparkSession.sparkContext.broadcast(
        trusted_levels
    )
    shard_id = pmod(xxhash64("features"), lit(math.ceil(n_unlabelled / _SHARD_ROWS)))
    shard_features = sort_array(collect_set("features")).alias("features")
    shards_df = settle(
        unlabelled_df.groupBy(shard_id).agg(shard_features).select("features"),
        "unlabelled",
    )

    def run_training_pass(
        initial_weights: np.ndarray, row_slice: slice, prior: float | None
    ) -> np.ndarray:
        def train_shard(levels: np.ndarray) -> np.ndarray:
            return _run_gradient_descent(
                initial_weights,
                normalize(trusted_broadcast.value[row_slice]),
                normalize(levels),
                prior,
            )

        return _average_over_shards(shards_df, train_shard)

    # Hold out half of the trusted rows so that the prior is estimated from out-of-sample scores.
    ranking_weights = weights = run_training_pass(weights, slice(0, None, 2), None)
    if prior is None:
        held_out_scores = normalize(trusted_levels[1::2]) @ ranking_weights
        thresholds = np.quantile(held_out_scores, np.arange(200) / 200, method="lower")

        def get_tail_fractions(scores: np.ndarray) -> np.ndarray:
            return (scores[:, None] >= thresholds).mean(axis=0)

        unlabelled_tail = _average_over_shards(
            shards_df,
            lambda levels: get_tail_fractions(normalize(levels) @ ranking_weights),
        )
        prior = _estimate_best_bin_prior(
            get_tail_fractions(held_out_scores),
            unlabelled_tail,
            len(held_out_scores),
            n_unlabelled,
        )
    for _ in range(passes):
        weights = run_training_pass(weights, slice(None), prior)
    return QualityClassifier(norms, weights, prior)
