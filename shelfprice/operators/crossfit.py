"""Out-of-fold probabilities: each row is scored by a model that was not trained on its label."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, pmod, shiftright, when, xxhash64

from shelfprice.functions.logic import total
from shelfprice.functions.numbers import or_zero
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.running import RunningAggregate, with_running_aggregates
from shelfprice.session import run_concurrently
from shelfprice.workspace import materialize

NUM_FOLDS = 4

# Partial sums reach the optimizer in nondeterministic order. Rounding hides the run-to-run noise.
WEIGHT_DECIMALS = 5
PROBABILITY_DECIMALS = 10


def _assign_folds(examples_df: DataFrame, label_col: str) -> DataFrame:
    """Assign groups to folds round-robin in hash order, so that no fold gets all of them."""
    groups_df = examples_df.groupBy("_group").agg(F.max(label_col).alias("_best_label"))
    aggregates = {"_dealt": RunningAggregate(F.sum, lit(1))}
    ranked_df = with_running_aggregates(
        groups_df, ["_best_label"], ["_group"], shiftright("_group", 54), aggregates
    )
    # Assign positive groups in ascending fold order and the rest in descending order to balance both.
    position = when(col("_best_label"), or_zero("_dealt")).otherwise(
        -1 - or_zero("_dealt")
    )
    return ranked_df.select(
        "_group", pmod(position, lit(NUM_FOLDS)).cast("int").alias("fold")
    )


def predict_out_of_fold(
    df: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, Column],
    label_col: str,
    group_col: str,
    output_col: str,
    penalty: float = 0.001,
) -> DataFrame:
    """Return the keys, the Boolean label and its logistic regression probability as ``output_col``.

    Rows that share a ``group_col`` value go to the same fold, and each fold is scored by a model
    trained on the labelled rows of the other folds. Unlabelled rows are also scored. Null and
    non-finite features are replaced with 0. If the training folds are missing a class, the
    smoothed positive rate is used instead of a model.
    """
    feature_cols = [feature.cast("double") for feature in features.values()]
    examples_df = materialize(
        df.select(
            *keys,
            label_col,
            xxhash64(group_col).alias("_group"),
            array(
                *[when(F.abs(x) < math.inf, x).otherwise(0.0) for x in feature_cols]
            ).alias("x"),
        ),
        "examples",
    )
    examples_df = materialize(
        skew_safe_join(examples_df, _assign_folds(examples_df, label_col), ["_group"]),
        "folds",
    )
    labelled_df = examples_df.filter(col(label_col).isNotNull())
    label_counts = labelled_df.groupBy("fold", label_col).count().collect()

    def fit_fold(holdout_fold: int) -> list[float]:
        """Fit on the other folds and return the coefficients followed by the intercept."""
        num_positive, num_negative = (
            sum(
                count
                for fold, label, count in label_counts
                if fold != holdout_fold and label == outcome
            )
            for outcome in (True, False)
        )
        if not (num_positive and num_negative):
            return [0.0] * len(feature_cols) + [
                math.log((num_positive + 1) / (num_negative + 1))
            ]
        train_df = labelled_df.filter(col("fold") != holdout_fold).select(
            col(label_col).cast("double").alias("label"),
            array_to_vector("x").alias("features"),
        )
        model = LogisticRegression(regParam=penalty, tol=1e-4).fit(train_df)
        return [
            round(float(w), WEIGHT_DECIMALS)
            for w in (*model.coefficients, model.intercept)
        ]

    # Run the first fit alone: threads that load the optimizer's classes concurrently can deadlock.
    first_fit, *remaining_fits = [partial(fit_fold, fold) for fold in range(NUM_FOLDS)]
    fold_weights = [first_fit(), *run_concurrently(df.sparkSession, *remaining_fits)]
    weights = col("weights")
    log_odds = (
        total(weights[i] * col("x")[i] for i in range(len(feature_cols)))
        + weights[len(feature_cols)]
    )
    return examples_df.withColumn("weights", lit(fold_weights)[col("fold")]).select(
        *keys,
        label_col,
        F.round(1 / (1 + exp(-log_odds)), PROBABILITY_DECIMALS).alias(output_col),
    )
