"""Queries that run the text operators with standard settings on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    get,
    least,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from shelfprice.llm.bpe import Tokenizer
from shelfprice.llm.chat import audit_conversations, format_conversations
from shelfprice.llm.collocations import mine_collocations
from shelfprice.llm.decontamination import flag_contaminated
from shelfprice.llm.documents import assign_fold
from shelfprice.llm.jaccard_join import find_jaccard_components
from shelfprice.llm.language_id import fit_language_identifier
from shelfprice.llm.lm_scoring import fit_language_model
from shelfprice.llm.main_text import extract_main_text
from shelfprice.llm.quality_classifier import (
    extract_features,
    fit_quality_classifier,
    sample_trusted_rows,
)
from shelfprice.llm.quality_rules import fit_quality_rules
from shelfprice.llm.repeats import remove_repeats
from shelfprice.llm.simhash import find_near_duplicates
from shelfprice.llm.tasks import settle
from shelfprice.llm.whitening import exact_deviation, fit_whitening, clean_vectors

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
# Scale (steps per unit) and zero point for quantizing embeddings to integers before whitening.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Tokenizer(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules."""
    docs = read_table(spark, sf_dir, "documents")
    return fit_quality_rules(docs).judge(docs)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = assign_fold(4).eqNullSafe(2)
    predictions_df = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def conversation_digests(
    spark: SparkSession, sf_dir: str, extra_turns_df: DataFrame | None = None
) -> DataFrame:
    """Compute digests of each conversation from its formatted text and loss mask."""
    turns_df = read_table(spark, sf_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    turns_df = (
        turns_df if extra_turns_df is None else turns_df.unionByName(extra_turns_df)
    )
    return audit_conversations(format_conversations(turns_df))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group at Hamming radius 3."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=3, radius=3
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the positive labels."""
    features_df = extract_features(read_table(spark, sf_dir, "documents"))
    held_out = assign_fold(5).eqNullSafe(0)
    positives_df = read_table(spark, sf_dir, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    classifier = fit_quality_classifier(
        sample_trusted_rows(features_df, positives_df), features_df
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scores_df = classifier.score(features_df)
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return multilingual_tokenizer(spark).round_trip(docs).drop("ids")


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's probability under language models trained on a 90% split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = assign_fold(10).eqNullSafe(0)
    scores_df = fit_language_model(docs.filter(~held_out)).score(docs)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining text."""
    return remove_repeats(read_table(spark, sf_dir, "documents"), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs, benchmark_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark_df)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize valid embeddings and whiten them with 16 components fitted on the distinct vectors.

    Returns one row per embedding and component. Null ids and duplicate rows are preserved, and
    values too large to quantize are clipped.
    """

    def quantize(value: Column) -> Column:
        return (
            least(floor(GRID_STEPS * value), lit(2**63 - 1 - GRID_ORIGIN)) + GRID_ORIGIN
        )

    vectors_df = clean_vectors(read_table(spark, sf_dir, "embeddings"), "embedding")
    vectors_df = vectors_df.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    distinct_df = settle(vectors_df.select("vector").distinct(), "distinct-vectors")
    model = fit_whitening(distinct_df, "vector", components=16)
    explained_variance_ratios = lit(
        (model.variances / model.total_variance).tolist()
    ).cast("array<double>")
    vectors_df = vectors_df.withColumn(
        "deviation", exact_deviation(distinct_df, "vector")
    )
    return vectors_df.select(
        "vec_id", "deviation", posexplode(model.whitened(vectors_df, "vector"))
    ).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(explained_variance_ratios, "pos").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def overlapping_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of three-word shingles, with a 90% threshold."""
    return find_jaccard_components(
        read_table(spark, sf_dir, "documents"), shingle_words=3, percent=90
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's 2,000 strongest collocations that occur at least 100 times."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))
