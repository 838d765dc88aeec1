"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir). Its output is checkpointed as Parquet on shared storage and
read back as the next stage's input, so losing an executor recomputes at most part of one stage.
All stages but the last preserve their input columns.

All stages process long texts without truncation, treat null text as empty, and return empty output
for empty input. Extra columns pass through, even if their names collide with a stage's internal
columns, until the last stage drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfprice.llm.decontamination import drop_contaminated
from shelfprice.llm.quality_rules import fit_quality_rules
from shelfprice.llm.queries import multilingual_tokenizer, read_table
from shelfprice.llm.repeats import trim_repeats
from shelfprice.llm.simhash import drop_near_duplicates
from shelfprice.llm.tasks import settle


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their perplexity range.

    Null text counts as too short, range bounds are inclusive, and duplicate rows are either all
    kept or all dropped.
    """
    return fit_quality_rules(docs).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the lowest id in each group.

    Duplicate rows collapse to one row, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 100 bytes or more, and recompute ``n_chars``.

    When two documents share a passage, the one with the lower id keeps it.
    """
    trimmed = trim_repeats(docs, min_bytes=100)
    if "n_chars" not in docs.columns:
        return trimmed
    return trimmed.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null text never matches, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Null text produces no ids, and duplicate rows are preserved.
    """
    return multilingual_tokenizer(spark).round_trip(docs)


STAGES = [
    ("quality_rules", keep_good_text),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the resulting token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
