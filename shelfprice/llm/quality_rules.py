"""Filter out documents that are too short, too repetitive, or perplexity outliers.

Gibberish and symbol-heavy text have higher perplexity than prose, while lists and boilerplate have
lower perplexity. Each language gets an acceptance band around its median perplexity. The band is
wider for short texts, whose perplexity has higher sampling variance.

Duplicated text would bias the language model, so exact and verified near duplicates count once in
both the model and the bands. Every document is checked against both bounds, regardless of its
duplicate count, using its leave-one-out perplexity. See ``own_bits`` for how this is computed from
the model's probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log2, median, sqrt, struct

from shelfprice.llm import kneser_ney
from shelfprice.llm.arrays import (
    HashGroups,
    factorize,
    lengths_to_offsets,
    segment_ids,
    expand_ranges,
    struct_array,
    sums,
)
from shelfprice.llm.copies import (
    deduplicate_texts,
    mark_originals,
    split_by_bloom_filter,
    text_key,
)
from shelfprice.llm.documents import text_or_empty
from shelfprice.llm.shards import key_hashes
from shelfprice.llm.tasks import make_batch_udf, settle
from shelfprice.llm.words import Spans, Words, is_any_of
from shelfprice.operators.joins import skew_safe_join
from shelfprice.workspace import scratch_scope

SYMBOLS = "#*$%&|<>"
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_SCALE_FACTOR = 1.4826
# A window of _QUOTED_TOKENS tokens averaging under _QUOTED_BITS bits is treated as a quotation.
_QUOTED_TOKENS, _QUOTED_BITS = 8, 4
# Quoted passages are excluded from scoring only if at least this many tokens remain.
_MIN_OWN_TOKENS = 25


@dataclass(frozen=True)
class QualityPolicy:
    """Thresholds for the quality rules.

    A band extends ``deviations`` robust standard deviations of log perplexity on either side of
    the median, and at least a factor of ``min_ratio_below`` and ``min_ratio_above``. It narrows
    with the square root of the word count, capped at ``settled_words``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 3.75
    min_ratio_below: float = 4.0
    min_ratio_above: float = 2.0
    settled_words: int = 400

    def certainty(self, n_words: Column) -> Column:
        """Return the factor by which averaging over ``n_words`` reduces the standard error."""
        return sqrt(least(greatest(n_words, lit(1)), lit(self.settled_words)))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    raw_lines = pc.split_pattern(texts, "\n")
    lines = Words.among(
        raw_lines, pc.not_equal(pc.ascii_trim_whitespace(raw_lines.flatten()), "")
    )
    line_ids = factorize(segment_ids(lines.offsets) * len(lines.vocabulary) + lines.ids)
    return sums(
        np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0, lines.offsets
    )


def _count_repeated_words(words: Spans) -> np.ndarray:
    text_ids = segment_ids(words.offsets).view(np.uint64)
    hashes = words.hashes
    trigram_hashes = key_hashes([text_ids[2:], hashes[2:], hashes[1:-1], hashes[:-2]])
    trigram_groups = HashGroups(
        trigram_hashes, np.flatnonzero(text_ids[:-2] == text_ids[2:])
    )
    counts = np.diff(trigram_groups.offsets)
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[
        trigram_groups.order[np.repeat(counts > 1, counts)][:, None] + np.arange(3)
    ] = True
    return sums(is_repeated, words.offsets)


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = Spans.of(texts)
    n_whitespace = pc.binary_length(texts).to_numpy() - sums(
        words.lengths, words.offsets
    )
    return struct_array(
        n_words=words.counts,
        word_chars=pc.utf8_length(texts).to_numpy() - n_whitespace,
        n_symbols=np.diff(
            np.flatnonzero(is_any_of(words.data, SYMBOLS)).searchsorted(words.bounds)
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
    )


def _adapt_probabilities(
    probabilities: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Interpolate in place with each text's earlier skip-bigrams (tokens two positions apart)."""
    text_ids = segment_ids(offsets).view(np.uint64)
    contexts = HashGroups(
        key_hashes([text_ids[2:], tokens[:-2]]),
        np.flatnonzero(text_ids[2:] == text_ids[:-2]),
    )
    group_sizes = np.diff(contexts.offsets)
    positions = contexts.order[np.repeat(group_sizes > 2, group_sizes)] + 2
    group_sizes = group_sizes[group_sizes > 2]
    starts = lengths_to_offsets(group_sizes)
    context_counts = expand_ranges(np.zeros_like(group_sizes), group_sizes)
    pairs = HashGroups(
        key_hashes([segment_ids(starts).view(np.uint64), tokens[positions]])
    )
    pair_counts = context_counts.copy()
    pair_counts[pairs.order] = expand_ranges(
        np.zeros_like(pairs.firsts), np.diff(pairs.offsets)
    )
    cumulative_distinct = lengths_to_offsets(pair_counts == 0)
    n_distinct = cumulative_distinct[:-1] - np.repeat(
        cumulative_distinct[starts[:-1]], group_sizes
    )
    smoothed_counts = (
        np.maximum(pair_counts - 1, 0)
        + np.maximum(n_distinct, 1) * probabilities[positions]
    )
    probabilities[positions] = smoothed_counts / np.maximum(context_counts, 1)
    return probabilities


def own_bits(
    probabilities: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return each text's total surprisal in bits and its token count, excluding quoted passages.

    Trigrams miss the structure of a list because every item is different. Probabilities are
    therefore interpolated with the text's earlier skip-bigrams, using a discount of one, which has
    little effect on prose. Passages shared with other texts, such as licences or quotations, say
    nothing about the rest of the text, so they are excluded unless too few tokens would remain.
    """
    bits = -np.log2(_adapt_probabilities(probabilities, tokens, offsets))
    text_ids = segment_ids(offsets)
    is_scored = np.ones(len(bits), bool)
    lookahead = _QUOTED_TOKENS - 1
    is_scored[offsets[:-1]] = False
    window_bits = sum(
        bits[i : max(len(bits) - lookahead, 0) + i] for i in range(_QUOTED_TOKENS)
    )
    quote_starts = np.flatnonzero(window_bits < _QUOTED_TOKENS * _QUOTED_BITS)
    quote_starts = quote_starts[
        is_scored[quote_starts]
        & (text_ids[quote_starts] == text_ids[quote_starts + lookahead])
    ]
    is_scored[quote_starts[:, None] + np.arange(_QUOTED_TOKENS)] = False
    is_scored |= (sums(is_scored, offsets) < _MIN_OWN_TOKENS)[text_ids]
    is_scored[offsets[:-1]] = False
    return sums(bits * is_scored, offsets), sums(is_scored, offsets)


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(text_key("lang"), text_or_empty(), text_or_empty("lang"))


def _bands(entropies_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Compute each language's median entropy (``centre``) and ``spread``, scaled to one word."""
    originals_df = entropies_df.filter("original AND judged_words > 0")
    # An exact median keeps a count per distinct value, so round to bound the aggregation state.
    medians_df = originals_df.groupBy("lang").agg(
        median(F.round("entropy", 2)).alias("centre")
    )
    deviation = F.abs(col("entropy") - col("centre")) * policy.certainty(
        col("judged_words")
    )
    spread = (_MAD_SCALE_FACTOR * median(F.round(deviation, 2))).alias("spread")
    bands_df = (
        skew_safe_join(originals_df, medians_df, ["lang"])
        .groupBy("lang", "centre")
        .agg(spread)
    )
    return settle(bands_df, "perplexity-bands")


@dataclass(frozen=True)
class QualityRules:
    """A fitted quality filter: thresholds, training ``texts``, their ``entropies`` and bands."""

    policy: QualityPolicy
    texts: DataFrame
    entropies: DataFrame
    bands: DataFrame

    def _entropies_of(self, docs: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return entropies for training and unseen texts, recounting n-grams if any are unseen."""
        unseen_df = skew_safe_join(
            keys_df.select("key"), self.entropies.select("key"), ["key"], "left_anti"
        )
        if unseen_df.isEmpty():
            return self.entropies
        texts_df = self.texts.union(_select_keyed_texts(docs))
        flags_df = self.entropies.filter("original").select("key", "original")
        flags_df = flags_df.union(
            unseen_df.distinct().withColumn("original", lit(False))
        )
        texts_df = (
            deduplicate_texts(texts_df, texts_df)
            .join(flags_df, "key")
            .withColumn("counted", lit(False))
        )
        entropies_df = kneser_ney.entropies(
            kneser_ney.store_text_batches(texts_df), own_bits
        )
        return self.entropies.union(entropies_df.filter("NOT original"))

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        metrics_udf = make_batch_udf(
            docs.sparkSession, _compute_metrics, _METRICS_SCHEMA, 1 << 19
        )
        metrics_df = docs.select(
            "doc_id", text_key("lang"), metrics_udf(text_or_empty()).alias("measures")
        )
        metrics_df = settle(
            metrics_df.select("doc_id", "measures.*", "key"), "measures"
        )

        policy = self.policy
        centre = col("centre")
        n_words = col("n_words")
        half_width = (
            policy.deviations * col("spread") / policy.certainty(col("judged_words"))
        )
        lower_bound = centre - greatest(half_width, log2(lit(policy.min_ratio_below)))
        upper_bound = centre + greatest(half_width, log2(lit(policy.min_ratio_above)))
        is_repetitive = (
            100 * col("n_repeat_words") > policy.max_repeat_percent * n_words
        )
        base_failed = (n_words < policy.min_words) | is_repetitive
        is_outlier = col("entropy").between(lower_bound, upper_bound).eqNullSafe(False)
        entropy_bands_df = skew_safe_join(
            self._entropies_of(docs, metrics_df), self.bands, ["lang"], "inner"
        )
        return skew_safe_join(
            metrics_df, entropy_bands_df.drop("lang", "original"), ["key"]
        ).select(
            *metrics_df.columns,
            base_failed.alias("base_failed"),
            (~(base_failed | is_outlier)).alias("kept"),
            (2 ** col("entropy")).alias("perplexity"),
            (2**lower_bound).alias("lowest_perplexity"),
            (2**upper_bound).alias("highest_perplexity"),
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, metrics, pass flag (``kept``), perplexity and bounds.

        ``word_chars`` counts code points in words, and ``n_symbols`` counts those in ``SYMBOLS``.
        ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
        ``n_repeat_words`` counts words in repeated trigrams. ``base_failed`` flags text that is too
        short or too repetitive, regardless of perplexity.

        Null text is treated as empty and fails the length check. Documents without a language form
        their own group. Languages not seen during fitting have no band, so only the other rules
        apply. Perplexity bounds are inclusive, and long texts are not truncated. Null ids and
        duplicate rows are preserved, extra columns are ignored, and empty input gives empty output.
        """
        return self._verdicts(docs).drop("key")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass ``judge``, with all columns. Most rows avoid a shuffle."""
        rejected_df = self._verdicts(docs).filter("NOT kept").select("key").distinct()
        rejected_df = settle(rejected_df, "rejected")
        keyed_df = docs.select(struct("*").alias("doc"), text_key("lang"))
        maybe_rejected_df, passed_df = split_by_bloom_filter(
            keyed_df, rejected_df, "key"
        )
        return passed_df.union(
            skew_safe_join(maybe_rejected_df, rejected_df, ["key"], "left_anti")
        ).select("doc.*")


def fit_quality_rules(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> QualityRules:
    """Fit the language model and perplexity bands on all of ``docs``, counting duplicates once."""
    texts_df = _select_keyed_texts(docs)
    with scratch_scope(docs.sparkSession):
        batches = kneser_ney.store_text_batches(
            mark_originals(texts_df).withColumn("counted", lit(True))
        )
    entropies_df = kneser_ney.entropies(batches, own_bits)
    return QualityRules(policy, texts_df, entropies_df, _bands(entropies_df, policy))
