"""Per-language interpolated modified Kneser-Ney word models, with n-grams counted in Spark.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
All n-grams are counted without pruning. The resulting model is several times the size of its
corpus, so it is never materialized in one place. Each shard builds a sorted hash array and returns
the entries that each text batch needs, also in hash order. Words are shuffled as integer token
IDs, with smaller IDs assigned to more frequent words.

The model memorizes its training texts, including gibberish, so it supports leave-one-out scoring,
which excludes a text's own counts.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfprice.llm.arrays import (
    HashGroups,
    binary_array,
    to_byte_buffer,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    sums,
)
from shelfprice.llm.batches import MAX_SLICES, Batches, Table
from shelfprice.llm.packing import split_byte_planes
from shelfprice.llm.shards import Columns, RecordLayout, Tally, key_hashes
from shelfprice.llm.words import BYTES_PER_NEW_WORD, BYTES_PER_WORD, Spans, xxh64

# Maps (probabilities, tokens, text offsets) to each text's total bits and number of scored tokens.
# The inputs include the start and end tokens of each text. A start token has probability 1.
Measure = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_START, _END = 0, 1
# Number of statistics propagated from each n-gram order to the next lower one. Singleton n-grams
# propagate nothing, because the lower order's raw counts already account for them:
#   for the suffix:   occurrences beyond the first
#   for the history:  raw count minus adjusted count
#   for the history:  two flags, for an adjusted count of exactly 2 and of 3 or more
#   for the history:  the adjusted count, if it is 3 or more
_PROPAGATED = 5
# Cap on the adjusted count in the count-of-counts tallies, which hold the number of n-grams and
# the sum of their counts per language, n-gram size and count class.
_NUM_COUNT_CLASSES = 5
_TALLY_LAYOUT = RecordLayout(keys=2, sums=2)
_TALLY_PART, _PASSED_PART = 0, 1


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return language-specific hashes of each text's start, word and end tokens, with offsets."""
    words = Spans.of(batch["text"])
    offsets = lengths_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _END, np.uint64)
    is_word = np.ones(offsets[-1], bool)
    is_word[offsets[:-1]] = is_word[offsets[1:] - 1] = False
    tokens[offsets[:-1]], tokens[is_word] = _START, words.hashes
    return (
        splitmix64(tokens + np.repeat(xxh64(batch["lang"]), words.counts + 2)),
        offsets,
    )


def _encode_batches(batches: Batches) -> Batches:
    """Replace the text column with token IDs, stored as one column per byte plane."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        return np.unique(_tokens(batch)[0], return_counts=True)

    def assign_token_ids(
        token_counts: Tally, _: Tally, available_ids: range
    ) -> list[Columns]:
        ranks = np.empty(len(token_counts.hashes), np.int64)
        ranks[np.argsort(-token_counts.sums[0], kind="stable")] = np.arange(len(ranks))
        return [[available_ids.start + available_ids.step * ranks]]

    def encode_batch(batch: pa.RecordBatch, token_ids: np.ndarray) -> pa.RecordBatch:
        tokens, offsets = _tokens(batch)
        for i, plane in enumerate(
            split_byte_planes(token_ids[0].take(HashGroups(tokens).inverse))
        ):
            batch = batch.append_column(f"byte_{i}", binary_array(plane, offsets))
        return batch.drop_columns("text")

    return batches.rewrite(
        [
            batches.ask(
                count_tokens, RecordLayout(), BYTES_PER_NEW_WORD, assign_token_ids
            )
        ],
        encode_batch,
    )


def _extract_ngrams(
    batch: pa.RecordBatch, size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram key columns for every token position, and the text offsets.

    The columns are the language's start token ID, the current token and the preceding tokens.
    """
    offsets = to_byte_buffer(batch["byte_0"])[1]
    tokens = np.zeros(offsets[-1], np.uint64)
    for i in range(8):
        if f"byte_{i}" in batch.column_names:
            tokens.view(np.uint8)[i::8] = to_byte_buffer(batch[f"byte_{i}"])[0]
    start_tokens = tokens[offsets[:-1]]
    grams = [np.repeat(start_tokens, np.diff(offsets)), tokens]
    for _ in range(size - 1):
        grams.append(np.roll(grams[-1], 1))
        grams[-1][offsets[:-1]] = start_tokens
    return grams, offsets


def _ngrams_to_count(size: int, batch: pa.RecordBatch) -> Columns:
    grams, offsets = _extract_ngrams(batch, size)
    return [
        *grams,
        np.repeat(batch["original"].to_numpy(zero_copy_only=False), np.diff(offsets)),
    ]


def _count_shard(order: int, grams: Tally, passed: Tally, _: range) -> list[Columns]:
    """Return a shard's entries, count-of-counts tallies and statistics for the next lower order.

    An entry holds an n-gram's raw count and the statistics propagated to it. Below the highest
    order, the adjusted count is the continuation count (the number of distinct preceding tokens),
    except at the start of a text, where no token precedes the n-gram.
    """
    (language, *tokens), (count,) = grams.keys, grams.sums
    size = len(tokens)
    propagated = passed.find(grams.hashes) if size < order else []
    adjusted = (count - propagated[0] if propagated else count) * (
        tokens[0] != language
    )
    count_classes = (
        size * (_NUM_COUNT_CLASSES + 1) + np.minimum(adjusted, _NUM_COUNT_CLASSES)
    ).view(np.uint64)
    tallies = Tally.of(
        [language, count_classes, np.ones(len(count), bool), adjusted], _TALLY_LAYOUT
    )
    results = [[count, *propagated], tallies.keys + tallies.sums]
    if size == 1:
        return results

    repeated = np.flatnonzero((count > 1) & (adjusted > 0))
    language, count, adjusted, *tokens = (
        c[repeated] for c in (language, count, adjusted, *tokens)
    )
    zeros = np.zeros_like(count)
    is_three_plus = adjusted > 2
    suffixes = [
        language,
        *tokens[:-1],
        (count - 1) * (tokens[-2] != language),
        *[zeros] * 4,
    ]
    histories = [language, *tokens[1:], zeros, count - adjusted]
    histories += [adjusted == 2, is_three_plus, is_three_plus * adjusted]
    lower_order_stats = Tally.of(
        list(map(np.concatenate, zip(suffixes, histories))),
        RecordLayout(size, _PROPAGATED),
    )
    return [*results, lower_order_stats.keys + lower_order_stats.sums]


def _tally_keys(order: int, batch: pa.RecordBatch) -> Columns:
    """Return the tally lookup keys for each text's language, by n-gram size and count class."""
    (language, _), offsets = _extract_ngrams(batch, 1)
    count_classes = np.arange(
        _NUM_COUNT_CLASSES + 1, (order + 1) * (_NUM_COUNT_CLASSES + 1), dtype=np.uint64
    )
    return np.repeat(language[offsets[:-1]], len(count_classes)), np.tile(
        count_classes, len(batch)
    )


def _estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate Chen-Goodman discounts for counts 0 to 3, using half the count if out of range."""
    n_ngrams = count_of_counts[:, 1:]
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        base_discount = n_ngrams[:, :1] / (n_ngrams[:, :1] + 2 * n_ngrams[:, 1:2])
        discounts = (
            counts - (counts + 1) * base_discount * n_ngrams[:, 1:4] / n_ngrams[:, :3]
        )
    discounts = np.where((discounts > 0) & (discounts < counts), discounts, counts / 2)
    return np.pad(discounts, ((0, 0), (1, 0)))


def _compute_history_totals(
    entries: np.ndarray, discounts: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the total adjusted count and discount mass of the n-grams extending each history."""
    count, _, adjustment, n2, n3_plus, sum3_plus = entries
    n1 = count - adjustment - 2 * n2 - sum3_plus
    count_classes = enumerate((n1, n2, n3_plus), start=1)
    discount_mass = sum(
        discounts[:, n].take(text_ids) * n_ngrams for n, n_ngrams in count_classes
    )
    return np.column_stack([count - adjustment, discount_mass])


def _compute_probabilities(
    batch: pa.RecordBatch, tallies: np.ndarray, *levels: np.ndarray
) -> tuple:
    """Return the ``Measure`` arguments from the batch's entries for each order, unigrams first."""
    order = len(levels)
    grams, offsets = _extract_ngrams(batch, order)
    text_ids, levels = segment_ids(offsets).astype(np.int32), [
        level.view(np.int64) for level in levels
    ]
    tallies = tallies.take(
        HashGroups(key_hashes(_tally_keys(order, batch))).inverse, axis=1
    )
    count_of_counts, count_sums = tallies.reshape(2, len(batch), order, -1).astype(
        np.float64
    )

    # Aggregate a text's contribution to each count at the n-gram's first position in that text.
    held_out = batch["counted"].to_numpy(zero_copy_only=False)[text_ids] & (
        grams[1] != grams[0]
    )
    groups = HashGroups(key_hashes(grams))
    first_positions = groups.leaders(text_ids)
    probability = 0.0
    backoff_weight = 1.0
    for size in range(order, 0, -1):
        entries = levels[size - 1]
        discounts = _estimate_discounts(count_of_counts[:, size - 1])
        count = (entries[0] - entries[1] if size < order else entries[0]).take(
            groups.inverse
        )
        removed = np.minimum(
            np.bincount(first_positions, held_out, len(text_ids)).astype(np.int64),
            count,
        )
        remaining = count - removed.take(first_positions)
        discount = discounts.take(4 * text_ids + np.minimum(remaining, 3))
        discount_delta = (
            discounts.take(4 * text_ids + np.minimum(count, 3)) - discount
        ) * (removed > 0)
        held_out = removed * (grams[size - 1] == grams[0])
        held_out = np.maximum(held_out, (remaining == 0) & (removed > 0))
        if size > 1:
            groups = HashGroups(key_hashes(grams[:size]))
            first_positions = groups.leaders(text_ids)
            history_totals = _compute_history_totals(
                levels[size - 2], discounts, text_ids.take(groups.firsts)
            )
            history_ids = np.roll(groups.inverse, 1)
            text_history_ids = np.roll(first_positions, 1)
        else:
            discount_mass = (
                count_of_counts[:, 0]
                * discounts[:, np.minimum(range(_NUM_COUNT_CLASSES + 1), 3)]
            ).sum(axis=1)
            history_totals = np.column_stack(
                [count_sums[:, 0].sum(axis=1), discount_mass]
            )
            history_ids = text_history_ids = text_ids
        total, discount_mass = history_totals.take(history_ids, axis=0).T
        total -= np.bincount(text_history_ids, removed).take(text_history_ids)
        discount_mass -= np.bincount(text_history_ids, discount_delta).take(
            text_history_ids
        )
        discount_mass[total == 0] = total[total == 0] = 1
        probability += backoff_weight * (remaining - discount) / total
        backoff_weight *= discount_mass / total
    # All out-of-vocabulary words share one extra entry in the language's vocabulary.
    probability += (
        backoff_weight / (count_of_counts[:, 0, 1:].sum(axis=1) + 1)[text_ids]
    )
    probability[offsets[:-1]] = 1
    return probability, grams[1], offsets


def all_bits(probabilities: np.ndarray, _: np.ndarray, offsets: np.ndarray) -> tuple:
    """Score all words and the end token of each text. This is the default ``Measure``."""
    return sums(-np.log2(probabilities), offsets), np.diff(offsets) - 1


def _compute_entropies(
    measure: Measure, batch: pa.RecordBatch, *answers: np.ndarray
) -> pa.Table:
    bits, n_tokens = measure(*_compute_probabilities(batch, *answers))
    metrics = {"judged_words": n_tokens - 1, "entropy": bits / n_tokens}
    return pa.table(
        {name: batch[name] for name in ("key", "lang", "original")} | metrics
    )


def store_text_batches(texts: DataFrame) -> Batches:
    """Store ``text``, ``lang``, ``key``, ``original`` and ``counted``, which must be non-null."""
    return Batches.of(texts.select("text", "lang", "key", "original", "counted"))


def entropies(
    batches: Batches,
    measure: Measure = all_bits,
    order: int = 3,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Compute each text's ``entropy`` (log2 perplexity) under a model of the ``original`` texts.

    The result also includes ``key``, ``lang``, ``original`` and ``judged_words``. A text marked as
    ``counted`` is scored leave-one-out: its own n-grams are subtracted from the counts, floored at
    zero. Discounts and vocabulary size still come from the full corpus. Each n-gram order is
    counted in up to ``max_slices`` steps. The batches are consumed and cannot be reused.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    batches = _encode_batches(batches)
    levels = []
    propagated = None
    for size in range(order, 0, -1):
        bytes_per_record, slice_limit = (
            (BYTES_PER_WORD, max_slices)
            if size > 1
            else (BYTES_PER_NEW_WORD, max_slices // 2)
        )
        map_fn = partial(_ngrams_to_count, size)
        reduce_fn = partial(_count_shard, order)
        levels.insert(
            0,
            batches.ask(
                map_fn,
                RecordLayout(size + 1),
                bytes_per_record,
                reduce_fn,
                propagated,
                slice_limit,
            ),
        )
        propagated = Table(
            levels[0].part(_PASSED_PART), RecordLayout(size, _PROPAGATED)
        )
        if size < order:
            levels[1].remove_part(_PASSED_PART)
    tallies_df = reduce(DataFrame.union, (level.part(_TALLY_PART) for level in levels))
    tallies = batches.ask(
        partial(_tally_keys, order),
        _TALLY_LAYOUT._replace(sums=0),
        BYTES_PER_NEW_WORD**2,
        lambda requested, stored, _: [stored.find(requested.hashes)],
        Table(tallies_df, _TALLY_LAYOUT),
    )
    schema = (
        "key string, lang string, original boolean, judged_words long, entropy double"
    )
    return batches.finish(
        [tallies, *levels], partial(_compute_entropies, measure), schema
    )
