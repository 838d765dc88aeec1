"""Word-based language identification with character n-gram backoff for unseen words.

A word seen in any training language is scored by its log frequency in each language. An unseen word
is scored by the mean over its longest character n-grams seen in any language. See Jauhiainen et
al., "HeLI, a Word-Based Backoff Method for Language Identification" (VarDial 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, log10, make_valid_utf8

from shelfprice.llm.arrays import (
    HashArray,
    splitmix64,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    struct_array,
)
from shelfprice.llm.batches import Batches, Table
from shelfprice.llm.documents import text_or_empty
from shelfprice.llm.shards import Columns, RecordLayout, Tally
from shelfprice.llm.tasks import BATCH_BYTES, make_batch_udf, map_batches, settle
from shelfprice.llm.words import (
    BYTES_PER_NEW_WORD,
    MAX_LANGUAGES,
    Words,
    find_count_threshold,
    count_words,
    get_language_totals,
)

UNDETERMINED = "und"
_WHOLE_WORD = 0
# Log10 penalty for a feature missing from a language, relative to the rarest observed feature.
_MISSING_FEATURE_PENALTY = 0.5
# In the rare feature table, the low bits of each hash are replaced by the language ID.
_LANGUAGE_MASK = np.uint64(MAX_LANGUAGES - 1)


def _extract_letter_runs(words: pa.Array) -> Words:
    """Split each word into lowercase runs of letters, keeping combining marks after a letter."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(words), " ")
    return Words.of(pc.replace_substring_regex(padded, r"[^\pL\pM]\PL*", " "))


def _hash_ngrams(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each character n-gram and the index of its source word.

    Words are padded with a space on each side, but a lone space does not count as an n-gram.
    """
    padded = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy() + 2
    counts = np.maximum(lengths - size + 1 - 2 * (size == 1), 0)
    starts = expand_ranges(lengths_to_offsets(lengths)[:-1] + (size == 1), counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(size):
        hashes = hashes * 0x9E3779B97F4A7C15 + code_points[starts + i]
    return splitmix64(hashes), np.repeat(np.arange(len(words)), counts)


class _FeatureProfile:
    """Per-language gains (log frequency above the missing-feature penalty) for a feature type."""

    def __init__(
        self, hashes: np.ndarray, language_ids: np.ndarray, gains: np.ndarray
    ) -> None:
        order = np.argsort(hashes)
        offsets = run_offsets(hashes[order])
        n_features = len(offsets) - 1
        self._numbers = HashArray(
            hashes[order[offsets[:-1]]], np.arange(n_features, dtype="i4"), n_features
        )
        self._offsets = np.append(offsets, len(hashes)).astype(np.int32)
        self._languages = language_ids[order].astype(np.int16)
        self._gains = gains[order]

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the features that are missing from this profile in every language."""
        return self._numbers[hashes] == len(self._numbers)

    def totals(
        self, hashes: np.ndarray, word_ids: np.ndarray, shape: tuple
    ) -> np.ndarray:
        """Return summed gains by language and word, plus a final row of matched feature counts."""
        feature_ids = self._numbers[hashes]
        language_counts = self._offsets[feature_ids + 1] - self._offsets[feature_ids]
        entries = expand_ranges(self._offsets[feature_ids], language_counts)
        flat_indices = self._languages[entries].astype(np.int64) * shape[1] + np.repeat(
            word_ids, language_counts
        )
        gains = np.bincount(
            flat_indices, self._gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        return np.vstack(
            [gains, np.bincount(word_ids[language_counts > 0], minlength=shape[1])]
        )


def _hash_features(letter_runs: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each feature of one type and the index of its source word."""
    if size == _WHOLE_WORD:
        return letter_runs.hashes, np.arange(len(letter_runs.vocabulary))
    return _hash_ngrams(letter_runs.vocabulary, size)


def _batch_bytes(languages: list[str]) -> int:
    """Return the batch size in bytes, given that memory use grows with words times languages."""
    return min(BATCH_BYTES, 16 * BATCH_BYTES // len(languages))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: ``languages``, largest first, and profiles for words and each n-gram size.

    ``profiles`` holds the most frequent features, up to the broadcast limit, and ``rare`` the rest.
    """

    languages: list[str]
    profiles: list[_FeatureProfile]
    rare: Table | None = None
    fetched: _FeatureProfile | None = None

    def _mean_gains(
        self, size: int, hashes: np.ndarray, word_ids: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return the mean gain of known features by language and word, or zero if none is known."""
        shape = (len(self.languages), n_words)
        totals = self.profiles[size].totals(hashes, word_ids, shape)
        if self.fetched:
            totals = totals + self.fetched.totals(
                hashes & ~_LANGUAGE_MASK, word_ids, shape
            )
        return totals[:-1] / np.maximum(totals[-1], 1)

    def _word_gains(self, words: Words) -> np.ndarray:
        unseen = np.arange(len(words.vocabulary))
        gains = self._mean_gains(_WHOLE_WORD, words.hashes, unseen, len(unseen))
        for size in range(len(self.profiles) - 1, 0, -1):
            unseen = unseen[~gains[:, unseen].any(axis=0)]
            features = _hash_ngrams(words.vocabulary.take(unseen), size)
            gains[:, unseen] = self._mean_gains(size, *features, len(unseen))
        return gains

    def _lacking(self, texts: pa.Array) -> np.ndarray:
        """Return sorted lookup keys for words not in the profiles and for their missing n-grams."""
        letter_runs = _extract_letter_runs(Words.of(texts).vocabulary)
        is_missing = self.profiles[_WHOLE_WORD].lacks(letter_runs.hashes)
        missing_words = letter_runs.vocabulary.filter(is_missing)
        missing_hashes = [letter_runs.hashes[is_missing]]
        for size in range(1, len(self.profiles)):
            hashes = _hash_ngrams(missing_words, size)[0]
            missing_hashes.append(hashes[self.profiles[size].lacks(hashes)])
        keys = np.sort(np.concatenate(missing_hashes) & ~_LANGUAGE_MASK)
        return keys[run_offsets(keys)[:-1]]

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        letter_runs = _extract_letter_runs(words.vocabulary)
        n_runs = words.total(letter_runs.counts)
        gains = np.array(
            [
                words.total(letter_runs.total(row))
                for row in self._word_gains(letter_runs)
            ]
        )
        # Words are not independent, so confidence scales with the square root of the word count.
        odds = 10 ** ((gains - gains.max(axis=0)) / np.sqrt(np.maximum(n_runs, 1)))
        predicted_ids = np.where(n_runs > 0, gains.argmax(axis=0), len(self.languages))
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predicted_ids),
            score=(n_runs > 0) / odds.sum(axis=0),
        )

    def _identify_with_shards(self, texts: DataFrame) -> DataFrame:
        broadcast_model = texts.sparkSession.sparkContext.broadcast(
            replace(self, rare=None)
        )

        def lookup_features(requested: Tally, stored: Tally, _: range) -> list[Columns]:
            """Return (language, gain) column pairs, zero-padded to the most matches per feature."""
            starts = stored.hashes.searchsorted(requested.hashes)
            language_counts = (
                stored.hashes.searchsorted(requested.hashes | _LANGUAGE_MASK, "right")
                - starts
            )
            entries = (stored.hashes & _LANGUAGE_MASK, *stored.sums)
            entries = [np.pad(column, (0, 1)) for column in entries]
            match_indices = (
                np.where(language_counts > n, starts + n, -1)
                for n in range(language_counts.max(initial=1))
            )
            return [
                [column[indices] for indices in match_indices for column in entries]
            ]

        def predict_batch(batch: pa.RecordBatch, responses: np.ndarray) -> pa.Table:
            pair_ids, feature_ids = np.nonzero(responses[1::2])
            gains = (
                responses[2 * pair_ids + 1, feature_ids]
                .astype(np.uint32)
                .view(np.float32)
            )
            keys = broadcast_model.value._lacking(batch["text"])[feature_ids]
            batch_model = replace(
                broadcast_model.value,
                fetched=_FeatureProfile(
                    keys, responses[2 * pair_ids, feature_ids], gains
                ),
            )
            lang_pred, score = batch_model._identify(batch["text"]).flatten()
            return pa.table(
                {"doc_id": batch["doc_id"], "lang_pred": lang_pred, "score": score}
            )

        def get_lookup_keys(batch: pa.RecordBatch) -> Columns:
            return [broadcast_model.value._lacking(batch["text"])]

        batches = Batches.of(texts, scale=_batch_bytes(self.languages) / BATCH_BYTES)
        responses = batches.ask(
            get_lookup_keys,
            RecordLayout(sums=0),
            BYTES_PER_NEW_WORD,
            lookup_features,
            self.rare,
        )
        schema = f"doc_id {texts.dtypes[1][1]}, lang_pred string, score double"
        return batches.finish([responses], predict_batch, schema)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), using only its text.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties, such as for an unknown script, go to the language with the most
        training words. Long texts are not truncated. Null IDs and duplicate rows are preserved,
        other columns are ignored, and empty input returns an empty DataFrame.
        """
        if not self.languages:
            return docs.selectExpr(
                "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
            )
        text = make_valid_utf8(text_or_empty())
        if self.rare:
            return self._identify_with_shards(
                docs.select(text, "doc_id").toDF("text", "doc_id")
            )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        identify_udf = make_batch_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value._identify(texts),
            "lang_pred string, score double",
            _batch_bytes(self.languages),
        )
        prediction = identify_udf(text).alias("found")
        return docs.select("doc_id", prediction).select("doc_id", "found.*")


def _count_features(word_counts: DataFrame, longest_ngram: int) -> DataFrame:
    """Count word and character n-gram occurrences per language from aggregated word counts."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for language in batch["lang"].unique():
            language_rows = batch.filter(pc.equal(batch["lang"], language))
            letter_runs = _extract_letter_runs(language_rows["word"])
            weights = np.bincount(
                letter_runs.ids,
                np.repeat(language_rows["n"].to_numpy(), letter_runs.counts),
            )
            for size in range(longest_ngram + 1):
                hashes, word_ids = _hash_features(letter_runs, size)
                encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(encoded.indices.to_numpy(), weights[word_ids])
                yield {
                    "lang": pa.repeat(language, len(counts)),
                    "size": np.full(len(counts), size, np.int8),
                    "hash": encoded.dictionary,
                    "n": counts.astype(np.int64),
                }

    schema = "lang string, size byte, hash long, n long"
    partial_counts = map_batches(
        word_counts.select("word", "lang", "n"), count_batch, schema
    )
    return partial_counts.groupBy("lang", "size", "hash").agg(F.sum("n").alias("n"))


def _with_gains(counts: DataFrame) -> DataFrame:
    """Add ``gain``: each feature's log frequency above the missing-feature penalty for its type."""
    totals = counts.groupBy("lang", "size").agg(
        F.sum("n").alias("total"), F.min("n").alias("few")
    )
    min_frequency = F.min(col("few") / col("total")).over(Window.partitionBy("size"))
    totals = broadcast(
        settle(totals.withColumn("rarest", min_frequency), "feature-totals")
    )
    gain = (
        (log10(expr("n / total / rarest")) + _MISSING_FEATURE_PENALTY)
        .cast("float")
        .alias("gain")
    )
    return counts.join(totals, ["lang", "size"]).select(
        "hash", "lang", "size", "n", gain
    )


def _to_profile_arrays(
    features: pa.Table | pa.RecordBatch, languages: list[str]
) -> tuple[np.ndarray, ...]:
    language_ids = pc.index_in(
        features["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return (
        features["hash"].to_numpy().view(np.uint64),
        language_ids,
        features["gain"].to_numpy(),
    )


def fit_language_identifier(
    docs: DataFrame, *, longest_ngram: int = 5, max_features: int = 1 << 22
) -> LanguageIdentifier:
    """Fit a language identifier on the full ``text`` of every row with a non-null ``lang``.

    No features are pruned. Up to ``max_features`` of the most frequent ones are broadcast, each
    with its entries for all languages. The rest are looked up in shards, with identical results.
    """
    texts = docs.filter("lang IS NOT NULL").select(
        make_valid_utf8(text_or_empty()).alias("text"), text_or_empty("lang")
    )
    counts = settle(
        _count_features(count_words(texts), longest_ngram), "language-features"
    )
    languages = [
        name
        for name, _ in get_language_totals(counts.filter(col("size") == _WHOLE_WORD))
    ]
    features, rare_features = _with_gains(counts), None

    def to_shard_records(batch: pa.RecordBatch) -> Columns:
        hashes, language_ids, gains = _to_profile_arrays(batch, languages)
        return hashes & ~_LANGUAGE_MASK | language_ids.astype(np.uint64), gains.view(
            np.uint32
        )

    if counts.count() > max_features:
        total_count = F.sum("n").over(Window.partitionBy("hash"))
        features = settle(features.withColumn("n", total_count), "language-gains")
        is_common = col("n") >= find_count_threshold(features, max_features)
        rare_features = Table.of(
            features.filter(~is_common), to_shard_records, RecordLayout()
        )
        features = features.filter(is_common)
    features_by_size = (
        features.filter(col("size") == size) for size in range(longest_ngram + 1)
    )
    profiles = [
        _FeatureProfile(*_to_profile_arrays(df.drop("size", "n").toArrow(), languages))
        for df in features_by_size
    ]
    return LanguageIdentifier(languages, profiles, rare_features)
