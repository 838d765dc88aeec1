"""Fixed-length quantized text features, and their normalization against trusted reference text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfprice.llm.arrays import (
    binary_array,
    to_byte_buffer,
    run_start_mask,
    splitmix64,
    segment_ids,
    sums,
)
from shelfprice.llm.words import Words

_TRIGRAM_BITS = 9
_WORD_BUCKETS = 128
_PAIR_BUCKETS = 64
_SHAPES = 8
_TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS
N_FEATURES = _TRIGRAM_BUCKETS + 256 + _WORD_BUCKETS + _PAIR_BUCKETS + _SHAPES
# Reference text is clustered into this many trigram distributions, which may match its languages.
_STYLES, _STYLE_ROUNDS = 16, 5


def _histograms(
    values: np.ndarray, texts: np.ndarray, num_texts: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        texts * num_bins + values, minlength=num_texts * num_bins
    ).reshape(-1, num_bins)


def _normalize_histograms(histograms: np.ndarray) -> np.ndarray:
    return histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)


def _extract_byte_features(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    text_ids = segment_ids(offsets)
    data_u32 = data.astype(np.uint32)
    same_text = text_ids[2:] == text_ids[:-2]
    trigrams = (
        data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    ) * 0x9E3779B1 >> 32 - _TRIGRAM_BITS
    return [
        _normalize_histograms(
            _histograms(
                trigrams[same_text],
                text_ids[2:][same_text],
                len(texts),
                _TRIGRAM_BUCKETS,
            )
        ),
        _normalize_histograms(_histograms(data, text_ids, len(texts), 256)),
    ]


def _extract_word_features(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    vocabulary = words.vocabulary
    text_ids = segment_ids(words.offsets)
    hashes = words.hashes[words.ids]
    trimmed = pc.utf8_trim(vocabulary, ".,;:\"'()")
    text_word_keys = text_ids << 32 | words.ids
    shape_counts = [
        words.total(pc.utf8_is_upper(vocabulary)),
        words.total(pc.utf8_is_title(vocabulary)),
        words.total(pc.utf8_is_numeric(trimmed)),
        words.total(pc.invert(pc.utf8_is_alnum(trimmed))),
        words.total(pc.less(pc.utf8_length(trimmed), 2)),
        words.total(pc.greater(pc.utf8_length(trimmed), 15)),
        sums(~run_start_mask(text_word_keys), words.offsets),
        sums(~run_start_mask(np.sort(text_word_keys)), words.offsets),
    ]
    same_text = text_ids[1:] == text_ids[:-1]
    word_buckets = (hashes % _WORD_BUCKETS).view(np.int64)
    bigrams = (splitmix64(3 * hashes[:-1] + hashes[1:]) % _PAIR_BUCKETS).view(np.int64)
    return [
        _normalize_histograms(
            _histograms(word_buckets, text_ids, len(texts), _WORD_BUCKETS)
        ),
        _normalize_histograms(
            _histograms(
                bigrams[same_text], text_ids[1:][same_text], len(texts), _PAIR_BUCKETS
            )
        ),
        np.column_stack(shape_counts) / np.maximum(words.counts, 1)[:, None],
    ]


def feature_levels(texts: pa.Array) -> pa.Array:
    """Return the square roots of each text's feature frequencies, quantized to one byte each.

    The features are hashed byte trigrams, bytes, hashed words, hashed word bigrams and word shapes.
    """
    quantized = np.rint(
        255
        * np.sqrt(
            np.hstack(_extract_byte_features(texts) + _extract_word_features(texts))
        )
    ).astype(np.uint8)
    return binary_array(quantized.ravel(), N_FEATURES * np.arange(len(texts) + 1))


def _trigram_frequencies(features: np.ndarray) -> np.ndarray:
    return (features[:, :_TRIGRAM_BUCKETS] / np.float32(255)) ** 2


@dataclass(frozen=True)
class Norms:
    """Reference feature means, and per-cluster trigram log ratios against uniform (``styles``)."""

    centre: np.ndarray
    styles: np.ndarray

    @classmethod
    def of(cls, reference: np.ndarray) -> "Norms":
        """Cluster reference feature vectors, given in arbitrary order, by trigram likelihood."""
        frequencies = _trigram_frequencies(reference)
        assignments = np.eye(_STYLES, len(reference), dtype=np.float32)
        for _ in range(_STYLE_ROUNDS):
            totals = assignments @ frequencies + 0.2 / _TRIGRAM_BUCKETS
            log_ratios = np.log(totals / totals.mean(axis=1, keepdims=True))
            assignments = np.eye(_STYLES, dtype=np.float32)[
                :, (frequencies @ log_ratios.T).argmax(axis=1)
            ]
        return cls(
            (reference.sum(axis=0) / max(len(reference), 1)).astype(np.float32),
            log_ratios,
        )

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build model inputs: the centred features, an outlier score and a constant bias of 1.

        A linear model over frequencies cannot detect outliers by itself. The score rises from 0
        to 1 as the likelihood of a text's trigrams under the best cluster drops to chance level.
        """
        best_log_ratio = np.einsum(
            "ij,kj->ik", _trigram_frequencies(features), self.styles
        ).max(axis=1)
        outlier_score = np.clip(1 - 10 * best_log_ratio, 0, 1)
        return np.column_stack(
            [
                (features - self.centre) / 255,
                outlier_score,
                np.ones_like(best_log_ratio),
            ]
        )
