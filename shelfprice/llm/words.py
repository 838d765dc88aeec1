"""Tokenization and word counts, with words delimited by ASCII whitespace."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from shelfprice.llm.arrays import (
    LOW_BYTE_MASKS,
    to_byte_buffer,
    sliding_uint64,
    list_offsets,
    splitmix64,
    lengths_to_offsets,
    expand_ranges,
    sums,
)
from shelfprice.llm.tasks import map_batches

# The seed used by Spark's ``xxhash64``, so that hashes computed in Python match Spark SQL's.
_SPARK_SEED = 42
_COUNT_BATCH_BYTES = 1 << 24
MAX_LANGUAGES = 1 << 12
# Approximate bytes of prose per word, and per distinct word in a batch.
BYTES_PER_WORD, BYTES_PER_NEW_WORD = 7, 28
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def xxh64(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, byte_strings, repeat(_SPARK_SEED))
    return np.fromiter(hashes, np.uint64, len(byte_strings))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded with a per-batch vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        return cls.among(token_lists, pc.greater(pc.binary_length(tokens), 0))

    @classmethod
    def among(cls, token_lists: pa.Array, mask: pa.Array) -> "Words":
        """Dictionary-encode the tokens that ``mask`` selects from the flattened lists."""
        encoded = token_lists.flatten().filter(mask).dictionary_encode()
        offsets = lengths_to_offsets(
            sums(mask.to_numpy(zero_copy_only=False), list_offsets(token_lists))
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The XXH64 hash of each word in the vocabulary."""
        return xxh64(self.vocabulary)

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values``, indexed by vocabulary ID, over the words of each text."""
        return sums(np.asarray(values)[self.ids], self.offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 32) | (data - 9 < 5)


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of the given ASCII characters."""
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a newline to each text and return the concatenated bytes and the text offsets."""
    return to_byte_buffer(pc.binary_join_element_wise(texts, "", "\n"))


@dataclass(frozen=True)
class Spans:
    """Byte spans of the words in a batch of texts, for callers that only need word hashes.

    ``bounds`` holds the text boundaries as byte offsets into ``data``; ``offsets`` holds them as
    word indices.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spans":
        """Split texts on whitespace."""
        data, bounds = to_newline_terminated_bytes(texts)
        return cls.between(is_space(data), data, bounds)

    @classmethod
    def between(
        cls, is_delimiter: np.ndarray, data: np.ndarray, bounds: np.ndarray
    ) -> "Spans":
        """Split the output of ``to_newline_terminated_bytes`` wherever ``is_delimiter`` is true."""
        transitions = np.flatnonzero(np.diff(is_delimiter, prepend=True))
        starts = transitions[::2].copy()
        return cls(
            data,
            bounds,
            starts,
            transitions[1::2] - starts,
            starts.searchsorted(bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, mixing its length, first and last 8 bytes, and middle bytes."""
        windows = sliding_uint64(self.data)
        starts = self.starts
        lengths = self.lengths
        hashes = windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = splitmix64(hashes + lengths.view(np.uint64) * _GOLDEN_RATIO_64)
        over_8_idx = np.flatnonzero(lengths > 8)
        hashes[over_8_idx] = splitmix64(
            hashes[over_8_idx] + windows[starts[over_8_idx] + lengths[over_8_idx] - 8]
        )
        over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
        num_blocks = (lengths[over_16_idx] - 9) // 8
        block_offsets = 8 * expand_ranges(np.ones_like(num_blocks), num_blocks)
        middle = (
            windows[np.repeat(starts[over_16_idx], num_blocks) + block_offsets]
            + block_offsets.view(np.uint64) * _GOLDEN_RATIO_64
        )
        middle = sums(splitmix64(middle).view(np.int64), lengths_to_offsets(num_blocks))
        hashes[over_16_idx] = splitmix64(hashes[over_16_idx] + middle.view(np.uint64))
        return hashes


def count_words(texts_df: DataFrame) -> DataFrame:
    """Count occurrences (``n``) of each ``word`` per ``lang``, given ``text`` and ``lang`` columns.

    Counts are pre-aggregated on the map side in large batches, so even the most frequent word
    shuffles only one row per task.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for language in batch["lang"].unique():
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words, counts = (
                pc.ascii_split_whitespace(language_texts)
                .flatten()
                .value_counts()
                .flatten()
            )
            yield {"lang": pa.repeat(language, len(words)), "word": words, "n": counts}

    schema = "lang string, word string, n long"
    partial_counts_df = map_batches(
        texts_df.select("text", "lang"), count_batch, schema, _COUNT_BATCH_BYTES
    )
    return (
        partial_counts_df.filter("word != ''")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )


def get_language_totals(counts_df: DataFrame) -> list[tuple[str, int]]:
    """Return each language's word count, largest first. Raise above ``MAX_LANGUAGES`` languages."""
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("n"))
    rows = totals_df.orderBy(desc("n"), "lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column holds more than {MAX_LANGUAGES} different values"
        )
    return [tuple(row) for row in rows]


def find_count_threshold(counts_df: DataFrame, max_rows: int) -> int:
    """Return the lowest threshold such that at most ``max_rows`` rows have ``n`` at or above it.

    This uses a histogram of the counts, which avoids sorting the rows and treats ties equally.
    """
    # Counts above a million use power-of-two buckets to bound the size of the histogram.
    bucket = expr("if(n < 1048576, n, bigint(pow(2, ceil(log2(n)))))").alias("step")
    cumulative_rows = 0
    for upper_bound, num_rows in sorted(
        counts_df.groupBy(bucket).count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + num_rows) > max_rows:
            return upper_bound + 1
    return 0
