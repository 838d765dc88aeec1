"""Byte-level BPE encoding and decoding, with long texts distributed across tasks.

A long text is split into overlapping chunks, which are pre-tokenised in parallel. A chunk may begin
in the middle of a pre-token, but from the first boundary it shares with the previous chunk, its
pre-tokens match those of a single pass over the whole text. Chunks are aligned on these shared
boundaries, and each encodes the pre-tokens between its aligned start and end. A text that fits in
one chunk needs no alignment and is never shuffled.
"""

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_list,
    count,
    every,
    explode,
    flatten,
    isnotnull,
    lag,
    lead,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfprice.llm.bpe_vocabulary import ByteVocabulary
from shelfprice.llm.documents import IDENTITY_COLUMNS, identity_columns, text_or_empty
from shelfprice.llm.tasks import make_batch_udf, map_batches, settle
from shelfprice.operators.joins import broadcast_if_small, skew_safe_join

# Pre-tokenisation pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LOOKAHEAD = 8
_RETRY_FACTOR = 16
_PRETOKENS_TYPE = pa.list_(pa.string())

# Code point ranges of letters, then digits, added after Unicode 16, the version tiktoken uses.
_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F-1247F 12550-12686 16FF4-16FF6
"""
_NEW_CHAR_PATTERN = re.compile(
    re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_AFTER_UNICODE_16}]"
    )
)
_MAYBE_NEW_CHAR_PATTERN = re.compile(r"[^\0-\u0557]")
_UNASSIGNED = "\uffff"


class _PreTokenizer:
    """A regex pre-tokeniser that treats characters added after Unicode 16 as unassigned."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)

    def findall(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens."""
        if text.isascii() or not (
            _MAYBE_NEW_CHAR_PATTERN.search(text) and _NEW_CHAR_PATTERN.search(text)
        ):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(_NEW_CHAR_PATTERN.sub(_UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]


def _pretokenize_chunks(
    texts: DataFrame, pretokenizer: _PreTokenizer, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split texts into overlapping chunks and pre-tokenise each chunk independently.

    ``lengths`` holds the pre-token lengths. ``head`` and ``tail`` list the boundaries in the
    overlaps with the previous and next chunk respectively, relative to the start of the overlap.
    """

    def split_into_chunks(batch: pa.RecordBatch) -> Iterator[dict]:
        for row, text in enumerate(batch["text"].to_pylist()):
            chunks = [
                text[pos : pos + chunk_chars + overlap + _LOOKAHEAD]
                for pos in range(0, len(text), chunk_chars)
            ]
            keys = {
                key: pa.repeat(batch[key][row], len(chunks)) for key in IDENTITY_COLUMNS
            }
            yield {"text": chunks, "chunk": list(range(len(chunks))), **keys}

    def pretokenize_chunk(text: str) -> dict:
        lengths = list(map(len, pretokenizer.findall(text)))
        boundaries = list(accumulate(lengths, initial=0))
        return {
            "lengths": lengths,
            "head": [pos for pos in boundaries[: overlap + 1] if pos <= overlap],
            "tail": [
                pos - chunk_chars
                for pos in boundaries
                if chunk_chars <= pos <= chunk_chars + overlap
            ],
        }

    result_type = pa.struct(
        [(name, pa.list_(pa.int32())) for name in ("lengths", "head", "tail")]
    )
    pretokenize_udf = make_batch_udf(
        texts.sparkSession,
        lambda chunks: pa.array(
            map(pretokenize_chunk, chunks.to_pylist()), result_type
        ),
        "lengths array<int>, head array<int>, tail array<int>",
    )
    return (
        map_batches(
            texts,
            split_into_chunks,
            "text string, chunk long, doc_id long, text_hash long",
        )
        .groupBy(*IDENTITY_COLUMNS, "chunk", "text")
        .agg(count("*").alias("n_rows"))
        .withColumn("scan", pretokenize_udf("text"))
        .select(*IDENTITY_COLUMNS, "chunk", "text", "n_rows", "scan.*")
    )


def _align_chunk_boundaries(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Compute each chunk's ``start`` and ``end``. ``stitched`` marks fully aligned texts."""
    doc_window = Window.partitionBy(*IDENTITY_COLUMNS)
    ordered_window = doc_window.orderBy("chunk")
    shared_boundary = array_min(
        array_intersect("head", lag("tail").over(ordered_window))
    )
    start = when(col("chunk") == 0, 0).otherwise(shared_boundary).alias("start")
    return chunks.select(*IDENTITY_COLUMNS, "chunk", start).withColumns(
        {
            "end": chunk_chars + lead("start", default=0).over(ordered_window),
            "stitched": every(isnotnull("start")).over(doc_window),
        }
    )


def _slice_pretokens(text: str, lengths: list[int], start: int, end: int) -> list[str]:
    boundaries = [pos for pos in accumulate(lengths, initial=0) if start <= pos <= end]
    return [text[left:right] for left, right in pairwise(boundaries)]


def _with_digests(vocabulary: ByteVocabulary, ids: pa.Array) -> dict:
    packed = (row.values.to_numpy().astype("<u4") for row in ids)
    decoded = vocabulary.decode(ids).to_pylist()
    return {
        "n_tokens": ids.value_lengths().cast(pa.int64()),
        "ids_sha256": [hashlib.sha256(content).hexdigest() for content in packed],
        "decoded_sha256": [hashlib.sha256(content).hexdigest() for content in decoded],
        "ids": ids,
    }


class _OutputSpec(NamedTuple):
    """An output schema and a function that derives its columns in-task from whole texts' ids."""

    columns: Callable[[ByteVocabulary, pa.Array], dict]
    schema: str


_IDS_OUTPUT = _OutputSpec(lambda _, ids: {"ids": ids}, "doc_id long, ids array<int>")
_DIGESTS_OUTPUT = _OutputSpec(
    _with_digests,
    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>",
)


class Tokenizer:
    """A byte-level BPE tokeniser for Spark, built from a rank file and a split pattern.

    The pattern must not use lookbehind or look more than eight characters past the end of a match.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str | Path,
        pattern: str = SPLIT_PATTERN,
        *,
        chunk_chars: int = 65_536,
        overlap: int = 512,
    ) -> None:
        if not 0 < overlap <= chunk_chars:
            raise ValueError("overlap must be positive and at most chunk_chars")
        self._spark = spark
        self._chunk_chars = chunk_chars
        self._overlap = overlap
        self._vocabulary = spark.sparkContext.broadcast(
            ByteVocabulary.from_file(ranks_path)
        )
        self._pattern = _PreTokenizer(pattern)

    def _encode_single_chunks(self, texts: DataFrame, output: _OutputSpec) -> DataFrame:
        vocabulary = self._vocabulary
        pretokenizer = self._pattern

        def encode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            pretokens = pa.array(
                list(map(pretokenizer.findall, batch["text"].to_pylist())),
                _PRETOKENS_TYPE,
            )
            ids = vocabulary.value.encode(pretokens)
            yield {"doc_id": batch["doc_id"], **output.columns(vocabulary.value, ids)}

        return map_batches(texts.select("text", "doc_id"), encode_batch, output.schema)

    def _encode_stitched(self, chunks: DataFrame, output: _OutputSpec) -> DataFrame:
        vocabulary = self._vocabulary
        keys = [*IDENTITY_COLUMNS, "n_rows", "chunk"]

        def encode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            lengths = [row.values.to_numpy().tolist() for row in batch["lengths"]]
            texts, starts, ends = (
                batch[name].to_pylist() for name in ("text", "start", "end")
            )
            pretokens = pa.array(
                list(map(_slice_pretokens, texts, lengths, starts, ends)),
                _PRETOKENS_TYPE,
            )
            yield {
                **{key: batch[key] for key in keys},
                "ids": vocabulary.value.encode(pretokens),
            }

        def build_output(batch: pa.RecordBatch) -> Iterator[dict]:
            yield {
                "doc_id": batch["doc_id"],
                **output.columns(vocabulary.value, batch["ids"]),
            }

        schema = "doc_id long, text_hash long, n_rows long, chunk long, ids array<int>"
        encoded_docs = (
            map_batches(
                chunks.select("text", "lengths", "start", "end", *keys),
                encode_batch,
                schema,
            )
            .groupBy(*IDENTITY_COLUMNS, "n_rows")
            .agg(sort_array(collect_list(struct("chunk", "ids"))).alias("parts"))
            .select("doc_id", flatten("parts.ids").alias("ids"), "n_rows")
            .select("doc_id", "ids", explode(sequence(lit(1), "n_rows")))
        )
        return map_batches(
            encoded_docs.select("ids", "doc_id"), build_output, output.schema
        )

    def _encode(self, docs: DataFrame, output: _OutputSpec) -> DataFrame:
        chunk_chars = self._chunk_chars
        overlap = self._overlap
        texts = docs.select(
            make_valid_utf8(text_or_empty()).alias("text"), *identity_columns()
        )
        fits_one_chunk = octet_length("text") <= chunk_chars
        encoded = [self._encode_single_chunks(texts.filter(fits_one_chunk), output)]
        pending = texts.filter(~fits_one_chunk)
        while True:
            chunks = settle(
                _pretokenize_chunks(pending, self._pattern, chunk_chars, overlap),
                "chunks",
            )
            spans = settle(_align_chunk_boundaries(chunks, chunk_chars), "seams")
            alignment_counts = dict(spans.groupBy("stitched").count().collect())
            if alignment_counts.get(True):
                aligned_spans = broadcast_if_small(
                    spans.filter("stitched"), alignment_counts[True]
                )
                aligned_chunks = skew_safe_join(
                    chunks,
                    aligned_spans,
                    [*IDENTITY_COLUMNS, "chunk"],
                    "inner",
                    nulls_match=True,
                )
                encoded.append(self._encode_stitched(aligned_chunks, output))
            if not alignment_counts.get(False):
                return reduce(DataFrame.union, encoded)
            unaligned_docs = spans.filter("NOT stitched AND chunk = 0")
            pending = skew_safe_join(
                pending, unaligned_docs, IDENTITY_COLUMNS, "left_semi", nulls_match=True
            )
            chunk_chars = _RETRY_FACTOR * chunk_chars
            overlap = _RETRY_FACTOR * overlap

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and token ``ids``, as if its text were encoded in one pass.

        There are no special tokens. Null or empty text produces no tokens, and invalid UTF-8 is
        replaced with U+FFFD. If a pre-token spans an entire overlap, the text is retried with
        larger chunks. Null ``doc_id`` values and duplicate rows are preserved, other columns are
        ignored, and empty input produces empty output.
        """
        return self._encode(docs, _IDS_OUTPUT)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode, returning the output of ``encode`` plus ``n_tokens`` and two digests.

        ``ids_sha256`` is the digest of the ids as little-endian 32-bit integers, and
        ``decoded_sha256`` is the digest of the decoded bytes.
        """
        return self._encode(docs, _DIGESTS_OUTPUT)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes, which may end mid-character. Null yields empty bytes."""
        vocabulary = self._vocabulary
        decode_udf = make_batch_udf(
            self._spark, lambda id_lists: vocabulary.value.decode(id_lists), "binary"
        )
        return decode_udf(ids)
