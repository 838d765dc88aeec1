"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken

from shelfprice.llm.bpe import SPLIT_PATTERN, Tokenizer, _PreTokenizer
from shelfprice.llm.bpe_vocabulary import ByteVocabulary
from shelfprice.llm.queries import token_digests
from tests.llm.corpora import TextGenerator, create_documents_df, with_edge_case_rows
from tests.support import assert_same_rows, open_duckdb_session

TEXT_FRAGMENTS = [
    "'s",
    "'re",
    "'",
    " ",
    "   ",
    "\n",
    "\xa0",
    "the",
    "é",
    "漢字",
    "\U0001f34e",
    "2024",
    "?!",
]
RECENT_UNICODE_CHARACTERS = "\u088f\ua7ce\U00010940\U000323b0\U00011de0"
# Digits are grouped in threes, so a scan that starts mid-number stays misaligned until it ends.
THREE_DIGIT_SPLIT_PATTERN = r" ?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def test_merges_match_tiktoken_for_short_and_long_pieces(ranks_path, tiktoken_encoder):
    rng = random.Random(5)
    encode = tiktoken_encoder(r"(?s).+")
    alphabets = ["a", "ab", "etaoinsh", " ", "-=", "это漢\U0001f34e"]
    pieces = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in range(1, 130)
    ]
    token_ids = ByteVocabulary.from_file(ranks_path).encode(
        pa.array([[piece] for piece in pieces])
    )
    assert token_ids.to_pylist() == list(map(encode, pieces))


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, THREE_DIGIT_SPLIT_PATTERN])
def test_chunked_encoding_matches_full_text_encoding(
    spark, ranks_path, tiktoken_encoder, pattern
):
    rng = random.Random(6)
    encode = tiktoken_encoder(pattern)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in range(120, 0, -1)]
    texts += [
        "x " + "7" * 300 + " y",
        "a" * 64,
        " " * 200 + "b",
        "<|endoftext|>",
        TextGenerator(1).prose(900),
    ]
    texts += [
        f"x{char}'s y 1{char}" * n for char in RECENT_UNICODE_CHARACTERS for n in (1, 9)
    ]
    rows = with_edge_case_rows(texts)
    tokenizer = Tokenizer(spark, ranks_path, pattern, chunk_chars=32, overlap=12)
    encoded_df = tokenizer.encode(create_documents_df(spark, rows))
    actual_df = encoded_df.withColumn("decoded", tokenizer.decode("ids").cast("string"))
    assert_same_rows(
        actual_df, [(doc_id, encode(text or ""), text or "") for doc_id, text in rows]
    )


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    expected_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
    assert not set(expected_chars) ^ set(_PreTokenizer(pattern).findall(all_chars))


def test_encodes_very_long_text_and_empty_input(spark, ranks_path, tiktoken_encoder):
    tokenizer = Tokenizer(spark, ranks_path)
    text = TextGenerator(7, "ru").prose(200_000)
    assert tokenizer.encode(create_documents_df(spark, [(1, text)])).collect() == [
        (1, tiktoken_encoder()(text))
    ]
    assert tokenizer.encode(create_documents_df(spark, [])).collect() == []


def test_sample_digests_match_tiktoken(spark, folders, tiktoken_encoder):
    encode, expected = tiktoken_encoder(), []
    documents = (
        open_duckdb_session(folders["sample"])
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    for doc_id, text in documents:
        token_ids = encode(text)
        payloads = (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        expected.append(
            (doc_id, len(token_ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_same_rows(token_digests(spark, folders["sample"]), expected)
