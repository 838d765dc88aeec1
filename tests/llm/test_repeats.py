"""Tests for suffix arrays and exact substring deduplication against brute-force references."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from shelfprice.llm import repeats
from shelfprice.llm.segments import Segmenter
from shelfprice.llm.suffix_array import build_permuted_lcp, build_suffix_array
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, create_documents_df
from tests.support import assert_same_rows


def reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Remove repeated substrings by brute force. ``rows`` must be in corpus order."""
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                repeat_mask[i : i + window] = b"\1" * window
            seen.add(data[i : i + window])
        deduplicated = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results.append(
            (
                doc_id,
                len(data),
                [m.span() for m in re.finditer(b"\1+", repeat_mask)],
                deduplicated,
            )
        )
    return results


def assert_repeats_removed(spark, rows: list[tuple], **options: int) -> None:
    results = repeats.remove_repeats(
        create_documents_df(spark, [*rows[::-1], rows[1]]), **options
    ).collect()
    expected = reference_remove_repeats(rows, options["min_bytes"])
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(data))
        for doc_id, size, spans, data in results
    ]
    assert_same_rows(actual, [*expected, expected[1]])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaab" * 5]), max_size=60)
)
def test_suffix_array_and_lcp_match_brute_force(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    order = sorted(range(len(text)), key=lambda i: text[i:])
    assert build_suffix_array(data).tolist() == order
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *order], order)
    ]
    assert (
        build_permuted_lcp(data, build_suffix_array(data))[order].tolist()
        == expected_lcp
    )


def test_removes_repeats_from_shared_passages_duplicates_and_periodic_text(spark):
    generator = TextGenerator(8, "de")
    passage = generator.prose(60)
    long_text = generator.prose(40_000)
    texts = [f"{generator.prose(n)} {passage} {generator.prose(20)}" for n in range(12)]
    texts += [texts[3]] * 30 + [
        "a" * 50_000,
        "abc " * 999,
        long_text,
        f"{long_text[5000:9000]}!{long_text[:300]}",
    ]
    texts += [
        "0123456789" * 9 + "012345678",
        "0123456789" * 10,
        "#" + "0123456789" * 10,
        "q" * 101,
    ]
    texts += ["z" * 60, "z" * 60, "z" * 100, *EDGE_CASE_TEXTS]
    assert_repeats_removed(spark, [*enumerate(texts), (None, passage)], min_bytes=100)


@pytest.mark.parametrize("window", [9, 30])
def test_splits_skewed_anchor_keys_without_changing_result(spark, monkeypatch, window):
    rng = random.Random(9)
    original_spread = repeats._spread
    bytes_per_key = []

    def spread_spy(*args):
        segments_df = original_spread(*args)
        bytes_per_key.extend(
            row[1]
            for row in segments_df.groupBy("key")
            .agg(F.sum(length("content")))
            .collect()
        )
        return segments_df

    def make_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randrange(40)))

    monkeypatch.setattr(repeats, "_spread", spread_spy)
    rows = [(n, f"{make_noise()}all rights reserved{make_noise()}") for n in range(300)]
    assert_repeats_removed(spark, rows, min_bytes=window, shard_bytes=600)
    assert max(bytes_per_key) <= 600


def test_periodic_text_produces_few_segments():
    data = np.frombuffer(b"word " * 100_000, np.uint8)
    segments = Segmenter(100).cut(data, np.array([0, len(data)]))
    assert len(segments["start"]) <= 3 and segments["covered"].sum() == len(data) - 99


def test_trim_repeats_preserves_utf8_boundaries_and_columns(spark):
    passage = TextGenerator(10).prose(40)
    # In UTF-8, the characters before the passage share their last byte; those after, their first.
    rows = [
        (1, f"é{passage}é"),
        (2, f"1©{passage}è2"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    docs_df = create_documents_df(spark, rows)
    trimmed_df = repeats.trim_repeats(docs_df)
    assert trimmed_df.columns == docs_df.columns
    assert_same_rows(trimmed_df["doc_id", "text"], [rows[0], (2, "12"), *rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(create_documents_df(spark, [])).collect() == []
