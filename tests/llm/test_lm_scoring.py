"""Test the context mixer as a probability model, and the unigram baseline against SQL."""

import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shelfprice.definitions import build_definition_sql
from shelfprice.llm.arrays import sigmoid
from shelfprice.llm.context_mixing import (
    LOGIT_STEP,
    ContextMixer,
    ContextCounts,
    byte_events,
    count_contexts,
    hash_events,
    spelled,
)
from shelfprice.llm.lm_scoring import fit_language_model
from shelfprice.llm.packing import unpack
from shelfprice.llm.queries import text_probabilities
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, create_documents_df
from tests.support import assert_same_rows, open_duckdb_session

TRAINING_ROWS = list(
    enumerate(
        [*(TextGenerator(seed).prose(300) for seed in range(100)), *EDGE_CASE_TEXTS]
    )
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_documents_df(spark, TRAINING_ROWS))


def build_full_mixer(model) -> ContextMixer:
    events, counts = unpack(model.events.pieces.toArrow()["data"].to_pylist())[0]
    return ContextMixer(count_contexts(events, counts), model.mixer.value.parameters)


def bits_per_byte(mixer: ContextMixer, *texts: str) -> np.ndarray:
    events, offsets = byte_events(texts := spelled(pa.array(texts)))
    return mixer.code_lengths(texts, mixer.codes(events)) / np.diff(offsets)


def test_events_have_six_byte_context_that_resets_between_texts():
    events, offsets = byte_events(spelled(pa.array(["ab\t cdefghi", " ", " j "])))
    texts = [int(event).to_bytes(8, "big").lstrip(b"\0").decode() for event in events]
    assert offsets.tolist() == [0, 11, 12, 14]
    assert texts[:8] == [
        "a",
        "ab",
        "ab ",
        "ab c",
        "ab cd",
        "ab cde",
        "ab cdef",
        "b cdefg",
    ]
    assert texts[8:] == [" cdefgh", "cdefghi", "defghi\n", "\n", "j", "j\n"]


def test_events_with_same_context_have_unique_hashes_with_common_prefix():
    events = np.unique(
        np.random.default_rng(0).integers(1 << 56, size=10**5, dtype=np.uint64)
    )
    same_context = np.unique(
        events & ~np.uint64(0xFFFFFFFF00) | np.uint64(0x7468652000)
    )
    assert len(set(hash_events(same_context))) == len(same_context)
    assert (
        len(set(hash_events(same_context) >> 40))
        == 1
        < len(set(hash_events(events) >> 40))
    )


def test_next_byte_probabilities_sum_to_one(model):
    mixer = build_full_mixer(model)
    for history in (b"", b"n th", b"\x07\x07\x07\x07"):
        events = np.uint64(int.from_bytes(history, "big") << 8) | np.arange(
            256, dtype=np.uint64
        )
        logits = LOGIT_STEP * mixer.codes(events).view(np.int8).reshape(-1, 8)
        assert sigmoid(logits).prod(axis=1).sum() == pytest.approx(1, abs=1e-4)


def test_mixer_improves_with_training_and_adapts_online_within_a_text(
    model, monkeypatch
):
    mixer = build_full_mixer(model)
    english_text = TextGenerator(500).prose(400)
    german_text = TextGenerator(500, "de").prose(20)
    english_bpb, short_bpb, long_bpb = bits_per_byte(
        mixer, english_text, german_text, " ".join([german_text] * 60)
    )
    assert (
        english_bpb
        < bits_per_byte(ContextMixer.untrained(mixer.counters), english_text)[0]
        < 3
    )
    assert english_bpb < long_bpb < short_bpb
    assert english_bpb == bits_per_byte(mixer, english_text)[0]
    monkeypatch.setattr("shelfprice.llm.context_mixing._TEXT_RATE", 0)
    assert bits_per_byte(mixer, " ".join([german_text] * 60))[0] > long_bpb + 0.5


def reference_bit_contexts(text: str | None):
    """Yield each bit of a text with its position in the byte, bit prefix, and four contexts."""
    data = bytes(6) + b" ".join((text or "").encode().lower().split()) + b"\n"
    for i in range(6, len(data)):
        for position in range(8):
            prefix = (256 + data[i]) >> 8 - position
            contexts = [(data[i - order : i], prefix) for order in (1, 2, 4, 6)]
            yield data[i] >> 7 - position & 1, position, prefix, contexts


def reference_code_length(counts: Counter, parameters: list[float], text: str) -> float:
    """Compute a text's code length bit by bit, reusing only the library's trained parameters."""
    weights = np.array([1.0, 0.0])
    updates = np.zeros(2)
    total = 0.0
    for n_bits, (bit, position, prefix, contexts) in enumerate(
        reference_bit_contexts(text), start=1
    ):
        bit_counts = [(counts[context, 0], counts[context, 1]) for context in contexts]
        logits = [
            math.log((ones + 0.25) / (zeros + 0.25)) for zeros, ones in bit_counts
        ]
        order4_bucket, order6_bucket = (
            min((sum(pair).bit_length() + 1) // 2, 7) for pair in bit_counts[2:]
        )
        weight_idx = (order4_bucket * 8 + order6_bucket) * 8 + position
        mixed = sum(
            parameters[512 * n + weight_idx] * logit for n, logit in enumerate(logits)
        )
        knots = parameters[2048 + 25 * prefix : 2048 + 25 * prefix + 25]
        refined = mixed + np.interp(mixed, range(-12, 13), knots)
        inputs = np.clip(np.rint([8 * refined, 8 * logits[0]]), -127, 127) / 8
        prob_one = 1 / (1 + math.exp(-weights @ inputs))
        total -= math.log2(prob_one if bit else 1 - prob_one)
        updates += 2e-4 * (bit - prob_one) * inputs
        if n_bits % (8 * 128) == 0:
            weights = weights + updates.clip(-0.02, 0.02)
            updates = np.zeros(2)
    return total


def test_code_lengths_match_reference_with_batching_sharding_and_common_events(
    spark, small_batches
):
    model = fit_language_model(
        create_documents_df(spark, TRAINING_ROWS[85:]), max_common_events=2000
    )
    assert model.events.pieces.count() > 3
    texts = [
        TextGenerator(n, "de" if n % 3 else "en").prose(n * 7 % 45) for n in range(80)
    ]
    texts += ["x" * size for size in (126, 127, 128)]
    events, _ = byte_events(spelled(pa.array(texts)))
    assert 0 < len(model.common_events.value.encode(events)) < len(events)
    bits = (
        entry
        for _, text in TRAINING_ROWS[85:]
        for entry in reference_bit_contexts(text)
    )
    counts = Counter(
        (context, bit) for bit, _, _, contexts in bits for context in contexts
    )
    parameters = model.mixer.value.parameters.tolist()
    expected = [reference_code_length(counts, parameters, text) for text in texts]
    scored = sorted(model.score(create_documents_df(spark, enumerate(texts))).collect())
    single_batch_bpb = bits_per_byte(build_full_mixer(model), *texts)
    assert [row.bits_per_byte for row in scored] == pytest.approx(
        single_batch_bpb, rel=1e-5
    )
    # In single precision, a logit halfway between two quantisation levels may round either way.
    assert [-row.score / math.log10(2) for row in scored] == pytest.approx(
        expected, abs=0.2
    )


def test_context_counts_have_no_collisions_with_a_million_events():
    events = np.random.default_rng(0).integers(1 << 56, size=1_001_000, dtype=np.uint64)
    counters = ContextCounts(6, events[1000:], np.full(1_000_000, 3))
    assert not counters[events[:1000]].any()
    assert (counters[events[1000:2000]].sum(axis=0) == 3).all()


def test_large_counts_preserve_ratios_and_keep_trained_parameters_finite():
    counts = np.array([3 * 10**9, 10**9, 7, 2])
    counters = ContextCounts(1, np.uint64([0x100, 0x180, 0x200, 0x280]), counts)
    assert counters[np.uint64([0x100, 0x200])][:, 0].T.tolist() == [[3e9, 1e9], [7, 2]]
    events, _ = byte_events(spelled(pa.array(["a rare surprise"])))
    counts = np.repeat([1, 10**12], len(events))
    mixer = ContextMixer.untrained(
        count_contexts(np.append(events, events >> 8 << 8), counts)
    )
    mixer.learn(events, np.ones(len(events)))
    assert np.isfinite(mixer.parameters).all()


def test_scoring_handles_edge_cases_and_baseline_matches_sql(spark, model):
    unseen = [
        TextGenerator(600).prose(200_000),
        "NEVER seen É é",
        TRAINING_ROWS[0][1].upper(),
    ]
    rows = [*TRAINING_ROWS, *enumerate(unseen, start=200)]
    scored = model.score(
        create_documents_df(spark, [*rows, rows[0], (None, rows[0][1])])
    ).collect()
    conn = duckdb.connect()
    conn.register("documents", pa.table(list(zip(*rows)), ["doc_id", "text"]))
    conn.execute("CREATE VIEW training AS FROM documents WHERE doc_id < 200")
    expected = sorted(conn.sql(build_definition_sql("unigram_scores")).fetchall())
    assert_same_rows(
        [row[:5] for row in scored], [*expected, expected[0], (None, *expected[0][1:])]
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (0, 202, None)}) == 1


def test_empty_training_set_gives_uniform_bit_probabilities(spark):
    model = fit_language_model(create_documents_df(spark, []))
    (row,) = model.score(create_documents_df(spark, [(1, "a b")])).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, -32 * math.log10(2), 8))
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_sample_training_excludes_held_out_split(spark, folders):
    actual = text_probabilities(spark, folders["sample"]).collect()
    conn = open_duckdb_session(folders["sample"])
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in actual
    )
    conn.register(
        "training", pa.table({"doc_id": [r.doc_id for r in actual if not r.held_out]})
    )
    expected = conn.sql(build_definition_sql("unigram_scores")).fetchall()
    assert_same_rows([(row.doc_id, *row[2:6]) for row in actual], expected)
    train_bpb, held_out_bpb = (
        np.mean([r.bits_per_byte for r in actual if r.held_out == h]) for h in (0, 1)
    )
    assert train_bpb < held_out_bpb < 3
