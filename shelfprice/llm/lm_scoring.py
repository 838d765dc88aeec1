"""Train the context mixer on a corpus, and score texts with it and with a unigram baseline.

Both models represent a text as its words, with ASCII letters lowercased, followed by an end token.

The mixer's short contexts are bounded in number, so they are broadcast. Its long contexts grow with
the corpus, so they are hash-partitioned into shards that encode the events each batch requests.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shelfprice.llm.arrays import (
    LOW_BYTE_MASKS,
    HashGroups,
    splitmix64,
    expand_ranges,
    run_offsets,
    sums,
)
from shelfprice.llm.batches import Batches, Table, map_pieces
from shelfprice.llm.context_mixing import (
    LONG_ORDERS,
    SHORT_ORDERS,
    ContextMixer,
    byte_events,
    count_contexts,
    hash_events,
    spelled,
)
from shelfprice.llm.documents import text_or_empty
from shelfprice.llm.packing import unpack
from shelfprice.llm.shards import Columns, RecordLayout, Tally
from shelfprice.llm.words import BYTES_PER_NEW_WORD, Spans

SMOOTHING = 0.1
_EVENT_COUNT_LAYOUT = RecordLayout(hashing=lambda keys: hash_events(keys[0]))
# Approximate batch bytes per distinct event and per rare (uncached) event.
_BYTES_PER_NEW_EVENT = 7
_BYTES_PER_RARE_EVENT = 14
_EVENT_BATCH_SIZE = 1 << 15


def _normalize_text_batches(texts: DataFrame) -> Batches:
    return Batches.of(
        texts, lambda b: b.set_column(0, "text", spelled(pc.ascii_lower(b["text"])))
    )


def _count_values(values: np.ndarray) -> Columns:
    values.sort()
    offsets = run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)


def _build_shard_mixer(
    short_mixer: ContextMixer, events: np.ndarray, counts: np.ndarray
) -> ContextMixer:
    """Build a mixer that combines the short contexts with one shard's long contexts."""
    counters = short_mixer.counters + count_contexts(events, counts, LONG_ORDERS)
    return ContextMixer(counters, short_mixer.parameters.copy())


def _build_short_context_mixer(event_table: Table) -> ContextMixer:
    def count_short_events(_: int, shard: bytes) -> pa.Table:
        events, counts = unpack([shard])[0]
        tally = Tally.of(
            [events & LOW_BYTE_MASKS[max(SHORT_ORDERS) + 1], counts],
            _EVENT_COUNT_LAYOUT,
        )
        return pa.table({"event": tally.keys[0].view(np.int64), "n": tally.sums[0]})

    totals = (
        map_pieces(event_table.pieces, count_short_events, "event long, n long")
        .groupBy("event")
        .sum("n")
    )
    events, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return ContextMixer.untrained(
        count_contexts(events.view(np.uint64), counts, SHORT_ORDERS)
    )


def _train_mixer(
    shards: DataFrame, untrained_mixer: Broadcast[ContextMixer]
) -> np.ndarray:
    """Train a mixer online on each shard and return the weighted average of the parameters.

    Frequent events are split into many low-weight samples. Samples are ordered by hash, so the
    training order does not depend on the partitioning.
    """

    def train_shard(_: int, shard: bytes) -> pa.Table:
        events, counts = unpack([shard])[0]
        mixer = _build_shard_mixer(untrained_mixer.value, events, counts)
        max_weight = 4 * counts.mean()
        n_samples = np.ceil(counts / max_weight).astype(np.int64)
        weights = np.repeat(counts / n_samples / max_weight, n_samples).astype(
            np.float32
        )
        events = np.repeat(events, n_samples)
        sample_ids = expand_ranges(np.zeros_like(n_samples), n_samples)
        sample_order = np.argsort(
            splitmix64(splitmix64(events) + sample_ids.view(np.uint64))
        )
        support = max_weight * mixer.learn(events[sample_order], weights[sample_order])
        return pa.table(
            {"at": np.arange(len(support)), "value": mixer.parameters, "n": support}
        )

    shard_params = map_pieces(shards, train_shard, "at long, value float, n double")
    avg_params = shard_params.groupBy("at").agg(
        expr("float(sum(value * n) / sum(n)) AS value")
    )
    return avg_params.toArrow().sort_by("at")["value"].to_numpy()


class _FrequentEventCache:
    """Direct-mapped cache of frequent event codes. Saves shard lookups without affecting scores.

    Each event hashes to one slot. On a collision, only the more frequent event is cached.
    """

    def __init__(self, slots: int, events: np.ndarray, codes: np.ndarray) -> None:
        self._table = np.full((slots, 2), LOW_BYTE_MASKS[8])
        self._table[self._slots(events)] = np.column_stack([events, codes])

    def _slots(self, events: np.ndarray) -> np.ndarray:
        return ((events * 0x9E3779B97F4A7C15 >> 32) * len(self._table) >> 32).view(
            np.int64
        )

    def encode(self, events: np.ndarray) -> np.ndarray:
        """Replace cached events with their codes in place and return the cache miss indices."""
        is_miss = np.empty(len(events), bool)
        for start in range(0, len(events), _EVENT_BATCH_SIZE):
            chunk = slice(start, start + _EVENT_BATCH_SIZE)
            cached_events, codes = self._table.take(
                self._slots(events[chunk]), axis=0
            ).T
            is_miss[chunk] = cached_events != events[chunk]
            events[chunk] = np.where(is_miss[chunk], events[chunk], codes)
        return np.flatnonzero(is_miss)


def _build_frequent_event_cache(
    shards: DataFrame, n_shards: int, trained_mixer: Broadcast[ContextMixer], slots: int
) -> _FrequentEventCache:
    def encode_top_events(_: int, shard: bytes) -> pa.Table:
        events, counts = unpack([shard])[0]
        top_indices = np.argsort(~counts)[: slots // n_shards]
        codes = _build_shard_mixer(trained_mixer.value, events, counts).codes(
            events[top_indices]
        )
        columns = (
            column.view(np.int64)
            for column in (events[top_indices], codes, counts[top_indices])
        )
        return pa.table(list(columns), ["event", "code", "n"])

    top_events = (
        map_pieces(shards, encode_top_events, "event long, code long, n long")
        .toArrow()
        .sort_by("n")
    )
    events, codes = (
        top_events[name].to_numpy().view(np.uint64) for name in ("event", "code")
    )
    return _FrequentEventCache(slots, events, codes)


@dataclass(frozen=True)
class LanguageModel:
    """A trained context mixer, with word counts from the same corpus keyed by word hash.

    ``mixer`` holds the short contexts, and ``events`` holds the shards that supply the long ones.
    """

    mixer: Broadcast[ContextMixer]
    events: Table
    common_events: Broadcast[_FrequentEventCache]
    words: Table
    n_texts: int
    n_tokens: int
    n_distinct: int

    def _measure(self, docs: DataFrame) -> DataFrame:
        mixer = self.mixer
        event_cache = self.common_events

        def get_word_hashes(batch: pa.RecordBatch) -> Columns:
            return _count_values(Spans.of(batch["text"]).hashes)[:1]

        def get_uncached_events(batch: pa.RecordBatch) -> Columns:
            events = byte_events(batch["text"])[0]
            return [events[event_cache.value.encode(events)]]

        def lookup_word_counts(
            requested: Tally, stored: Tally, _: range
        ) -> list[Columns]:
            return [stored.find(requested.hashes)]

        def encode_events(requested: Tally, stored: Tally, _: range) -> list[Columns]:
            return [
                [
                    _build_shard_mixer(mixer.value, *stored.keys, *stored.sums).codes(
                        *requested.keys
                    )
                ]
            ]

        def score_batch(
            batch: pa.RecordBatch, counts: np.ndarray, codes: np.ndarray
        ) -> pa.Table:
            events, offsets = byte_events(batch["text"])
            miss_indices = event_cache.value.encode(events)
            events[miss_indices] = codes[0].take(
                HashGroups(hash_events(events[miss_indices])).inverse
            )
            words = Spans.of(batch["text"])
            counts = counts[0].take(HashGroups(words.hashes).inverse)
            columns = {
                "doc_id": batch["doc_id"],
                "bits": mixer.value.code_lengths(batch["text"], events),
                "n_bytes": np.diff(offsets),
                "n_tokens": words.counts + 1,
                "n_known": sums(counts > 0, words.offsets),
                "log_counts": sums(np.log10(counts + SMOOTHING), words.offsets),
            }
            return pa.table(columns)

        texts = docs.select(text_or_empty(), col("doc_id").alias("doc_id"))
        batches = _normalize_text_batches(texts)
        request_layout = _EVENT_COUNT_LAYOUT._replace(sums=0)
        responses = [
            batches.ask(
                get_word_hashes,
                RecordLayout(sums=0),
                BYTES_PER_NEW_WORD,
                lookup_word_counts,
                self.words,
            ),
            batches.ask(
                get_uncached_events,
                request_layout,
                _BYTES_PER_RARE_EVENT,
                encode_events,
                self.events,
            ),
        ]
        schema = f"""doc_id {texts.dtypes[1][1]}, bits double, n_bytes long, n_tokens long,
            n_known long, log_counts double"""
        return batches.finish(responses, score_batch, schema)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` with its log10 probability under both models.

        ``score`` and ``bits_per_byte`` come from the mixer, and ``base_score`` from the unigram
        model with add-0.1 smoothing. ``n_known`` is how many of the text's ``n_tokens`` occur in
        the training corpus of ``train_tokens`` tokens. A null or blank text is scored as just the
        end token. Long texts are not truncated, and identical texts get identical scores. Null IDs
        and duplicate rows are preserved, other columns are ignored, and empty input returns an
        empty DataFrame.
        """
        log_counts = col("log_counts") + math.log10(self.n_texts + SMOOTHING)
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        return self._measure(docs).select(
            "doc_id",
            "n_tokens",
            (col("n_known") + min(self.n_texts, 1)).alias("n_known"),
            lit(self.n_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (-col("bits") * math.log10(2)).alias("score"),
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )


def _word_totals(word_table: Table) -> tuple[int, int]:
    """Return the total and distinct word counts."""

    def count_shard_words(_: int, shard: bytes) -> pa.Table:
        counts = unpack([shard])[0][1]
        return pa.table({"words": [int(counts.sum())], "distinct": [len(counts)]})

    totals = (
        map_pieces(word_table.pieces, count_shard_words, "words long, distinct long")
        .groupBy()
        .sum()
    )
    return tuple(totals.fillna(0).first())


def fit_language_model(
    docs: DataFrame, *, max_common_events: int = 1 << 21
) -> LanguageModel:
    """Train on every byte of every ``text``. With no training data, each bit has probability 0.5.

    All counts are exact, and no two contexts share a counter. Up to ``max_common_events`` events
    are broadcast, and the rest are looked up in their shards.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(text_or_empty())
    batches = _normalize_text_batches(texts)
    n_texts = texts.count()
    word_table = batches.gather(
        lambda batch: _count_values(Spans.of(batch["text"]).hashes),
        RecordLayout(),
        BYTES_PER_NEW_WORD,
    )
    event_table = batches.gather(
        lambda batch: _count_values(byte_events(batch["text"])[0]),
        _EVENT_COUNT_LAYOUT,
        _BYTES_PER_NEW_EVENT,
    )
    batches.remove()

    # Shards are small on disk but expensive to process, so repartition to one task per shard.
    n_shards = event_table.pieces.count()
    mixer = _build_short_context_mixer(event_table)
    shards = event_table.pieces.repartition(max(n_shards, 1))
    if n_shards:
        untrained_mixer = sc.broadcast(mixer)
        mixer = ContextMixer(mixer.counters, _train_mixer(shards, untrained_mixer))
        untrained_mixer.destroy()
    trained_mixer, (n_words, n_distinct) = sc.broadcast(mixer), _word_totals(word_table)
    return LanguageModel(
        trained_mixer,
        event_table,
        sc.broadcast(
            _build_frequent_event_cache(
                shards, n_shards, trained_mixer, max(max_common_events, 1)
            )
        ),
        word_table,
        n_texts,
        n_tokens=n_words + n_texts,
        n_distinct=n_distinct + min(n_texts, 1),
    )
