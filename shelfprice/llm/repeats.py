"""Exact substring deduplication across a corpus, using sharded suffix arrays.

1. Split texts into segments by anchor (see ``segments``). A segment with a unique anchor contains
   no duplicate window, so for most text only hashes and positions are shuffled.
2. Fetch the bytes of the remaining segments and deduplicate them, keeping the earliest, so a
   million copies cost no more than one downstream.
3. Partition segments into shards by anchor, which co-locates all identical windows. Skewed anchors
   are extended until their segments fit in a shard.
4. For segments that share an anchor, use the shard's suffix array and LCP array to group identical
   windows and find the first occurrence in each group. All other windows are duplicates.

Hashes are used only for partitioning. Equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from shelfprice.llm.arrays import (
    binary_array,
    to_byte_buffer,
    run_start_mask,
    list_array,
    list_offsets,
    lengths_to_offsets,
    segment_ids,
    expand_ranges,
    run_offsets,
    struct_array,
    sums,
)
from shelfprice.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    text_or_empty,
    join_findings,
)
from shelfprice.llm.segments import Segmenter
from shelfprice.llm.suffix_array import build_permuted_lcp, build_suffix_array
from shelfprice.llm.tasks import (
    make_batch_udf,
    map_batches,
    map_partitions,
    resize_batches,
    settle,
)
from shelfprice.operators.joins import broadcast_if_small, skew_safe_join

_DOCUMENT_SCHEMA = "doc_id long, text_hash long"
_SEGMENT_COLUMNS = ("start", "windows", "lead", "covered")
_SEGMENTATION_BATCH_BYTES = 1 << 18
_RECENT_ANCHOR_BITS = 18
_SEGMENT_BATCH_SIZE = 1 << 13


class _RecentAnchorCounter:
    """A fixed-size counter that may evict an anchor but never overcounts it."""

    def __init__(self) -> None:
        self._tally = np.zeros((1 << _RECENT_ANCHOR_BITS, 2), np.int64)

    def count(self, anchors: np.ndarray) -> np.ndarray:
        """Record the anchors and return the number of prior occurrences of each."""
        order = np.argsort(anchors)
        group_offsets = run_offsets(anchors[order])
        distinct = anchors[order[group_offsets[:-1]]]
        counts = np.diff(group_offsets)
        slots = distinct & (len(self._tally) - 1)
        cached_counts = np.where(
            self._tally[slots, 0] == distinct, self._tally[slots, 1], 0
        )
        self._tally[slots] = np.column_stack([distinct, cached_counts + counts])
        prior_counts = np.empty_like(order)
        prior_counts[order] = expand_ranges(cached_counts, counts)
        return prior_counts


def _candidates(texts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return the ``segments`` with a non-unique anchor, for each document that has any."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_counter = _RecentAnchorCounter()
        for batch in resize_batches(batches, _SEGMENTATION_BATCH_BYTES):
            segments = segmenter.cut(*to_byte_buffer(batch["text"]))
            rows, anchors = segments.pop("row"), segments.pop("anchor")
            # An anchor this task has emitted twice is a known duplicate, so emit null instead.
            # This limits skew: even a hot anchor sends its partition only about two rows per task.
            is_repeat = anchor_counter.count(anchors) >= 2
            keys = {key: batch[key].take(rows) for key in IDENTITY_COLUMNS}
            yield pa.record_batch(
                {"anchor": pa.array(anchors, mask=is_repeat), **keys, **segments}
            )

    schema = f"anchor long, {_DOCUMENT_SCHEMA}, start int, windows int, lead int, covered int"
    partition_key = coalesce("anchor", xxhash64(*IDENTITY_COLUMNS, "start")).alias(
        "route"
    )
    is_known_repeat = (isnull("anchor") | (col("covered") > col("windows"))).alias(
        "known"
    )
    # Partition keys depend on row order, so sort the input to make task retries deterministic.
    return (
        map_partitions(
            texts.sortWithinPartitions(*IDENTITY_COLUMNS), segment_batches, schema
        )
        .select(partition_key, is_known_repeat, *IDENTITY_COLUMNS, *_SEGMENT_COLUMNS)
        .withColumn("n", F.count("*").over(Window.partitionBy("route")))
        .filter("known OR n > 1")
        .repartition(*IDENTITY_COLUMNS)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(sort_array(collect_set(struct(*_SEGMENT_COLUMNS))).alias("segments"))
    )


def _fetch_segment_content(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract the ``content`` of each candidate segment from its document."""

    def extract_content(batch: pa.RecordBatch) -> Iterator[dict]:
        data, offsets = to_byte_buffer(batch["text"])
        segments = batch["segments"].flatten()
        doc_rows = segment_ids(list_offsets(batch["segments"]))
        for chunk_start in range(0, len(segments), _SEGMENT_BATCH_SIZE):
            chunk = slice(chunk_start, chunk_start + _SEGMENT_BATCH_SIZE)
            start, window_counts, anchor_offset, _ = segments[chunk].flatten()
            sizes = window_counts.to_numpy() + window - 1
            content = data[
                expand_ranges(offsets[doc_rows[chunk]] + start.to_numpy(), sizes)
            ]
            keys = {key: batch[key].take(doc_rows[chunk]) for key in IDENTITY_COLUMNS}
            content = binary_array(content, lengths_to_offsets(sizes))
            yield {"content": content, "lead": anchor_offset, **keys, "start": start}

    candidate_docs = skew_safe_join(
        texts, candidates, IDENTITY_COLUMNS, "inner", nulls_match=True
    )
    return map_batches(
        candidate_docs,
        extract_content,
        f"content binary, lead int, {_DOCUMENT_SCHEMA}, start int",
    )


def _deduplicate_and_key_segments(
    segments: DataFrame, segmenter: Segmenter, band_width: int
) -> DataFrame:
    """Keep the earliest copy of each segment and add its shard ``key``.

    The anchor offsets of a segment's windows fall in one band of ``band_width`` offsets. The key
    hashes the bytes that every window in that band covers, so a narrower band hashes more bytes.
    """
    position = struct(isnull("doc_id").alias("nameless"), *IDENTITY_COLUMNS, "start")
    band_start = col("lead") - col("lead") % band_width
    length = segmenter.window + 1 - least(lit(band_width), segmenter.leads - band_start)
    key = xxhash64(band_start, substr("content", col("lead") % band_width + 1, length))
    earliest = segments.groupBy("content", "lead").agg(F.min(position).alias("place"))
    return earliest.select("content", "lead", "place.*", key.alias("key"))


def _split_segments_by_band(
    segments: DataFrame, window: int, band_width: int
) -> DataFrame:
    """Split segments so that the anchor offsets of each part's windows fall in one band."""
    anchor_offset = col("lead")
    last_window = F.length("content") - window
    bands = sequence(
        floor((anchor_offset - last_window) / band_width),
        floor(anchor_offset / band_width),
    )
    band_end = (anchor_offset - col("band") * band_width).cast("int")
    first = greatest(band_end - band_width + 1, lit(0))
    last = least(band_end, last_window)
    return segments.withColumn("band", explode(bands)).select(
        substr("content", first + 1, last - first + window).alias("content"),
        (anchor_offset - first).alias("lead"),
        *IDENTITY_COLUMNS,
        (col("start") + first).alias("start"),
    )


def _spread(segments: DataFrame, segmenter: Segmenter, shard_bytes: int) -> DataFrame:
    """Deduplicate and key segments, splitting skewed keys so that each fits in a shard."""
    balanced_dfs, band_width = [], segmenter.leads
    while True:
        keyed = settle(
            _deduplicate_and_key_segments(segments, segmenter, band_width), "segments"
        )
        key_bytes = F.count("*") * (segmenter.window + band_width - 1)
        hot_keys = (
            keyed.groupBy("key")
            .agg(key_bytes.alias("load"))
            .filter(col("load") > shard_bytes)
        )
        hot_keys = settle(hot_keys.select("key"), "crowded-keys")
        n_hot_keys = hot_keys.count()
        if not n_hot_keys or band_width == 1:
            return reduce(DataFrame.unionByName, balanced_dfs, keyed)
        hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
        band_width = -(-band_width // 4)
        balanced_dfs.append(keyed.join(hot_keys, "key", "left_anti"))
        segments = _split_segments_by_band(
            keyed.join(hot_keys, "key", "left_semi"), segmenter.window, band_width
        )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split key-sorted rows into shards, keeping all rows of a key together."""
    pending = []
    for batch in resize_batches(batches, shard_bytes):
        rows = pa.concat_batches([*pending, batch])
        last_key_start = run_offsets(rows["key"].to_numpy())[-2]
        pending = [rows[last_key_start:]]
        if last_key_start:
            yield rows[:last_key_start]
    yield from pending


def _find_first_windows(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of windows in a shard that are the first occurrence of their content."""
    shard = shard.sort_by(
        [(key, "ascending") for key in ("nameless", *IDENTITY_COLUMNS, "start")]
    )
    data, offsets = to_byte_buffer(shard["content"])
    suffix_array = build_suffix_array(data)
    group_ids = (build_permuted_lcp(data, suffix_array)[suffix_array] < window).cumsum()
    in_bounds = np.zeros(len(data), bool)
    in_bounds[expand_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    in_bounds = in_bounds[suffix_array]
    # Segments are in corpus order, so the lowest position in a group is its first occurrence.
    first_positions = np.sort(
        np.minimum.reduceat(
            suffix_array[in_bounds], run_offsets(group_ids[in_bounds])[:-1]
        )
    )
    runs = run_offsets(first_positions - np.arange(len(first_positions)))
    starts = first_positions[runs[:-1]]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            **{key: shard[key].take(rows) for key in IDENTITY_COLUMNS},
            "start": (shard["start"].to_numpy()[rows] + starts - offsets[rows]).astype(
                np.int32
            ),
            "covered": np.diff(runs).astype(np.int32),
        }
    )


def _iter_first_windows(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's first-occurrence windows. Segments with a unique key skip the search."""
    for shard in _split_into_shards(batches, shard_bytes):
        key_counts = np.diff(run_offsets(shard["key"].to_numpy()))
        has_shared_key = np.repeat(key_counts > 1, key_counts)
        singletons = shard.filter(~has_shared_key)
        window_counts = pc.binary_length(singletons["content"]).to_numpy() - (
            window - 1
        )
        yield singletons.select([*IDENTITY_COLUMNS, "start"]).append_column(
            "covered", window_counts
        )
        if has_shared_key.any():
            yield _find_first_windows(shard.filter(has_shared_key), window)


def _compute_duplicate_spans(
    segments: pa.Array, first_windows: pa.Array, window: int
) -> pa.Array:
    """Return the merged byte ranges of the windows in ``segments`` but not in ``first_windows``."""

    def get_bounds(ranges: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts = (
            segment_ids(list_offsets(ranges)) << 32
            | ranges.flatten().field("start").to_numpy()
        )
        return starts, starts + ranges.flatten().field("covered").to_numpy()

    (segment_starts, segment_ends), (first_starts, first_ends) = get_bounds(
        segments
    ), get_bounds(first_windows)
    starts, ends = np.sort(np.append(segment_starts, first_ends)), np.sort(
        np.append(segment_ends, first_starts)
    )
    starts, ends = starts[starts < ends], ends[starts < ends] + window - 1
    is_new_span = starts > np.append(-1, ends[:-1])
    starts, ends = starts[is_new_span], ends[np.roll(is_new_span, -1)]
    spans = struct_array(start=starts.astype(np.int32), end=ends.astype(np.int32))
    return list_array(
        spans, lengths_to_offsets(np.bincount(starts >> 32, minlength=len(segments)))
    )


def find_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Return the ``spans`` (start, end) of duplicate bytes, for each document that has any.

    A byte is a duplicate if it is in a substring of ``min_bytes`` that also starts earlier, either
    in a document with a lower id or in the same document. Matches may overlap but never cross
    documents. ``shard_bytes`` limits each suffix array to roughly twice that many bytes of text and
    does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    segmenter = Segmenter(min_bytes)
    texts = docs.select(text_or_empty(), *identity_columns())
    candidates = settle(_candidates(texts, segmenter), "candidates")
    segments = _spread(
        _fetch_segment_content(texts, candidates, min_bytes), segmenter, shard_bytes
    )
    first_windows = map_partitions(
        segments.drop("lead").repartition("key").sortWithinPartitions("key"),
        lambda batches: _iter_first_windows(batches, min_bytes, shard_bytes),
        f"{_DOCUMENT_SCHEMA}, start int, covered int",
    )
    runs = collect_list(struct("start", "covered")).alias("firsts")
    first_windows = (
        first_windows.repartition(*IDENTITY_COLUMNS)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(runs)
    )
    spans_udf = make_batch_udf(
        docs.sparkSession,
        lambda segments, first_windows: _compute_duplicate_spans(
            segments, first_windows, min_bytes
        ),
        "array<struct<start: int, end: int>>",
    )
    result = skew_safe_join(
        candidates, first_windows, IDENTITY_COLUMNS, nulls_match=True
    )
    result = settle(
        result.select(
            *IDENTITY_COLUMNS, spans_udf("segments", "firsts").alias("spans")
        ),
        "spans",
    )
    return result.filter(size("spans") > 0)


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    doc_starts = offsets[segment_ids(list_offsets(spans))]
    starts, ends = (
        doc_starts + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    if whole_characters:
        is_continuation = data & 0xC0 == 0x80
        for _ in range(3):
            split_positions = np.flatnonzero(
                is_continuation[1:] & run_start_mask(keep_mask)[1:]
            )
            keep_mask[split_positions] = keep_mask[split_positions + 1] = False
    return binary_array(data[keep_mask], lengths_to_offsets(sums(keep_mask, offsets)))


def _remaining_text(docs: DataFrame, whole_characters: bool) -> Column:
    remove_spans_udf = make_batch_udf(
        docs.sparkSession,
        lambda *args: _remove_spans(*args, whole_characters),
        "binary",
    )
    return remove_spans_udf(
        coalesce(col("doc.text").cast("string"), lit("")), col("found.spans")
    )


def remove_repeats(docs: DataFrame, **options: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` UTF-8 bytes.

    See ``find_repeated_spans`` for the matching rule and options. Null text is treated as empty,
    and long texts are not truncated. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and each receive its
    result. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", text_or_empty())
    return join_findings(texts, find_repeated_spans(docs, **options)).select(
        "doc.doc_id",
        octet_length("doc.text").cast("long").alias("n_bytes"),
        coalesce("found.spans", array()).alias("spans"),
        _remaining_text(docs, whole_characters=False).alias("kept"),
    )


def trim_repeats(docs: DataFrame, **options: int) -> DataFrame:
    """Remove the spans reported by ``remove_repeats`` from ``text``, preserving all columns.

    A character is removed entirely if any of its bytes is in a span. Documents that become empty
    are dropped, while those that were already null or empty are returned unchanged.
    """
    trimmed = _remaining_text(docs, whole_characters=True).cast("string")
    text = when(isnull("found"), col("doc.text")).otherwise(trimmed)
    return (
        join_findings(docs, find_repeated_spans(docs, **options))
        .select("doc", "found", explode(array(text)).alias("text"))
        .filter("found IS NULL OR text != ''")
        .select(col("doc").withField("text", col("text")).alias("doc"))
        .select("doc.*")
    )
