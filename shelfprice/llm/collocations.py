"""Collocation mining: find phrases that occur far more often than their parts would predict.

The first pass hash-partitions all n-gram hashes. Each partition builds a Misra-Gries summary whose
capacity exceeds its total count divided by the threshold, so every frequent n-gram is retained as
a candidate. Hash collisions can only add false positives. The second pass computes exact counts
for the candidates, keyed by their words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
)

from shelfprice.llm.arrays import (
    HashArray,
    HashGroups,
    binary_array,
    list_array,
    splitmix64,
    segment_ids,
    run_offsets,
)
from shelfprice.llm.batches import Batches, Table
from shelfprice.llm.documents import text_or_empty
from shelfprice.llm.language_id import UNDETERMINED
from shelfprice.llm.misra_gries import Summary
from shelfprice.llm.packing import unpack
from shelfprice.llm.shards import Columns, RecordLayout
from shelfprice.llm.tasks import settle
from shelfprice.llm.words import (
    Spans,
    is_any_of,
    is_space,
    to_newline_terminated_bytes,
    xxh64,
)
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.ranking import top_k

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_HASH_MASK = np.uint64(2**64 - 2**16)
# Number of records merged into a summary at a time. A partition holds about eight times as many.
_MERGED_AT_ONCE = 1 << 20
_BYTES_PER_MERGED_KEY = 20
_BYTES_PER_NEW_NGRAM = 2.5
_COUNTS_SCHEMA = "lang string, phrase string, count long"


class _NGrams:
    """The n-grams in a batch that do not cross a phrase delimiter or text boundary."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, offsets = to_newline_terminated_bytes(pc.ascii_lower(batch["text"]))
        is_delimiter = is_any_of(data, PHRASE_DELIMITERS)
        self.words = words = Spans.between(is_delimiter | is_space(data), data, offsets)
        self._hashes = splitmix64(
            words.hashes + np.repeat(xxh64(batch["lang"]), words.counts)
        )
        self._opens_piece = np.zeros(len(words.starts) + 1, bool)
        self._opens_piece[words.starts.searchsorted(np.flatnonzero(is_delimiter))] = (
            True
        )

    def by_size(
        self, longest: int, candidates: HashArray | None = None
    ) -> Iterator[tuple]:
        """Yield start indices and hashes per n-gram size from 1, limited to ``candidates`` if set."""
        starts = np.arange(len(self._hashes))
        hashes = self._hashes
        for size in range(1, longest + 1):
            if candidates is not None:
                matches = np.flatnonzero(candidates[hashes & _HASH_MASK])
                starts, hashes = starts[matches], hashes[matches]
            yield starts, hashes & _HASH_MASK
            extendable = np.flatnonzero(~self._opens_piece[starts + size])
            starts = starts[extendable]
            hashes = splitmix64(3 * hashes[extendable] + self._hashes[starts + size])

    def spelled(self, at: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        bounds = np.column_stack(
            [self.words.starts, self.words.starts + self.words.lengths]
        )
        separators_and_words = binary_array(self.words.data, np.append(0, bounds))
        return separators_and_words.take(2 * at + 1).view(pa.string())


def _count_ngram_hashes(longest: int, batch: pa.RecordBatch) -> Columns:
    hashes = np.concatenate([hashes for _, hashes in _NGrams(batch).by_size(longest)])
    return np.unique(hashes, return_counts=True)


def _find_candidate_hashes(threshold: int, pieces: list[bytes]) -> Columns:
    """Return the hashes that may reach ``threshold``, per one partition's Misra-Gries summary."""
    sizes, totals = np.array(
        [(len(n), n.sum()) for _, n in (unpack([p])[0] for p in pieces)]
    ).T
    summary = Summary(capacity=int(totals.sum()) // threshold + 1)
    offsets = run_offsets(np.cumsum(sizes) // _MERGED_AT_ONCE)
    for start, end in zip(offsets, offsets[1:]):
        hashes, counts = unpack(pieces[start:end])[0]
        summary = summary.merge(Summary(len(hashes), hashes, counts.view(np.int64)))
    candidates = summary.reaching(threshold)
    return candidates, np.ones(len(candidates), np.int64)


def _count_candidate_phrases(
    longest: int, candidates: HashArray, batch: pa.RecordBatch
) -> pa.Table:
    """Count the candidate phrases in a batch. The empty phrase holds the total word count."""
    ngrams = _NGrams(batch)
    languages = batch["lang"].dictionary_encode()
    lang_ids = languages.indices.to_numpy().astype(np.int64)[
        segment_ids(ngrams.words.offsets)
    ]
    totals = np.bincount(lang_ids, minlength=len(languages.dictionary))
    results = [(languages.dictionary, pa.array([""] * len(totals)), totals)]
    # An n-gram's ID is derived from the IDs of its prefix and its last word.
    ngram_ids = lang_ids.copy()
    word_ids = np.zeros_like(lang_ids)
    for size, (starts, _) in enumerate(ngrams.by_size(longest, candidates), start=1):
        if size == 1:
            vocab = ngrams.spelled(starts).dictionary_encode()
            word_ids[starts], vocab = vocab.indices, vocab.dictionary
        groups = HashGroups(
            splitmix64(ngram_ids[starts] * len(vocab) + word_ids[starts + size - 1])
        )
        ngram_ids[starts], first_starts = groups.inverse, starts[groups.firsts]
        tokens = vocab.take(word_ids[first_starts[:, None] + np.arange(size)].ravel())
        phrases = pc.binary_join(
            list_array(tokens, size * np.arange(len(first_starts) + 1)), " "
        )
        results.append(
            (
                languages.dictionary.take(lang_ids[first_starts]),
                phrases,
                np.diff(groups.offsets),
            )
        )
    return pa.concat_tables(
        pa.table(list(cols), ["lang", "phrase", "count"]) for cols in results
    )


def _merge_counts(counts: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Pre-aggregate counts to reduce rows, since most batches share the same frequent phrases."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["lang", "phrase"], use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).rename_columns(
            tables[0].column_names
        )

    buffer = []
    for table in counts:
        buffer.append(table)
        if sum(map(len, buffer)) > _MERGED_AT_ONCE:
            buffer = [sum_counts(buffer)]
            if 2 * len(buffer[0]) > _MERGED_AT_ONCE:
                yield buffer.pop()
    if buffer:
        yield sum_counts(buffer)


def _build_hash_set(hashes: np.ndarray) -> HashArray:
    return HashArray(hashes, np.ones(len(hashes), bool), False)


def _run_exact_count_pass(
    batches: Batches, candidates: Table, longest: int, max_broadcast: int
) -> DataFrame:
    if (candidates.pieces.agg(F.sum("n")).first()[0] or 0) <= max_broadcast:
        hashes = unpack(candidates.pieces.select("data").toArrow()["data"].to_pylist())[
            0
        ][0]
        broadcast = candidates.pieces.sparkSession.sparkContext.broadcast(
            _build_hash_set(hashes)
        )

        def count_batches(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            return _merge_counts(
                _count_candidate_phrases(longest, broadcast.value, batch)
                for batch in batch_iter
            )

        return batches.scan(count_batches, _COUNTS_SCHEMA)

    def count_batch(batch: pa.RecordBatch, candidate_flags: np.ndarray) -> pa.Table:
        batch_candidates = _count_ngram_hashes(longest, batch)[0][
            candidate_flags[0] > 0
        ]
        return _count_candidate_phrases(
            longest, _build_hash_set(batch_candidates), batch
        )

    lookup_results = batches.ask(
        lambda batch: _count_ngram_hashes(longest, batch)[:1],
        RecordLayout(sums=0),
        _BYTES_PER_NEW_NGRAM,
        lambda queries, stored, _: [stored.find(queries.hashes)],
        candidates,
    )
    return batches.finish([lookup_results], count_batch, _COUNTS_SCHEMA)


def frequent_phrases(
    docs: DataFrame, *, min_count: int, longest: int, max_broadcast: int = 1 << 22
) -> DataFrame:
    """Find phrases of up to ``longest`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` and ``count``. The empty phrase holds the language's total word
    count. First-pass candidates are broadcast if there are at most ``max_broadcast`` of them.
    Otherwise, each batch looks up its hashes in the partitioned candidate table.
    """
    if min_count < 1 or longest < 1:
        raise ValueError("min_count and longest must be at least 1")
    language = coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang")
    batches = Batches.of(docs.select(text_or_empty(), language), scale=2 / 3)
    map_fn = partial(_count_ngram_hashes, longest)
    reduce_fn = partial(_find_candidate_hashes, min_count)
    candidates = batches.gather(
        map_fn, RecordLayout(), _BYTES_PER_MERGED_KEY, reduce_fn
    )
    counts = _run_exact_count_pass(batches, candidates, longest, max_broadcast).groupBy(
        "lang", "phrase"
    )
    counts = counts.agg(F.sum("count").alias("count")).filter(col("count") >= min_count)
    counts = settle(counts, "phrases")
    batches.remove()
    return counts


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates contained in a longer phrase that has at least ``percent`` of their count.

    A phrase is at least as frequent as any phrase containing it, so only one-word extensions need
    to be checked.
    """
    subphrases = [
        array_join(F.slice("words", start, F.size("words") - 1), " ")
        for start in (1, 2)
    ]
    extensions = candidates.filter("size(words) > 2")
    extensions = extensions.select(
        "lang", explode(array(*subphrases)).alias("phrase"), "a"
    )
    extensions = extensions.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    not_subsumed = col("longer").isNull() | (100 * col("longer") < percent * col("a"))
    return candidates.join(extensions, ["lang", "phrase"], "left").filter(not_subsumed)


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 100,
    longest: int = 5,
    absorbed_percent: int = 100,
    top: int = 2000,
    max_broadcast: int = 1 << 22,
) -> DataFrame:
    """Return the ``top`` phrases of two to ``longest`` words per ``lang``, with a 1-based ``rank``.

    ASCII letters are lowercased, and phrases never span ``PHRASE_DELIMITERS``. ``a`` is the phrase
    count (at least ``min_count``) and ``n`` is the language's total word count. Each split into
    parts with counts ``l`` and ``r`` has the ``score`` floor(1000 * a * n / (l * r)), computed
    exactly. The lowest-scoring split is used, or the earliest on a tie. A phrase is dropped if a
    longer phrase containing it has at least ``absorbed_percent`` of its count. Rank ties are broken
    by descending count, then by UTF-8 byte order.

    A null text is treated as empty and a null language as ``und``. Texts are neither truncated nor
    deduplicated. Extra columns are ignored, and empty input produces empty output.
    """
    counts = frequent_phrases(
        docs, min_count=min_count, longest=longest, max_broadcast=max_broadcast
    )
    candidates = counts.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    splits = (
        _drop_subsumed_phrases(candidates.filter("size(words) > 1"), absorbed_percent)
        .withColumn("k", expr("explode(sequence(1, size(words) - 1))"))
        .selectExpr(
            "lang",
            "phrase",
            "a",
            "k",
            "substring_index(phrase, ' ', k) AS first",
            "substring_index(phrase, ' ', k - size(words)) AS rest",
        )
    )
    splits = skew_safe_join(
        splits, counts.toDF("lang", "first", "l"), ["lang", "first"]
    )
    splits = skew_safe_join(splits, counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    splits = skew_safe_join(
        splits, counts.filter("phrase = ''").selectExpr("lang", "count AS n"), ["lang"]
    )
    score = (
        "(1000 * a)::DECIMAL(19) * n::DECIMAL(18) DIV (l::DECIMAL(18) * r::DECIMAL(18))"
    )
    scored = (
        splits.groupBy("lang", "phrase", "a", "n")
        .agg(expr(f"min(struct({score} AS score, k, l, r)) AS lowest"))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    )
    ranked = top_k(scored, ["lang"], [desc("score"), desc("a"), "phrase"], top, "rank")
    return ranked.select("lang", col("rank").cast("long"), *scored.columns[1:])
