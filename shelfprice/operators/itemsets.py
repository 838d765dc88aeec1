"""Exact level-wise (Apriori-style) frequent itemset mining.

Each basket only extends the frequent itemsets from the previous level, and only with items more
frequent than every item in the set, of which there are few. Candidates are counted on the map side
as they are generated and are never materialized. Two techniques handle the skew from very large
baskets, such as those from a point-of-sale terminal that gives every line the same basket ID:

* The 504 largest baskets are set aside from regular candidate generation. Their support is added
  afterwards from a per-item bitmask. Itemsets that are frequent in those baskets alone are found by
  a prefix-filter join on distinct masks, so items are combined only if the result is frequent.
* All other large baskets are split into chunks that are processed by separate tasks.
"""

from functools import reduce
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
)

from shelfprice.functions.numbers import or_zero
from shelfprice.operators import chunks
from shelfprice.operators.joins import broadcast_if_small, skew_safe_join
from shelfprice.workspace import materialize

# A bitmask is an array of words, with enough words to hold one bit per set-aside basket.
_WORD_BITS = 63
_MASK_BITS = 8 * _WORD_BITS
_MASK_SALTS = 16


def _code_column_names(size: int) -> list[str]:
    return [f"code_{position}" for position in range(1, size + 1)]


def _encode_frequent_items(lines_df: DataFrame, min_baskets: int) -> DataFrame:
    """Assign a code to each item with enough lines to be frequent, in ascending frequency order."""
    return materialize(
        lines_df.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .orderBy("count", "item")
        .select("item", monotonically_increasing_id().alias("code")),
        "item-codes",
    )


def _count_shared_bits(words: int, *mask_cols: str) -> Column:
    """Count the bits that are set in all of the given masks."""
    and_exprs = (
        " & ".join(f"{mask_col}[{i}]" for mask_col in mask_cols) for i in range(words)
    )
    return F.expr(" + ".join(f"bit_count({expr})" for expr in and_exprs))


def _find_overlapping_masks(
    left_df: DataFrame, right_df: DataFrame, words: int, min_overlap: int
) -> DataFrame:
    """Return the distinct (``mask``, ``other``) pairs that share at least ``min_overlap`` set bits.

    Uses prefix filtering: the lowest shared bit must have at least ``min_overlap - 1`` set bits
    above it in both masks, so only such bits are used as join keys.
    """

    def explode_prefix_bits(df: DataFrame, mask_col: str) -> DataFrame:
        is_set = f"bit_get({mask_col}[int(bit / {_WORD_BITS})], bit % {_WORD_BITS}) = 1"
        set_bits = F.expr(
            f"filter(sequence(0, {words * _WORD_BITS - 1}), bit -> {is_set})"
        )
        prefix = F.slice(
            set_bits, 1, _count_shared_bits(words, mask_col) - min_overlap + 1
        )
        return df.select(mask_col).distinct().withColumn("bit", explode(prefix))

    shifts = (
        f"least(greatest(bit - {i * _WORD_BITS}, 0), {_WORD_BITS})"
        for i in range(words)
    )
    shared_lower_bits = (
        f"mask[{i}] & other[{i}] & ~shiftleft(-1L, {shift})"
        for i, shift in enumerate(shifts)
    )
    salt = pmod(F.hash("mask"), lit(_MASK_SALTS))
    salts = lit(list(range(_MASK_SALTS)))
    return (
        explode_prefix_bits(left_df, "mask")
        .withColumn("salt", salt)
        .join(
            explode_prefix_bits(right_df, "other").withColumn("salt", explode(salts)),
            ["bit", "salt"],
        )
        .filter(" AND ".join(f"({bits}) = 0" for bits in shared_lower_bits))
        .filter(_count_shared_bits(words, "mask", "other") >= min_overlap)
        .select("mask", "other")
    )


class _Baskets:
    """Baskets stored as arrays of item codes, with large baskets split into multiple chunks."""

    def __init__(
        self, lines_df: DataFrame, codes_df: DataFrame, min_baskets: int
    ) -> None:
        large_baskets_df = chunks.large_groups(lines_df, ["basket"])
        largest_baskets = large_baskets_df.orderBy(desc("chunks"), "basket").take(
            _MASK_BITS + 1
        )
        self._min_baskets = min_baskets
        self._set_aside = [row.basket for row in largest_baskets[:_MASK_BITS]]
        self._words = -(-len(self._set_aside) // _WORD_BITS)
        self._is_set_aside = col("basket").isin(self._set_aside)
        self._any_chunked = len(largest_baskets) > _MASK_BITS
        if self._any_chunked:
            # Duplicate lines inflate the chunk count, so cap it at what all distinct items need.
            max_chunks = 1 + codes_df.count() // chunks.CHUNK_ROWS
            large_baskets_df = large_baskets_df.withColumn(
                "chunks", least("chunks", lit(max_chunks))
            )
        encoded_df = skew_safe_join(lines_df, codes_df, ["item"], "inner")
        chunks_df = chunks.collect_chunked_sets(
            encoded_df, ["basket"], large_baskets_df, "code", "codes"
        )
        self._chunks = materialize(chunks_df, "baskets")

    def frequent_items(self) -> DataFrame:
        """Return the frequent itemsets of size 1."""
        return (
            self._chunks.select(explode("codes").alias("code_1"))
            .groupBy("code_1")
            .agg(F.count("*").alias("baskets"))
            .filter(col("baskets") >= self._min_baskets)
        )

    def _candidates(
        self, size: int, prev_level_df: DataFrame | None, *, chunked: bool
    ) -> DataFrame:
        """Generate one row per basket and candidate itemset, for regular or for chunked baskets."""
        code_cols = _code_column_names(size)
        is_chunked = col("chunks").isNotNull()
        candidates_df = self._chunks.filter(
            is_chunked & ~self._is_set_aside if chunked else ~is_chunked
        )
        candidates_df = candidates_df.withColumn(code_cols[0], explode("codes"))
        for prefix_len in range(1, size):
            if prev_level_df is not None:
                candidates_df = candidates_df.join(
                    prev_level_df, code_cols[:prefix_len], "left_semi"
                )
            if chunked:
                candidates_df = (
                    candidates_df.drop("codes")
                    .withColumn("chunk", F.expr("explode(sequence(0, chunks - 1))"))
                    .repartition("basket", "chunk")
                    .join(
                        self._chunks.select("basket", "chunk", "codes"),
                        ["basket", "chunk"],
                    )
                )
            prev_col, next_col = code_cols[prefix_len - 1 : prefix_len + 1]
            candidates_df = candidates_df.withColumn(next_col, explode("codes")).filter(
                f"{next_col} > {prev_col}"
            )
        if prev_level_df is not None:
            subset_cols = [*code_cols[:-2], code_cols[-1]]
            candidates_df = candidates_df.join(
                prev_level_df.toDF(*subset_cols), subset_cols, "left_semi"
            )
        return candidates_df.select(*code_cols)

    def _masks(self) -> DataFrame:
        """Build a ``mask`` per item ``code``, with a bit set for each set-aside basket containing it."""
        position = array_position(lit(self._set_aside), col("basket")).cast("int") - 1
        bit_value = f"shiftleft(1L, position % {_WORD_BITS})"
        word_index = f"position DIV {_WORD_BITS}"
        mask_words = [
            F.expr(f"bit_or(if({word_index} = {i}, {bit_value}, 0))")
            for i in range(self._words)
        ]
        return (
            self._chunks.filter(self._is_set_aside)
            .withColumn("position", position)
            .withColumn("code", explode("codes"))
            .groupBy("code")
            .agg(array(*mask_words).alias("mask"))
        )

    def _frequent_in_set_aside(self, size: int) -> DataFrame:
        code_cols = _code_column_names(size)
        is_frequent = _count_shared_bits(self._words, "mask") >= self._min_baskets
        items_df = materialize(self._masks().filter(is_frequent), "masks")
        itemsets_df = items_df.toDF(code_cols[0], "mask")
        for prev_col, next_col in pairwise(code_cols):
            extensions_df = items_df.toDF(next_col, "other")
            overlaps_df = _find_overlapping_masks(
                itemsets_df, extensions_df, self._words, self._min_baskets
            )
            itemsets_df = materialize(
                skew_safe_join(
                    skew_safe_join(itemsets_df, overlaps_df, ["mask"], "inner"),
                    extensions_df,
                    ["other"],
                    "inner",
                )
                .filter(f"{next_col} > {prev_col}")
                .withColumn(
                    "mask", F.expr("zip_with(mask, other, (own, more) -> own & more)")
                )
                .drop("other"),
                "masks",
            )
        return itemsets_df.select(*code_cols)

    def proposals(self, size: int, prev_level_df: DataFrame | None) -> DataFrame:
        """Return all candidates. Summing ``baskets`` gives support outside the set-aside baskets."""
        candidates_df = self._candidates(size, prev_level_df, chunked=False)
        if self._any_chunked:
            candidates_df = candidates_df.union(
                self._candidates(size, prev_level_df, chunked=True)
            )
        candidates_df = candidates_df.withColumn("baskets", lit(1))
        if len(self._set_aside) < self._min_baskets:
            return candidates_df
        return candidates_df.union(
            self._frequent_in_set_aside(size).withColumn("baskets", lit(0))
        )

    def frequent_of_size(self, size: int, prev_level_df: DataFrame | None) -> DataFrame:
        """Return frequent itemsets of ``size`` > 1. For ``size`` > 2, pass those of ``size - 1``."""
        code_cols = _code_column_names(size)
        support = self.proposals(size, prev_level_df).groupBy(*code_cols)
        support = support.agg(F.sum("baskets").alias("baskets"))
        if self._set_aside:
            support = self._add_set_aside(support, code_cols)
        return support.filter(col("baskets") >= self._min_baskets)

    def _add_set_aside(self, support_df: DataFrame, code_cols: list[str]) -> DataFrame:
        masks_df = self._masks()
        support_df = support_df.filter(
            col("baskets") + len(self._set_aside) >= self._min_baskets
        )
        for code_col in code_cols:
            support_df = skew_safe_join(
                support_df, masks_df.toDF(code_col, f"mask_{code_col}"), [code_col]
            )
        set_aside_support = or_zero(
            _count_shared_bits(
                self._words, *(f"mask_{code_col}" for code_col in code_cols)
            )
        )
        return support_df.select(
            *code_cols, (col("baskets") + set_aside_support).alias("baskets")
        )


def frequent_sets(
    lines_df: DataFrame, min_baskets: int, max_size: int | None = None
) -> DataFrame:
    """Return itemsets in at least ``min_baskets`` baskets: sorted ``items`` and a ``baskets`` count.

    ``lines_df`` must contain (basket, item) rows with no nulls. Duplicates do not affect the result.
    """
    codes_df = _encode_frequent_items(lines_df, min_baskets)
    baskets = _Baskets(lines_df, codes_df, min_baskets)
    levels = [baskets.frequent_items()]
    prev_level_df = None
    for size in count(2) if max_size is None else range(2, max_size + 1):
        if size > 2:
            # Apriori property: all ``size`` immediate subsets of a frequent itemset are frequent.
            num_subsets = levels[-1].count()
            if num_subsets < size:
                break
            prev_level_df = broadcast_if_small(levels[-1].drop("baskets"), num_subsets)
        levels.append(
            materialize(baskets.frequent_of_size(size, prev_level_df), "frequent-sets")
        )

    encoded_dfs = [
        level_df.select(array(*_code_column_names(size)).alias("codes"), "baskets")
        for size, level_df in enumerate(levels, start=1)
    ]
    exploded_df = reduce(DataFrame.union, encoded_dfs).withColumn(
        "code", explode("codes")
    )
    return (
        skew_safe_join(exploded_df, codes_df, ["code"])
        .groupBy("codes", "baskets")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "baskets")
    )
