"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Texts are normalized to templates that replace those values with typed placeholders. Sliding windows
over the document and benchmark templates are joined by hash. Matches with the same offset form an
alignment, which is valid if its substitutions are consistent: where the question says "Ada" twice,
the document must not say "Ben" and then "Cleo". Numbers are unconstrained, since two may be equal
by chance. A multi-word name or number fills one slot. Only native Spark expressions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    ltrim,
    nullif,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from shelfprice.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    text_or_empty,
    join_findings,
)
from shelfprice.operators import joins
from shelfprice.workspace import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
_PLACEHOLDERS = (NUMBER, NAME, UNIT)
_BLOOM_FILTER_SIZE = 1 << 22
_PROBE_TOKENS = 3

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Words treated as units when they follow a number, with or without a plural "s".
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches ft foot feet yd yard mi mile mph kph acre hectare
    mg g kg milligram gram kilogram kilo ton tonne oz ounce lb pound
    ml l milliliter liter millilitre litre cup pint quart gal gallon
    ms s sec second min minute h hr hour day week month year
    cent dollar euro yen usd eur gbp percent degree kb mb gb tb watt volt joule calorie
""".split()

# Common English sentence openers, which are not treated as part of a name that follows them.
OPENING_WORDS = """
    After And Are As At Because Before But By Can Did Do Does For From Has Help If In Is Let Now On
    Since So Suppose The Then To Today Was When While Will With Yesterday
""".split()

_CURRENCIES = "$€£¥"
# Kana and ideographs are written without spaces, so each character is a token.
_CJK_RANGE = r"\u3040-\u9fff"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]"
_CAPITAL = r"\p{Lu}\p{Ll}"
# Words within a name capture the trailing space or hyphen, so two spaces separate them once joined.
_TOKEN_PATTERN = (
    rf"(?={_CAPITAL})(?!(?:{'|'.join(OPENING_WORDS)}) ){_LETTER}++[ -](?={_CAPITAL})"
    rf"|{_LETTER}++|\p{{N}}++(?:[.,]\p{{N}}++){{0,8}}|[{_CJK_RANGE}]"
    rf"|[{_CURRENCIES}](?=\p{{N}})|[%°{_CURRENCIES}](?<=\p{{N}}.)"
)
_JOINT, _BOND = "  ", "_"


@dataclass(frozen=True)
class LeakPolicy:
    """Thresholds for deciding that a document contains a benchmark item.

    Windows have ``window`` tokens, or all tokens of a shorter item. A window with fewer than
    ``min_literals`` literal words, such as a row of figures, counts only if it matches verbatim,
    and items with fewer tokens than that are skipped. An item has leaked if matching windows cover
    at least ``min_tokens`` of its tokens or a ``min_share`` fraction of them.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_share: float = 0.6


def _build_templates(texts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per text variant, with lowercased ``words`` and an equal-length ``template``.

    One variant uses all placeholders and one uses none. Names are detected by capitalization,
    which may differ in a copy, so a third uses only number and unit placeholders. Identical
    variants are deduplicated. Words that fill one slot are merged into a single token.
    """

    def join_name_parts(column: str, separator: str) -> Column:
        return replace(column, lit(_JOINT), lit(separator))

    def make_variant(words: Column, template: Column) -> Column:
        return struct(words.alias("words"), template.alias("template"))

    def tokenize(text: Column) -> Column:
        return split(ltrim(lower(text)), " ")

    spaced = concat(
        lit(" "), array_join(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0), " ")
    )
    spaced = replace(spaced, lit("- "), lit(_JOINT))
    number_pattern = rf"(?i:{_build_alternation(NUMBER_WORDS)})(?![^ {_BOND}])"
    compound_pattern = rf"(?<= )(\p{{N}}\S*+|{number_pattern}) ++(?={number_pattern})"
    unit_pattern = rf"({NUMBER} ++)(?:(?i:{_build_alternation(UNIT_WORDS)}s?)|[%°{_CURRENCIES}])(?!\S)"
    merged = regexp_replace("spaced", compound_pattern, f"$1{_BOND}")
    merged = when(col("spaced").rlike(f" {number_pattern}"), merged).otherwise(
        col("spaced")
    )
    numbers_masked = regexp_replace(
        "bound", rf" (?:\p{{N}}|{number_pattern})\S*+", f" {NUMBER}"
    )
    units_masked = regexp_replace(
        "typed", f"{unit_pattern}|[{_CURRENCIES}]", f"$1{UNIT}"
    )
    units_masked = when(col("typed").contains(NUMBER), units_masked).otherwise(
        col("typed")
    )
    names_masked = regexp_replace(
        join_name_parts("typed", _BOND), rf" {_CAPITAL}\S*+", f" {NAME}"
    )
    variants = array(
        make_variant(join_name_parts("bound", _BOND), names_masked),
        make_variant(join_name_parts("spaced", " "), join_name_parts("spaced", " ")),
        make_variant(join_name_parts("bound", " "), join_name_parts("typed", " ")),
    )
    # When the words equal the template, lowercase and split only once.
    tokenized = make_variant(
        tokenize(nullif("words", "template")), tokenize(col("template"))
    )
    return (
        texts.select(*keys, explode(array(spaced)).alias("spaced"))
        .withColumn("bound", merged)
        .withColumn("typed", numbers_masked)
        .withColumn("typed", units_masked)
        .select(*keys, inline(array_distinct(variants)))
        .select(*keys, inline(array(tokenized)))
        .withColumn("words", coalesce("words", "template"))
    )


def _build_alternation(words: list[str]) -> str:
    """Build a regex alternation, grouped by first letter so that most branches are skipped."""
    initials = dict.fromkeys(word[0] for word in words)
    groups = (f"{i}(?:{'|'.join(w[1:] for w in words if w[0] == i)})" for i in initials)
    return f"(?:{'|'.join(groups)})"


def _explode_start_positions(templates: DataFrame, width: Column) -> DataFrame:
    """Return one row per template position (``at``) with at least ``width`` tokens remaining."""
    last_start = size("template") - width
    return templates.filter(last_start >= 0).withColumn(
        "at", explode(sequence(lit(0), last_start))
    )


def _hash_windows(starts: DataFrame, longest: int) -> DataFrame:
    """Add ``hash`` and ``values`` for the ``width`` tokens from ``at``, dropping partial windows."""
    start, width = col("at"), col("width")
    tokens = [
        when(width > offset, get("template", start + offset))
        for offset in range(longest)
    ]
    return starts.filter(start + width <= size("template")).withColumns(
        {"hash": xxhash64(*tokens), "values": F.slice("words", start + 1, width)}
    )


def _build_benchmark_windows(benchmark: DataFrame, policy: LeakPolicy) -> DataFrame:
    """Build the windows of each distinct benchmark text, keyed by the text's hash (``item``).

    Windows made up almost entirely of placeholders would match any numeric table, so they are
    dropped. The variant without placeholders still covers those spans.
    """
    items = (
        benchmark.select(text_or_empty())
        .distinct()
        .withColumn("item", xxhash64("text"))
    )
    templates = (
        _build_templates(items, "item")
        .filter(size("template") >= policy.min_literals)
        .withColumn("width", least(size("template"), lit(policy.window)))
    )
    return (
        _hash_windows(_explode_start_positions(templates, col("width")), policy.window)
        .select(
            "item",
            "hash",
            size("template").alias("item_tokens"),
            col("at").alias("item_at"),
            col("values").alias("item_values"),
            F.slice("template", col("at") + 1, col("width")).alias("kinds"),
        )
        .filter(size(F.filter("kinds", lambda kind: ~kind.isin(*_PLACEHOLDERS))) > 1)
        .distinct()
    )


def _covered_positions() -> Column:
    """Return the item token positions covered by a window."""
    return sequence("item_at", col("item_at") + size("kinds") - 1)


def _apply_bloom_filter(windows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prefilter ``windows`` with a fixed-size Bloom filter built from the hashes in ``wanted``."""
    bucket = pmod("hash", lit(_BLOOM_FILTER_SIZE))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in (30, 36, 42)
        )
    )
    bloom_filter = wanted.groupBy(bucket.alias("cell")).agg(
        bit_or(bitmask).alias("known")
    )
    might_contain = (bucket == col("cell")) & (
        bitmask.bitwiseAND(col("known")) == bitmask
    )
    return windows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _with_seeds(wanted: DataFrame, policy: LeakPolicy) -> DataFrame:
    """Flag each item's rarer windows as ``seed``, so that every leak matches at least one seed.

    Non-seed windows are those shared with the most items, limited so that their combined coverage
    stays below the leak threshold.
    """
    item_counts = wanted.groupBy("hash").agg(count_distinct("item").alias("holders"))
    with_counts = joins.skew_safe_join(wanted, item_counts, ["hash"])
    min_covered = least(
        lit(policy.min_tokens), floor(policy.min_share * col("item_tokens"))
    )
    counts_desc = sort_array(collect_list("holders"), asc=False)
    thresholds = (
        with_counts.select(
            "item",
            "item_tokens",
            "holders",
            explode(_covered_positions()).alias("token"),
        )
        .groupBy("item", "item_tokens", "token")
        .agg(F.max("holders").alias("holders"))
        .groupBy("item", "item_tokens")
        .agg(get(counts_desc, min_covered.cast("int") - 1).alias("most_holders"))
    )
    is_seed = coalesce(col("holders") <= col("most_holders"), lit(True))
    with_thresholds = joins.skew_safe_join(
        with_counts, thresholds, ["item", "item_tokens"]
    )
    return with_thresholds.select(*wanted.columns, is_seed.alias("seed"))


def _find_candidate_starts(
    templates: DataFrame, wanted: DataFrame, min_width: int
) -> DataFrame:
    """Find positions whose next tokens may start a benchmark window, with no false negatives.

    Each position costs one short prefix hash, regardless of how many window widths there are.
    """

    def hash_prefix(column: str, start: Column) -> Column:
        offsets = range(min(min_width, _PROBE_TOKENS))
        return xxhash64(*[get(column, start + offset) for offset in offsets]).alias(
            "hash"
        )

    starts = _explode_start_positions(templates, lit(min_width)).select(
        "*", hash_prefix("template", col("at"))
    )
    return _apply_bloom_filter(
        starts, wanted.select(hash_prefix("kinds", lit(0)))
    ).drop("hash")


def _find_window_hits(
    docs: DataFrame, wanted: DataFrame, policy: LeakPolicy
) -> DataFrame:
    """Return the document windows whose template occurs in the benchmark."""
    counts_by_width = dict(wanted.groupBy(size("kinds")).count().collect())
    widths = sorted(counts_by_width) or [policy.window]
    templates = _build_templates(
        docs.select(*identity_columns(), text_or_empty()), *IDENTITY_COLUMNS
    )
    starts = _find_candidate_starts(templates, wanted, widths[0])
    starts = starts.withColumn("width", explode(lit(widths)))
    windows = _hash_windows(starts, policy.window).select(
        *IDENTITY_COLUMNS, "at", "hash", "values"
    )
    hashes = wanted.select("hash").distinct()
    if sum(counts_by_width.values()) <= joins.BROADCAST_ROWS:
        return windows.join(broadcast(hashes), "hash", "left_semi")
    return joins.skew_safe_join(
        _apply_bloom_filter(windows, hashes), hashes, ["hash"], "left_semi"
    )


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, policy: LeakPolicy
) -> DataFrame:
    """Return window pairs with equal templates for each candidate (document, item) pair.

    Seed windows generate the candidates, and the remaining windows are joined only for those
    pairs. This avoids a join explosion on phrases common to many items and many documents.
    """
    benchmark_windows = materialize(
        _build_benchmark_windows(benchmark, policy), "benchmark-windows"
    )
    hits = materialize(_find_window_hits(docs, benchmark_windows, policy), "hits")
    benchmark_windows = materialize(
        _with_seeds(benchmark_windows, policy), "benchmark-seeds"
    )
    seed_matches = joins.skew_safe_join(
        hits, benchmark_windows.filter("seed"), ["hash"], "inner"
    )
    candidates = seed_matches.select(*IDENTITY_COLUMNS, "item").distinct()
    non_seed_windows = joins.skew_safe_join(
        candidates, benchmark_windows.filter("NOT seed"), ["item"], "inner"
    )
    non_seed_matches = joins.skew_safe_join(
        non_seed_windows, hits, [*IDENTITY_COLUMNS, "hash"], "inner", nulls_match=True
    )
    return seed_matches.unionByName(non_seed_matches)


def _has_consistent_substitutions(slots: Column) -> Column:
    """Check that each item name and unit has one replacement and distinct names stay distinct.

    Multi-word names may also match on their first or last word, and units ignore a plural "s".
    """

    def get_substitutions(kind: str, normalize: Callable[[Column], Column]) -> Column:
        def to_pair(slot: Column) -> Column:
            return array(normalize(slot["item_values"]), normalize(slot["values"]))

        return array_distinct(
            transform(F.filter(slots, lambda s: s["kinds"] == kind), to_pair)
        )

    def all_distinct(pairs: Column, side: int) -> Column:
        values = transform(pairs, lambda pair: pair[side])
        return size(array_distinct(values)) == size(pairs)

    name_mappings = array(
        get_substitutions(NAME, lambda name: name),
        get_substitutions(NAME, lambda name: substring_index(name, _BOND, 1)),
        get_substitutions(NAME, lambda name: substring_index(name, _BOND, -1)),
    )
    unit_mapping = get_substitutions(UNIT, lambda unit: rtrim(unit, lit("s")))
    is_one_to_one = exists(
        name_mappings,
        lambda mapping: all_distinct(mapping, 0) & all_distinct(mapping, 1),
    )
    return is_one_to_one & all_distinct(unit_mapping, 0)


def _array_union_agg(arrays: Column | str) -> Column:
    """Aggregate a group's arrays into one array of distinct elements."""
    return array_distinct(flatten(collect_set(arrays)))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    ``coverage`` is the fraction of the item's tokens matched, and ``reparameterised`` is true if
    some matched with different values. Case, punctuation and whitespace are ignored. Items with
    the same text are reported once, under their lowest ``item_id``. If the benchmark hashes are
    few enough to broadcast, the corpus is scanned once and only its hits are shuffled. Otherwise,
    the windows that pass a Bloom filter are shuffled.
    """
    slots = F.filter(
        arrays_zip("kinds", "item_values", "values"),
        lambda slot: slot["kinds"].isin(*_PLACEHOLDERS),
    )
    covered = _covered_positions()
    pair_keys = [*IDENTITY_COLUMNS, "item", "item_tokens"]
    alignments = (
        find_matching_windows(docs, benchmark, policy)
        .groupBy(*pair_keys, (col("at") - col("item_at")).alias("offset"))
        .agg(
            _array_union_agg(slots).alias("slots"),
            F.max(size("kinds") - size(slots)).alias("literals"),
            sort_array(_array_union_agg(covered)).alias("covered"),
            sort_array(
                _array_union_agg(when(expr("values = item_values"), covered))
            ).alias("verbatim"),
        )
    )
    is_valid = (col("literals") >= policy.min_literals) & _has_consistent_substitutions(
        col("slots")
    )
    leaks = (
        alignments.groupBy(*pair_keys)
        .agg(
            size(
                _array_union_agg(
                    when(is_valid, col("covered")).otherwise(col("verbatim"))
                )
            ).alias("n"),
            size(_array_union_agg("verbatim")).alias("n_verbatim"),
        )
        .withColumn("coverage", col("n") / col("item_tokens"))
        .filter((col("n") >= policy.min_tokens) | (col("coverage") >= policy.min_share))
        # Variants that merge different words differ in length. Keep the one with the best coverage.
        .groupBy(*IDENTITY_COLUMNS, "item")
        .agg(expr("max(struct(coverage, n = n_verbatim AS unchanged)) AS best"))
    )
    item_ids = benchmark.groupBy(xxhash64(text_or_empty()).alias("item"))
    item_ids = item_ids.agg(F.min("item_id").alias("item_id"))
    return joins.skew_safe_join(leaks, item_ids, ["item"]).select(
        *IDENTITY_COLUMNS,
        "item_id",
        "best.coverage",
        expr("NOT best.unchanged AS reparameterised"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its leaked item count (``n_items``).

    ``item_id``, ``coverage`` and ``reparameterised`` describe the item with the highest coverage,
    with ties broken by lowest id. Null or empty text on either side matches nothing, and an empty
    benchmark flags no documents. Long texts are not truncated. Duplicate rows and rows with null
    ids are each evaluated on their own text. Other columns are ignored, and empty input returns
    an empty result.
    """
    ranked_item = struct(
        (-col("coverage")).alias("rank"), "item_id", "coverage", "reparameterised"
    )
    findings = (
        find_leaks(docs, benchmark, policy)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(count("*").alias("n_items"), F.min(ranked_item).alias("best"))
    )
    return join_findings(docs.select("doc_id", "text"), findings).select(
        "doc.doc_id",
        isnotnull("found").alias("contaminated"),
        coalesce("found.n_items", lit(0)).alias("n_items"),
        "found.best.item_id",
        coalesce("found.best.coverage", lit(0.0)).alias("coverage"),
        coalesce("found.best.reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated = materialize(
        find_leaks(docs, benchmark, policy).select(*IDENTITY_COLUMNS).distinct(),
        "leaks",
    )
    flagged = join_findings(
        docs, joins.broadcast_if_small(contaminated, contaminated.count())
    )
    return flagged.filter("found IS NULL").select("doc.*")
