"""Chat formatting for supervised fine-tuning, using only native Spark expressions.

A block is a sequence of consecutive turns with the same role, serialized as::

    <turn>assistant<text>first message<more>second message</turn>

followed by a newline. Markers inside a role or text are escaped with a backslash after the ``<``,
which prevents turn injection and lets the original turns be parsed back losslessly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    floor,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from shelfprice.llm.documents import text_or_empty
from shelfprice.operators.joins import skew_safe_join
from shelfprice.workspace import materialize

OPEN = "<turn>"
TEXT = "<text>"
MORE = "<more>"
CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*(?:turn|text|more|/turn)>)"
_PAGE_SIZE = 512
_SECTION_KEY = ["conv_id", "section", "part"]


def escape(text: Column) -> Column:
    """Escape every marker with a backslash, including those that already look escaped."""
    return regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into (role, texts) blocks."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended = last_block.withField(
            "texts", array_append(last_block["texts"], turn["text"])
        )
        new_block = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        return when(
            last_block["role"] == turn["role"],
            array_append(F.slice(blocks, 1, size(blocks) - 1), extended),
        ).otherwise(array_append(blocks, new_block))

    empty = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, empty, append_turn)


def _messages(
    block: Column, opens_block: Column, closes_block: Column, trained_role: str
) -> Column:
    """Return a block's texts, each with its surrounding markup and a ``trained`` flag."""
    header = when(opens_block, concat(lit(OPEN), block["role"], lit(TEXT))).otherwise(
        MORE
    )
    last_index = size(block["texts"]) - 1
    return transform(
        block["texts"],
        lambda text, index: struct(
            when(index == 0, header).otherwise(MORE).alias("before"),
            text.alias("text"),
            when(closes_block & (index == last_index), CLOSE)
            .otherwise("")
            .alias("after"),
            (block["role"] == trained_role).alias("trained"),
        ),
    )


def _render_message(message: Column) -> Column:
    return concat(message["before"], message["text"], message["after"])


def _loss_spans(messages: Column) -> Column:
    def accumulate(acc: Column, message: Column) -> Column:
        start = acc["end"] + F.length(message["before"])
        length = F.length(message["text"])
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(message["trained"], array_append(acc["spans"], span))
        return struct(
            (start + length + F.length(message["after"])).alias("end"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        messages, struct(lit(0).alias("end"), empty.alias("spans")), accumulate
    )["spans"]


def _split_sections(turns: DataFrame, max_rows: int) -> DataFrame:
    """Add an increasing ``part`` ID that splits each section into at most ``max_rows`` rows per part.

    Only sections with duplicate turn numbers can exceed the limit. These use a distributed sort.
    """
    keys = _SECTION_KEY[:2]
    unsplit = turns.withColumn("part", lit(0).cast("long"))
    oversized = (
        turns.groupBy(*keys).count().filter(col("count") > max_rows).drop("count")
    )
    if (oversized := materialize(oversized, "crowded-sections")).isEmpty():
        return unsplit
    split_turns = (
        skew_safe_join(turns, oversized, keys, "left_semi", nulls_match=True)
        .withColumn("part", monotonically_increasing_id())
        .orderBy(*keys, "turn", "role", "text", "part")
        .withColumn("part", expr(f"monotonically_increasing_id() DIV {max_rows}"))
    )
    remaining_turns = skew_safe_join(
        unsplit, oversized, keys, "left_anti", nulls_match=True
    )
    return remaining_turns.unionByName(materialize(split_turns, "crowded-turns"))


def _find_block_continuations(turns: DataFrame) -> DataFrame:
    """Find sections whose first (``resumed``) or last (``unfinished``) block crosses a boundary.

    Only each section's first and last role are shuffled, not the text.
    """
    turn_role = struct("turn", "role")
    boundary_roles = turns.groupBy(*_SECTION_KEY).agg(
        F.min(turn_role)["role"].alias("first"), F.max(turn_role)["role"].alias("last")
    )
    window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("section"), "part")
    return boundary_roles.select(
        *_SECTION_KEY,
        (lag("last").over(window) == col("first")).alias("resumed"),
        (lead("first").over(window) == col("last")).alias("unfinished"),
    ).filter("resumed OR unfinished")


def format_conversations(
    turns: DataFrame, *, trained_role: str = "assistant", turns_per_section: int = 1024
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training text with a loss mask.

    Returns ``conv_id``, ``section``, ``part``, ``n_blocks``, ``formatted`` and ``loss_spans``: the
    zero-based start and length, in code points, of each ``trained_role`` text. Each range of
    ``turns_per_section`` turn numbers forms a section, and sections with more rows than that are
    split into parts. This distributes very long conversations across tasks and keeps runtime linear
    in their length. A typical conversation is a single row in section 0. A block can span rows and
    is counted in the row where it starts, so concatenating the rows in order gives the full text.

    A null role or text is treated as empty. Null turn numbers sort last, in a null section, and
    rows with a null ``conv_id`` form one conversation. Ties are broken by role and text, and
    duplicate rows are kept as repeated messages. Texts are never truncated, extra columns are
    ignored, and empty input produces empty output.
    """
    section = floor(col("turn") / turns_per_section).alias("section")
    sectioned = turns.select(
        "conv_id", section, "turn", text_or_empty("role"), text_or_empty()
    )
    sectioned = _split_sections(sectioned, turns_per_section)
    escaped = transform(
        sort_array(collect_list("message")),
        lambda row: struct(
            escape(row["role"]).alias("role"), escape(row["text"]).alias("text")
        ),
    )
    flags = [
        F.max(name).eqNullSafe(True).alias(name) for name in ("resumed", "unfinished")
    ]

    def build_messages(block: Column, index: Column) -> Column:
        opens_block = (index > 0) | ~col("resumed")
        closes_block = (index < size("blocks") - 1) | ~col("unfinished")
        return _messages(block, opens_block, closes_block, trained_role)

    return (
        sectioned.select(*_SECTION_KEY, struct("turn", "role", "text").alias("message"))
        .unionByName(_find_block_continuations(sectioned), allowMissingColumns=True)
        .groupBy(*_SECTION_KEY)
        .agg(_merge_turns(escaped).alias("blocks"), *flags)
        .withColumn("n_blocks", size("blocks") - col("resumed").cast("int"))
        .withColumn("messages", flatten(transform("blocks", build_messages)))
        .select(
            *_SECTION_KEY,
            "n_blocks",
            array_join(transform("messages", _render_message), "").alias("formatted"),
            _loss_spans(col("messages")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a conversation's full formatted text back into its original (role, text) turns."""

    def parse_block(fields: Column) -> Column:
        role = unescape(substr(fields[0], lit(len(OPEN) + 1)))
        return transform(
            split(fields[1], MORE),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    blocks = array_remove(split(formatted, CLOSE), "")
    return flatten(
        transform(transform(blocks, lambda block: split(block, TEXT)), parse_block)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(pages: Column, span: Column) -> Column:
        first_page = floor(span["start"] / _PAGE_SIZE)
        offset = span["start"] % _PAGE_SIZE
        num_pages = ceil((offset + span["length"]) / _PAGE_SIZE)
        text = array_join(
            F.slice(pages, (first_page + 1).cast("int"), num_pages.cast("int")), ""
        )
        return unescape(substr(text, offset + 1, span["length"]))

    def extract_all_spans(pages: Column) -> Column:
        return array_join(
            transform(loss_spans, lambda span: extract_span(pages, span)), ""
        )

    # Indexing by code point scans from the start of the string, so split it into pages once.
    text_pages = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)
    return transform(array(text_pages), extract_all_spans)[0]


def audit_conversations(sections: DataFrame) -> DataFrame:
    """Compute checksums for validating formatted text against its source before training.

    Returns one row per conversation. ``turns_sha256`` covers each turn's role and text, both
    newline-terminated, and ``loss_sha256`` covers the text in the loss spans. The digests cannot be
    computed from partial results, so all sections of a conversation are collected into one row.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    part = struct(
        isnull("section").alias("unnumbered"),
        "section",
        "part",
        "formatted",
        extract_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
    )
    loss_text = array_join("parts.loss", "")
    return (
        sections.groupBy("conv_id")
        .agg(
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sum("n_blocks").alias("n_blocks"),
            sort_array(collect_list(part)).alias("parts"),
        )
        .withColumn("turns", parse_turns(array_join("parts.formatted", "")))
        .select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
            "n_blocks",
        )
    )
