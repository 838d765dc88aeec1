"""Test detection of benchmark contamination in documents. All questions are synthetic."""

import re

import pytest

from shelfprice.llm import decontamination
from shelfprice.llm.decontamination import (
    LeakPolicy,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    find_matching_windows,
)
from shelfprice.llm.queries import benchmark_contamination
from shelfprice.operators import joins
from tests.chains import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, create_documents_df
from tests.support import assert_same_rows, open_duckdb_session

BENCHMARK_ITEM_SCHEMA = {"item_id": "bigint", "text": "string", "item": "string"}
QUESTION_TEMPLATE = (
    "{} walks {} {} to school and pays {} for lunch. "
    "If {} walks {} {} more than {}, how far is it?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "km", "$4", "Ben", 3, "km", "Ada"
)
NUMERIC_TEXT = "1 1 2 3 5 8 13 21 34 55 89 144 233 377"
BENCHMARK = [
    (7, ORIGINAL_QUESTION),
    (3, ORIGINAL_QUESTION),
    (4, "what colour is ripe spelt"),
    (5, NUMERIC_TEXT),
]
BENCHMARK += [
    (6, None),
    (8, ""),
    (9, "is it"),
    (None, "an item that nobody gave a number to at all"),
]

# Maps each text to its expected (item_id, reparameterised), or None if it is not contaminated.
CASES = {
    ORIGINAL_QUESTION: (3, False),
    ORIGINAL_QUESTION.upper().replace(" ", " ,\n"): (3, False),
    ORIGINAL_QUESTION.lower().replace("3", "8"): (3, True),
    ORIGINAL_QUESTION.title(): (3, False),
    ORIGINAL_QUESTION.replace("lunch", "a hot dinner"): (3, False),
    QUESTION_TEMPLATE.format(
        "Cleo", "1,200.5", "miles", "€9", "Dan", "1,200.5", "miles", "Cleo"
    ): (3, True),
    QUESTION_TEMPLATE.format(
        "Cleo", "ten", "yards", "$1", "Dan", "ten", "yards", "Cleo"
    ): (3, True),
    QUESTION_TEMPLATE.format("Cleo", 5, "km", "$4", "Dan", 5, "km", "Eve"): None,
    QUESTION_TEMPLATE.format("Cleo", 5, "km", "$4", "Cleo", 5, "km", "Cleo"): None,
    QUESTION_TEMPLATE.format("Cleo", 5, "km", "$4", "Dan", 5, "hours", "Cleo"): None,
    "Ada walks 3 km to school and pays nothing": None,
    "What colour is ripe spelt?": (4, False),
    "what colour is ripe barley": None,
    NUMERIC_TEXT: (5, False),
    "7 7 " + " ".join(map(str, range(100, 112))): None,
    BENCHMARK[-1][1]: (None, False),
}


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_flags_leaks_only_when_slot_values_are_consistent(
    spark, monkeypatch, broadcast_rows
):
    intermediate_dfs = []

    def materialize_spy(df, label, materialize=decontamination.materialize):
        intermediate_dfs.append(df)
        return materialize(df, label)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    session = spark.newSession()
    generator = TextGenerator(11)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    cases = [
        (f"{generator.prose(30)} {text} {generator.prose(9)}", leak)
        for text, leak in CASES.items()
    ]
    cases += [
        (f"{generator.prose(100_000)} {ORIGINAL_QUESTION}", (3, False)),
        *((t, None) for t in EDGE_CASE_TEXTS),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1]), (None, cases[6])]
    docs = create_documents_df(session, [(doc_id, text) for doc_id, (text, _) in rows])
    flagged = flag_contaminated(
        docs, create_df(session, BENCHMARK_ITEM_SCHEMA, BENCHMARK)
    )
    actual = [
        (r.doc_id, r.contaminated, r.item_id, r.reparameterised)
        for r in flagged.collect()
    ]
    assert_same_rows(
        actual, [(n, bool(leak), *(leak or (None, False))) for n, (_, leak) in rows]
    )
    plans = (
        df._jdf.queryExecution().executedPlan() for df in [*intermediate_dfs, flagged]
    )
    plan_text = "".join(plan.toString() for plan in plans)
    assert "Python" not in plan_text and (
        "BroadcastHashJoin [hash" in plan_text
    ) == bool(broadcast_rows)


def test_detects_leaks_with_changed_capitalisation_and_numbers(spark):
    lowercase = "ada buys 3 pears from ben and 5 plums from cleo for 9 coins in rome"
    capitalised = "Ada buys 4 pears from Ben and 6 plums from Cleo for 7 coins in Rome"
    docs = create_documents_df(
        spark, [(1, ORIGINAL_QUESTION.title().replace("3", "8")), (2, capitalised)]
    )
    leaks = find_leaks(
        docs,
        create_df(
            spark, BENCHMARK_ITEM_SCHEMA, [(1, ORIGINAL_QUESTION), (2, lowercase)]
        ),
    )
    actual = leaks.select("doc_id", "item_id", "coverage", "reparameterised")
    assert_same_rows(actual, [(1, 1, 1.0, True), (2, 2, 1.0, True)])


def test_matches_multiword_names_compound_numbers_and_coincidentally_equal_numbers(
    spark,
):
    template = "{} drives for {} {} and rests for {} hours before {} hands {} parcels to {} at home"
    items = [
        template.format("Ada", 2, "hours", 2, "Ada", 7, "Ben"),
        f"so {NUMERIC_TEXT}",
        f"{NUMERIC_TEXT} then",
    ]
    cases = {
        template.format(
            "Mary Jane", "twenty-five", "hours", 2, "Mary Jane", "one dozen", "Jo-Ann"
        ): 0,
        template.format("Cleo", 3, "hours", 5, "Cleo", 9, "Dan"): 0,
        template.format("Mary Jane", 1, "hour", 5, "Mary", "3 million", "Dan"): 0,
        template.format("Mary Jane", 3, "hours", 5, "Cleo Lee", 9, "Dan"): None,
        f"so {NUMERIC_TEXT} then": 1,
    }
    benchmark = create_df(spark, BENCHMARK_ITEM_SCHEMA, list(enumerate(items)))
    actual = sorted(
        flag_contaminated(
            create_documents_df(spark, enumerate(cases)), benchmark
        ).collect()
    )
    assert [row.item_id for row in actual] == list(cases.values())
    # The last text fully contains two items; the tie is broken by the lowest item_id.
    assert [(row.n_items, row.coverage) for row in actual] == [(1, 1)] * 3 + [
        (0, 0),
        (2, 1),
    ]


def reference_coverage(text: list[tuple], item: list[tuple]) -> int:
    """Count the item's (kind, value) tokens that the text matches, by slot or verbatim."""
    covered = set()
    for offset in range(-len(item), len(text)):
        starts = range(max(-offset, 0), min(len(item), len(text) - offset) - 7)
        pairs = {i: list(zip(item[i : i + 8], text[i + offset :])) for i in starts}
        slot_matches = [
            i for i in starts if all(left[0] == right[0] for left, right in pairs[i])
        ]
        name_pairs = {
            (left, right)
            for i in slot_matches
            for left, right in pairs[i]
            if left[0] == "name"
        }
        is_one_to_one = (
            len(name_pairs)
            == len(dict(name_pairs))
            == len({right for _, right in name_pairs})
        )
        exact_matches = [
            i for i in slot_matches if all(left == right for left, right in pairs[i])
        ]
        covered |= {
            i + j
            for i in (slot_matches if is_one_to_one else exact_matches)
            for j in range(8)
        }
    return len(covered)


def reference_is_leak(text: list[tuple], item: list[tuple]) -> bool:
    """Return whether at least 13 tokens match using slots, literal names, or all literals."""

    def expand_slots(tokens: list[tuple], *kinds: str) -> list[tuple]:
        def expand_token(kind: str, value: str) -> list[tuple]:
            return (
                [(w, w) for w in re.split("[ -]", value)]
                if kind in kinds
                else [(kind, value)]
            )

        expansions = (expand_token(*token) for token in tokens)
        return [token for expansion in expansions for token in expansion]

    # Expansions with the same token count are evaluated as a single alignment.
    kinds_by_length = {
        len(expand_slots(item, *kinds)): kinds
        for kinds in [("name", "number"), ("name",), ()]
    }
    return any(
        reference_coverage(expand_slots(text, *k), expand_slots(item, *k)) >= 13
        for k in kinds_by_length.values()
    )


def test_leaks_match_reference_for_random_slot_values(spark):
    generator = TextGenerator(14, "ru")
    slot_values = {
        "name": ["Ada", "Ben", "Mary Jane", "Jo-Ann", "Cleo", "Dan Lee"],
        "number": ["2", "3.5", "ten", "twenty-five", "two hundred"],
    }

    def fill_slots(tokens: list[tuple]) -> list[tuple]:
        return [
            (kind, generator.choice(slot_values.get(kind, [value])))
            for kind, value in tokens
        ]

    def generate_question() -> list[tuple]:
        words = zip(generator.words(24), [None, "name", None, None, "number", None] * 4)
        return fill_slots([(slot or word, word) for word, slot in words])

    items = [generate_question() for _ in range(10)]
    texts = [
        fill_slots(generator.choice(items))[: generator.randint(11, 24)]
        for _ in range(120)
    ]
    expected = [
        (n, m)
        for n in range(120)
        for m in range(10)
        if reference_is_leak(texts[n], items[m])
    ]
    texts, items = (
        [" ".join(v for _, v in tokens) for tokens in dataset]
        for dataset in (texts, items)
    )
    benchmark = create_df(spark, BENCHMARK_ITEM_SCHEMA, list(enumerate(items)))
    leaks = find_leaks(create_documents_df(spark, enumerate(texts)), benchmark)
    assert 10 < len(expected) < 90
    assert_same_rows(leaks.select("doc_id", "item_id"), expected)


def reference_leaks(texts: list[list[str]], items: list[list[str]]) -> list[tuple]:
    leaks = []
    for doc_id, text in enumerate(texts):
        windows = {tuple(text[i : i + 8]) for i in range(len(text) - 7)}
        for item_id, item in enumerate(items):
            starts = [
                i for i in range(len(item) - 7) if tuple(item[i : i + 8]) in windows
            ]
            n_covered = len({i + j for i in starts for j in range(8)})
            if n_covered >= 13 or n_covered / len(item) >= 0.6:
                leaks.append((doc_id, item_id, n_covered / len(item)))
    return leaks


def test_common_phrase_counts_towards_coverage_without_join_explosion(spark):
    generator = TextGenerator(13, "ru")
    phrase = generator.words(11)
    items = [phrase + generator.words(10 + n % 15) for n in range(100)]
    items += [phrase + generator.words(3), items[0][:15] + generator.words(9)]
    texts = [generator.words(20) + phrase + generator.words(20) for _ in range(300)]
    texts += [
        generator.words(5) + item[: 11 + n % 12] for n, item in enumerate(items[:36])
    ]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = create_df(
        spark, BENCHMARK_ITEM_SCHEMA, list(enumerate(map(" ".join, items)))
    )
    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id", "coverage")
    assert_same_rows(leaks, reference_leaks(texts, items))
    assert (
        find_matching_windows(docs, benchmark, LeakPolicy()).count()
        < len(texts) * len(items) / 4
    )


def test_short_items_match_at_text_boundaries_but_not_by_prefix(spark):
    generator = TextGenerator(15, "ru")
    items = [generator.words(length) for length in range(4, 9)]
    texts = [
        text
        for item in items
        for text in (
            item,
            item + generator.words(9),
            generator.words(9) + item,
            ["и", *item[:-1]],
        )
    ]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = create_df(
        spark, BENCHMARK_ITEM_SCHEMA, list(enumerate(map(" ".join, items)))
    )
    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id", "coverage")
    assert_same_rows(leaks, [(n, n // 4, 1.0) for n in range(len(texts)) if n % 4 != 3])


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_tables(spark):
    docs = create_documents_df(
        spark, [(1, ORIGINAL_QUESTION), (1, "clean"), (2, None), (2, None)]
    )
    clean_docs = drop_contaminated(
        docs, create_df(spark, BENCHMARK_ITEM_SCHEMA, BENCHMARK)
    )
    assert_same_rows(
        clean_docs, [row for row in docs.collect() if row.text != ORIGINAL_QUESTION]
    )
    assert (
        drop_contaminated(docs, create_df(spark, BENCHMARK_ITEM_SCHEMA, [])).count()
        == 4
    )
    assert (
        flag_contaminated(
            create_documents_df(spark, []),
            create_df(spark, BENCHMARK_ITEM_SCHEMA, BENCHMARK),
        ).collect()
        == []
    )


def test_sample_flags_exactly_the_documents_containing_a_benchmark_item(spark, folders):
    expected = open_duckdb_session(folders["sample"]).sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON lower(b.text) IN lower(d.text)"
    )
    flagged = (
        benchmark_contamination(spark, folders["sample"])
        .filter("contaminated")
        .select("doc_id")
    )
    assert expected.fetchall()
    assert_same_rows(flagged, expected.fetchall())
