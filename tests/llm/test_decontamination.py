"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import re

import pytest

from hubloom.llm import queries, templates
from hubloom.llm.decontamination import drop_contaminated, find_contamination
from hubloom.operators import skew
from tests.comparison import assert_rows_equal
from tests.frames import evaluate, create_df
from tests.llm.documents import (
    assert_rows_unchanged,
    documents,
    random_text,
    stored_rows,
    with_clashing_columns,
)

QUESTION_TEMPLATE = "{} walks {} {} to the market with {} and then {} walks back alone in {} {} without resting"
QUESTION = QUESTION_TEMPLATE.format("Tom", 5, "miles", "Anna", "Tom", 40, "minutes")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, "What is the capital of Peru?"),
    (3, "Is it?"),
    (4, "Sort 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"),
    (5, None),
    (6, QUESTION),
    (7, "小明有三个苹果他吃了一个还剩几个苹果"),
]

# Each case is (document text, expected item_id, expected changed_slots).
CASES = [
    (f"{random_text(1, 30)} {QUESTION}. {random_text(2, 30)}", 1, 0),
    (QUESTION.upper().replace(" ", ",\n"), 1, 0),
    (QUESTION.title(), 1, 0),
    (" ".join(QUESTION.split()[3:16]), 1, 0),
    (
        QUESTION_TEMPLATE.format(
            "Ravi", "1,200.5", "km", "Zoë", "Ravi", "three", "hours"
        ),
        1,
        7,
    ),
    (QUESTION_TEMPLATE.format("Anna", 5, "miles", "Tom", "Anna", 40, "minutes"), 1, 3),
    (QUESTION_TEMPLATE.format("Ravi", 7, "km", "Zoë", "Omar", 3, "hours"), None, 0),
    (QUESTION_TEMPLATE.format("Ravi", 7, "km", "Ravi", "Ravi", 3, "hours"), None, 0),
    (QUESTION_TEMPLATE.format(7, "Ravi", "km", 8, 7, "Omar", "hours"), None, 0),
    (" ".join(QUESTION.split()[:12]), None, 0),
    ("They asked: what is the capital of PERU? Nobody knew.", 2, 0),
    ("Lima is the capital of Peru. Is it?", None, 0),
    ("Rain 9 8 7 6 5 4 3 2 1 9 8 7 6 5 4", None, 0),
    ("题目：小明有三个苹果，他吃了一个，还剩几个苹果？", 7, 0),
    (random_text(3, 100), None, 0),
]


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def test_replaces_numbers_names_and_units_with_placeholders(spark):
    def to_template(text):
        tokens = templates.tokens(text)
        return templates.build_template(tokens, templates.values(tokens))

    [result] = evaluate(
        spark, to_template, "text string", [("Éva ran 3.5km, I ran TWO miles.",)]
    )
    assert result == "<name> ran <number> <unit> i ran <number> <unit>".split()


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_template_match_requires_consistent_substitutions(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    docs = documents(spark, enumerate(text for text, _, _ in CASES))
    result = find_contamination(docs, create_benchmark_df(spark, BENCHMARK_ITEMS))
    expected = [
        (n, bool(item_id), item_id, changed)
        for n, (_, item_id, changed) in enumerate(CASES)
    ]
    assert_rows_equal(
        result.select("doc_id", "contaminated", "item_id", "changed_slots"), expected
    )


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_placeholder_heavy_items_match_with_different_values(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    race_question = "Tom drove 120 miles in 2 hours and Anna drove 90 miles in 3 hours. Who was faster?"
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 30))) for start in (100, 200)
    )
    items = [
        (1, race_question),
        (2, "Mia swam 40 meters in 2 minutes."),
        (3, "What is 15 percent of 80?"),
        (4, f"Find the median of {numbers}"),
        (5, numbers.replace("1", "7")),
        (6, "Ann Lee and Bo Chan"),
    ]
    # Each case is the document text, then the expected item_id, matched_tokens and changed_slots.
    cases = [
        (race_question.replace("90", "80"), 1, 18, 1),
        (
            "Ravi drove 7 km in 4 days and Zoë drove 9 km in 5 days. Who was faster?",
            1,
            18,
            10,
        ),
        (
            "Ravi drove 7 km in 4 days and Ravi drove 9 km in 5 days. Who was faster?",
            None,
            0,
            0,
        ),
        ("Omar swam 3 km in 50 seconds.", 2, 7, 5),
        ("What is 20 percent of 90?", 3, 6, 2),
        ("Rent is 20 percent of 90.", None, 0, 0),
        (f"Find the median of {other_numbers}", 4, 34, 30),
        (f"Rainfall {other_numbers}", None, 0, 0),
        (numbers.replace("115", "0").replace("1", "7"), 5, 30, 1),
        ("Ravi Rao and Zoë Roy", None, 0, 0),
    ]
    docs = documents(spark, enumerate(text for text, *_ in cases))
    result = find_contamination(docs, create_benchmark_df(spark, items))
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert_rows_equal(
        result.select("doc_id", "item_id", "matched_tokens", "changed_slots"), expected
    )
    clean_ids = [(n,) for n, item_id, *_ in expected if item_id is None]
    assert_rows_equal(
        drop_contaminated(docs, create_benchmark_df(spark, items)).select("doc_id"),
        clean_ids,
    )


def test_query_flags_documents_sharing_a_13_gram_with_benchmark(spark, sample_dir):
    def word_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(word_ngrams(t) for (t,) in stored_rows(sample_dir, "benchmark", "text"))
    )
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, bool(word_ngrams(text) & benchmark_ngrams)) for doc_id, text in rows
    ]
    assert sum(flag for _, flag in expected) > 10
    result = queries.decontamination(spark, sample_dir)
    assert_rows_equal(result.select("doc_id", "contaminated"), expected)


def test_handles_nulls_long_texts_duplicates_and_column_collisions(spark):
    long_text = random_text(4, 60_000) + " 1" + ",2" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, QUESTION),
        (3, QUESTION),
        (3, long_text),
        (None, long_text + QUESTION),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    items = create_benchmark_df(spark, [(None, QUESTION)])
    clean = (False, 0, None, 0, 0.0, 0)
    contaminated = (True, 1, None, 20, 1.0, 0)
    expected = [(n, *clean) for n in (1, 2, 3)] + [
        (n, *contaminated) for n in (3, 3, None)
    ]
    assert_rows_equal(find_contamination(docs, items), expected)
    assert_rows_unchanged(
        drop_contaminated(docs, with_clashing_columns(items)), docs, [1, 2, 3]
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, [(1, QUESTION)]), create_benchmark_df(spark, [])
    )
    assert [row.contaminated for row in result.collect()] == [False]
