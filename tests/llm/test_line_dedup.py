import os
import random
from collections import Counter

import pytest

from hubloom.llm import queries
from hubloom.llm.line_dedup import RepeatThreshold, dedup_lines, drop_repeated_lines
from hubloom.llm.suffix_array import build_suffix_array, with_lcp
from tests.comparison import assert_rows_equal
from tests.frames import create_df
from tests.llm.documents import (
    CLASHING_NAMES,
    documents,
    stored_rows,
    with_clashing_columns,
)


def reference_line_dedup(rows: list[tuple], rule: RepeatThreshold) -> list[tuple]:
    """Deduplicate lines by brute force, tracking every minimal run that meets the threshold."""
    seen, result = set(), []
    counts = Counter(
        line.strip() for _, text in rows for line in text.split("\n") if line.strip()
    )
    total = counts.total()
    boilerplate = {
        line
        for line, count in counts.items()
        if count >= rule.boilerplate_copies and count * 4 ** (len(line) - 1) > total
    }
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [n for n, line in enumerate(lines) if line.strip()]
        removed = set()
        for start, first_index in enumerate(non_blank):
            first_line = lines[first_index].strip()
            is_single_line_candidate = (
                len(first_line) >= rule.long_line or first_line in boilerplate
            )
            for length in {
                rule.min_lines,
                1 if is_single_line_candidate else rule.min_lines,
            }:
                indices = non_blank[start : start + length]
                run = tuple(lines[n].strip() for n in indices)
                if len(run) == length:
                    removed.update(
                        range(first_index, indices[-1] + 1) if run in seen else ()
                    )
                    seen.add(run)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        result.append(
            (doc_id, deduped_text, len(non_blank), len(removed.intersection(non_blank)))
        )
    return result


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    sequences = [rng.choices([1, 1, 1, 2], k=rng.randint(1, 14)) for _ in range(40)]
    sequences += [sequences[0], [1] * 11, [3]]
    rows = [
        (
            key,
            pos,
            symbol,
            len(symbols) - pos,
            len(symbols),
            symbols[pos - 1] if pos else None,
        )
        for key, symbols in enumerate(sequences)
        for pos, symbol in enumerate(symbols)
    ]
    schema = "key bigint, pos int, symbol bigint, remaining int, length int, preceding bigint"
    result = with_lcp(build_suffix_array(create_df(spark, schema, rows))).select(
        "rank", "key", "pos", "lcp"
    )

    sorted_suffixes = sorted((sequences[key][pos:], key, pos) for key, pos, *_ in rows)
    prev_suffixes = [[], *(suffix for suffix, _, _ in sorted_suffixes)]
    expected = [
        (
            rank,
            key,
            pos,
            len(os.path.commonprefix([tuple(prev_suffixes[rank]), tuple(suffix)])),
        )
        for rank, (suffix, key, pos) in enumerate(sorted_suffixes)
    ]
    assert_rows_equal(result, expected)


def test_query_matches_reference_implementation(spark, sample_dir):
    expected = reference_line_dedup(
        stored_rows(sample_dir, "documents", "doc_id", "text"), RepeatThreshold()
    )
    assert_rows_equal(queries.line_dedup(spark, sample_dir).drop("runs"), expected)


@pytest.mark.parametrize(
    "rule",
    [
        RepeatThreshold(1),
        RepeatThreshold(3, long_line=9),
        RepeatThreshold(5, long_line=99),
    ],
)
def test_low_cardinality_lines_match_reference_implementation(spark, rule):
    rng = random.Random(rule.min_lines)
    lines = ["a", "a", " a\r", "b", "c", "", " ", "a long line"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 16)))) for n in range(60)]
    assert_rows_equal(
        dedup_lines(documents(spark, rows), rule).drop("runs"),
        reference_line_dedup(rows, rule),
    )


def test_removes_short_line_only_within_duplicate_run(spark):
    rows = [(1, "Yes.\nx\ny\nz"), (2, "Yes.\nnew\nx\n\ny\nz\nend"), (3, "z")]
    second_row = sorted(dedup_lines(documents(spark, rows)).collect())[1]
    assert second_row == (2, "Yes.\nnew\nend", 6, 3, [(2, 4, 2)])


def test_removes_short_boilerplate_lines_but_keeps_coincidental_duplicates(spark):
    pages = [
        (n, f"Advertisement\nstory {n}\nYes.\nend {n}\nRead more") for n in range(10)
    ]
    filler = "\n".join(f"line {n}" for n in range(1000))
    other_docs = [(10, f"See you soon.\n{filler}\nSee you soon.")]
    cleaned = [(n, f"story {n}\nYes.\nend {n}") for n in range(1, 10)]
    assert_rows_equal(
        drop_repeated_lines(documents(spark, pages + other_docs)),
        pages[:1] + cleaned + other_docs,
    )


def test_handles_nulls_long_texts_duplicates_and_column_collisions(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\nb"),
        (3, "a\nb"),
        (None, f"{long_text}\na\nb"),
        (4, "z\n" * 60),
    ]
    cleaned = drop_repeated_lines(with_clashing_columns(documents(spark, rows)))
    expected = [(1, None), (2, ""), (3, "a\nb"), (3, ""), (None, long_text), (4, "z\n")]
    assert_rows_equal(
        cleaned,
        [(*row, *(f"own {name}" for name in CLASHING_NAMES)) for row in expected],
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
