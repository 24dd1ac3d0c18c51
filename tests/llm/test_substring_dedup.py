import random

import pytest

from hubloom.llm import queries, sql
from hubloom.llm.substring_dedup import remove_repeated_passages
from hubloom.sources.tables import read_table
from tests.comparison import assert_rows_equal, assert_matches_sql, connect
from tests.llm.documents import documents, random_text, with_clashing_columns
from tests.metering import metered


def reference_substring_dedup(texts: list[str], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(str.split, texts):
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        removed_positions = {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            [word for n, word in enumerate(words) if n not in removed_positions]
        )
        seen.update(ngrams)
    return deduplicated


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.substring_dedup(spark, sample_dir).toArrow()
    assert_matches_sql(result, connect(sample_dir), sql.WORDS_OUTSIDE_REPEATED_PASSAGES)


@pytest.mark.parametrize(
    "window, seed_words, shard_bytes",
    [(13, 4, 300), (8, 1, 1 << 20), (3, 4, 500), (20, 3, 2000)],
)
def test_matches_reference_on_two_word_vocabulary(
    spark, window, seed_words, shard_bytes
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aaab", k=rng.randint(0, 90))) for _ in range(60)]
    result = remove_repeated_passages(
        documents(spark, enumerate(texts, -30)),
        window=window,
        seed_words=seed_words,
        shard_bytes=shard_bytes,
    )
    rows = sorted(result.collect())
    expected = reference_substring_dedup(texts, window)
    assert [row.text.split() for row in rows] == expected != list(map(str.split, texts))
    assert [row.n_words - row.n_removed for row in rows] == list(map(len, expected))


def test_preserves_whitespace_and_within_document_repeats(spark):
    docs = documents(spark, [(1, "a b c x a b c"), (2, " é\tf\na  b\nc\n\ng\r\nb c x")])
    first, second = sorted(remove_repeated_passages(docs, window=3).collect())
    assert first == (1, "a b c x a b c", 7, 0, [])
    assert second == (2, " é\tf\ng\r\n", 9, 6, [(2, 3), (6, 3)])


def test_handles_nulls_long_texts_duplicates_and_column_collisions(spark):
    long_text = random_text(1, 200_000)
    passage = random_text(2, 13)
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (None, long_text),
        (4, f"{long_text} {passage}"),
    ]
    result = remove_repeated_passages(with_clashing_columns(documents(spark, rows)))
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 13, 0),
        (3, 13, 13),
        (4, 200_013, 13),
        (None, 200_000, 200_000),
    ]
    assert_rows_equal(result.select("doc_id", "n_words", "n_removed"), expected)


def test_prefix_doubling_stops_when_no_candidates_remain(spark):
    def count_shuffled_rows(shared_words: int, window: int) -> int:
        texts = [
            f"{random_text(n, 300)} {random_text(99, shared_words)} {random_text(n + 50, 9)}"
            for n in range(20)
        ]
        result = remove_repeated_passages(
            documents(spark, enumerate(texts)), window=window
        )
        with metered(spark) as metrics:
            assert not any(row.n_removed for row in result.collect())
        return metrics.shuffled_rows

    assert (
        count_shuffled_rows(3, window=4)
        == count_shuffled_rows(3, window=64)
        < count_shuffled_rows(20, window=32)
    )
    assert count_shuffled_rows(20, window=32) == count_shuffled_rows(20, window=64)


def test_all_levels_reuse_one_document_scan_and_shuffle(spark, sample_dir):
    result = remove_repeated_passages(read_table(spark, sample_dir, "documents"))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
