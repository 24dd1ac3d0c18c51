import itertools

import pytest

from hubloom.llm import queries, sql
from hubloom.llm.corpus import Corpus
from hubloom.llm.exact_dedup import (
    PolynomialHashConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import assert_rows_equal, assert_matches_sql, connect
from tests.llm.documents import (
    assert_rows_unchanged,
    documents,
    random_text,
    with_clashing_columns,
)


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.exact_dedup(spark, sample_dir).toArrow()
    assert_matches_sql(result, connect(sample_dir), sql.EXACT_DUPLICATES)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_combined_chunk_hashes_equal_full_text_polynomial_hash(spark, chunk_bytes):
    texts = ["", "é", "exactly", random_text(1, 40) + " 雪\0"]
    hash_config = PolynomialHashConfig(chunk_bytes)
    result = hash_config.fingerprints(
        Corpus.of(documents(spark, enumerate(texts))).texts
    )

    def polynomial_hash(data: bytes) -> list[int]:
        return [
            sum(b * x**i for i, b in enumerate(data)) % prime
            for x, prime in hash_config.lanes
        ]

    expected = [
        (n, n, len(t.encode()), polynomial_hash(t.encode()))
        for n, t in enumerate(texts)
    ]
    assert_rows_equal(result, expected)


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    texts = ["".join(letters) for letters in itertools.product("ab", repeat=3)] * 2
    weak_config = PolynomialHashConfig(chunk_bytes=2, lanes=((1, 3),))
    groups = find_exact_duplicates(
        documents(spark, enumerate(texts)), hashing=weak_config
    )
    assert_rows_equal(groups, [(n, n % 8 + 8, 2, n >= 8) for n in range(16)])


def test_distinguishes_long_texts_differing_only_in_last_byte(spark):
    prefix = random_text(2, 300_000)
    groups = find_exact_duplicates(
        documents(spark, enumerate([prefix + "a", prefix + "b", prefix + "a"]))
    )
    assert_rows_equal(groups, [(0, 2, 2, False), (1, 1, 1, True), (2, 2, 2, True)])


def test_handles_nulls_duplicates_and_column_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (None, "b"),
        (3, "A"),
        (4, " "),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 3, True),
        (3, 3, 3, False),
        (None, 3, 3, False),
        (None, None, 1, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]
    assert_rows_equal(find_exact_duplicates(docs), expected)
    assert_rows_unchanged(drop_exact_duplicates(docs), docs, [2, 3, 3, 4, None])


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
