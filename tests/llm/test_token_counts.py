import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from hubloom.llm import queries
from hubloom.llm.token_counts import TokenCountCache, count_tokens
from hubloom.llm.tokenizer_files import TokenizerFile
from tests.comparison import assert_rows_equal
from tests.llm.documents import (
    documents,
    random_text,
    stored_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def pieces() -> sentencepiece.SentencePieceProcessor:
    path = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


@pytest.fixture
def cache(spark, tmp_path) -> TokenCountCache:
    return TokenCountCache(spark, str(tmp_path), TokenizerFile.read(queries.TOKENIZER))


def test_query_matches_sentencepiece_counts(spark, sample_dir, pieces):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(pieces.encode(text))) for doc_id, text in rows
    ]
    assert_rows_equal(
        queries.token_counts(spark, sample_dir), [(*c, c[2] > 4096) for c in counts]
    )


def test_only_distinct_cache_misses_are_tokenized_and_stored(spark, cache):
    count_tokens(documents(spark, [(1, "a b"), (2, "a b"), (3, "c")]), cache)
    assert cache.entries().count() == 2
    second_run = count_tokens(
        documents(spark, [(4, "a b"), (5, "d e f"), (6, "d e f")]), cache
    )
    assert_rows_equal(second_run, [(4, 3, 2, True), (5, 5, 3, False), (6, 5, 3, False)])
    assert cache.entries().count() == 3


def test_duplicate_cache_entries_do_not_duplicate_output_rows(spark, cache):
    docs = documents(spark, [(1, "a b")])
    for _ in range(2):
        cache.add(docs.withColumn("digest", F.unhex(F.sha2("text", 256))))
    assert_rows_equal(count_tokens(docs, cache), [(1, 3, 2, True)])


def test_texts_equal_after_normalization_share_cache_entry(spark, cache):
    counts = count_tokens(
        documents(spark, [(1, " a b"), (2, "a b  ")]), cache, normalize=F.trim
    )
    assert_rows_equal(counts, [(1, 3, 2, False), (2, 3, 2, False)])
    assert cache.entries().count() == 1


def test_cache_is_isolated_per_tokenizer(spark, cache):
    text = "unbelievably <|endoftext|> 雪"
    count_tokens(documents(spark, [(1, text)]), cache)
    bpe_file = TokenizerFile.read("byte_bpe_50k.json")
    expected = len(tokenizers.Tokenizer.from_buffer(bpe_file.content).encode(text).ids)
    counts = count_tokens(
        documents(spark, [(1, text)]), TokenCountCache(spark, cache.folder, bpe_file)
    )
    assert_rows_equal(counts, [(1, len(text.encode()), expected, False)])


def test_handles_nulls_long_texts_duplicates_and_column_collisions(
    spark, cache, pieces
):
    rows = [
        (1, None),
        (2, ""),
        (3, "<s>  x"),
        (3, "<s>  x"),
        (None, "\n"),
        (4, random_text(1, 100_000)),
    ]
    counts = count_tokens(with_clashing_columns(documents(spark, rows)), cache)
    expected = [
        (n, len((t or "").encode()), len(pieces.encode(t or "")), False)
        for n, t in rows
    ]
    assert_rows_equal(counts, expected)


def test_handles_empty_input(spark, cache):
    assert count_tokens(documents(spark, []), cache).collect() == []


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile.read("vocabulary.txt")
