import pyarrow as pa
import pytest

from hubloom.llm.batches import iter_batch_slices
from hubloom.llm.corpus import Corpus
from hubloom.llm.expressions import single_spaced, window_hashes, word_count
from hubloom.sources.tables import read_table
from tests.frames import evaluate, create_df
from tests.llm.documents import documents


def test_uses_unique_integer_ids_as_keys_and_prunes_other_columns(spark, sample_dir):
    texts = Corpus.of(read_table(spark, sample_dir, "documents")).texts
    assert texts.filter("key != doc_id").isEmpty()
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_duplicate_and_null_ids_get_surrogate_keys_in_id_order(spark):
    docs = documents(spark, [(None, "x"), (7, "b"), (-3, None), (7, "b"), (None, "x")])
    keyed_rows = Corpus.of(docs).texts.orderBy("key").collect()
    assert [row[1:] for row in keyed_rows] == [
        (-3, ""),
        (7, "b"),
        (7, "b"),
        (None, "x"),
        (None, "x"),
    ]
    assert len({row.key for row in keyed_rows}) == 5


def test_supports_string_ids_and_custom_column_names(spark):
    docs = create_df(spark, "url string, body string", [("b", "2"), ("a", "1")])
    keyed_rows = Corpus.of(docs, "url", "body").texts.orderBy("key").collect()
    assert [row[1:] for row in keyed_rows] == [("a", "1"), ("b", "2")]


def test_splits_words_on_ascii_whitespace_only(spark):
    texts = [(" a\t\n\x0b\x0c\rb\xa0c d\ne ",), ("",)]
    assert evaluate(spark, word_count, "text string", texts) == [3, 0]
    assert evaluate(spark, single_spaced, "text string", texts) == ["a b\xa0c d e", ""]


@pytest.mark.parametrize("length", [1, 3, 5])
def test_window_hashes_match_iff_windows_are_equal(spark, length):
    tokens = list("abcababcabba")
    rows = [(tokens,), (tokens[: length - 1],)]
    hashes, short_input_hashes = evaluate(
        spark, lambda t: window_hashes(t, length), "t array<string>", rows
    )
    windows = [
        tokens[start : start + length] for start in range(len(tokens) - length + 1)
    ]
    assert list(map(hashes.index, hashes)) == list(map(windows.index, windows))
    assert short_input_hashes == []


def test_slices_cover_batch_in_order():
    texts = pa.array(["abc", None, "d" * 20, "", "ef"])
    assert list(iter_batch_slices(texts, 4)) == [slice(0, 3), slice(3, 5)]
    assert list(iter_batch_slices(texts[:0], 4)) == []
