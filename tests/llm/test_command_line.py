from hubloom.llm.__main__ import main
from hubloom.sources.tables import replace_table
from tests.comparison import assert_rows_equal
from tests.llm.documents import documents


def test_runs_query_by_name_and_populates_persistent_cache(spark, tmp_path):
    replace_table(
        documents(spark, [(1, "a b"), (2, "a b")]), str(tmp_path), "documents"
    )
    output_dir = str(tmp_path / "counts")
    cache_dir = str(tmp_path / "cache")
    main(["token_counts", str(tmp_path), output_dir, "--cache-dir", cache_dir], spark)
    assert_rows_equal(
        spark.read.parquet(output_dir), [(1, 3, 2, False), (2, 3, 2, False)]
    )
    assert_rows_equal(spark.read.parquet(cache_dir).select("n_tokens"), [(2,)])
