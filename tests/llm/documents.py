"""Helpers for small document tables. All text in these tests is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    key row kept leader fingerprint component size copies col target stratum pos runs digest
    n_tokens score prediction shard host template is_edited a.b
""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_NAMES)
    )


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_unchanged(
    result: DataFrame, docs: DataFrame, expected_ids: list[int | None]
) -> None:
    """Assert that ``result`` has the expected IDs and contains only unmodified rows of ``docs``."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert sorted((row.doc_id for row in rows), key=str) == sorted(
        expected_ids, key=str
    )
    assert set(rows) <= set(docs.collect())
