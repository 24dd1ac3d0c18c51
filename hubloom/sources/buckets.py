"""Bucketed Parquet directories, which can be joined and grouped by key without a shuffle.

Spark stores bucketing metadata in its catalog. A directory is registered as an external table only
while it is being written or opened, so any session can read it and no catalog entry is left behind.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hubloom.sources.files import qualified_path

# Target size of a bucket, which one task processes. Above _HEADROOM times this, bucketing is unused.
ROWS_PER_BUCKET = 1_000_000
_HEADROOM = 3
_LEAST_ROWS_PER_BUCKET = 100_000

# Parquet's default dictionary fits 29,000 hashes. Past that, a link's hub keys are plain-encoded.
_DICTIONARY_BYTES = 16 * 2**20

_BUCKET_IN_PATH = r"_(\d{5})\.c\d+\.\w+\.parquet$"


def choose_bucket_count(spark: SparkSession, rows: int) -> int:
    """Return a bucket count that bounds bucket size and, given enough rows, uses every core."""
    min_buckets = min(
        spark.sparkContext.defaultParallelism, ceil(rows / _LEAST_ROWS_PER_BUCKET)
    )
    return max(1, min_buckets, ceil(rows / ROWS_PER_BUCKET))


def fits_in_buckets(buckets: int, rows: int) -> bool:
    """Return whether bucketing is enabled and the average bucket is small enough for one task."""
    return buckets > 0 and rows <= buckets * ROWS_PER_BUCKET * _HEADROOM


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.hubloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def save_bucketed(
    spark: SparkSession, writer: DataFrameWriter, path: str, key: str, buckets: int
) -> None:
    """Write bucketed Parquet to ``path``. Each task writes one file per bucket it has rows for."""
    writer = writer.option("parquet.dictionary.page.size", _DICTIONARY_BYTES)
    with _temporary_catalog_table(spark) as name:
        writer.bucketBy(buckets, key).saveAsTable(
            name, "parquet", path=qualified_path(spark, path)
        )


def open_bucketed(
    spark: SparkSession,
    parent: str,
    folders: Sequence[str],
    schema: StructType,
    buckets: int,
) -> DataFrame | None:
    """Read directories bucketed by their first column as a single table.

    Returns None if any file name lacks a valid bucket ID.
    """
    pattern = f"{qualified_path(spark, parent)}/{{{','.join(folders)}}}"
    with _temporary_catalog_table(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet
            OPTIONS (recursiveFileLookup true) LOCATION :pattern
            CLUSTERED BY (`{schema.names[0]}`) INTO {buckets} BUCKETS""",
            args={"pattern": pattern},
        )
        df = spark.table(name)
    bucket_matches = (re.search(_BUCKET_IN_PATH, path) for path in df.inputFiles())
    if not all(match and int(match[1]) < buckets for match in bucket_matches):
        return None
    # Spark 4.1 treats a union of bare columnar scans as bucketed without merging their buckets, so
    # grouping it gives wrong results. An always-true filter forces the row-based path, which merges.
    return df.filter(F.isnull(schema.names[-1]) | F.isnotnull(schema.names[-1]))


def scan_by_bucket(rows: DataFrame) -> DataFrame:
    """Scan an :func:`open_bucketed` table with one task per bucket, each sorted by key.

    Spark uses a bucketed scan only when an operator, such as this window, requires it. Otherwise it
    sizes tasks by compressed bytes, giving them more rows than a bucketed write can sort in memory.
    """
    row_number = F.row_number().over(
        Window.partitionBy(rows.columns[0]).orderBy(rows.columns[0])
    )
    return rows.withColumn("_place", row_number).filter("_place > 0").drop("_place")


def is_correctly_bucketed(rows: DataFrame, buckets: int) -> bool:
    """Return whether every row of an :func:`open_bucketed` table is in its key's bucket."""
    if buckets == 1:
        return True
    expected_bucket = F.pmod(F.hash(rows.columns[0]), buckets)
    file_buckets_df = rows.select(
        F.input_file_name().alias("path"), expected_bucket.alias("due")
    ).distinct()
    actual_bucket = F.regexp_extract("path", _BUCKET_IN_PATH, 1).cast("int")
    return file_buckets_df.filter(actual_bucket != F.col("due")).count() == 0
