"""Helpers for creating small test DataFrames and input files."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid Python workers in every job."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate(
    spark: SparkSession, column_fn, schema: str, rows: Iterable[tuple]
) -> list:
    """Call ``column_fn`` with all columns as arguments and return the results in row order."""
    df = create_df(spark, schema, rows)
    return [
        row[0] for row in df.select(column_fn(*(df[c] for c in df.columns))).collect()
    ]


def write_text_files(root: Path, files: dict[str, str]) -> str:
    """Write text files at the given paths relative to ``root`` and return that directory."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)
