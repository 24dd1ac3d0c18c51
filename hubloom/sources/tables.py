"""Plain Parquet tables. Each layer is a directory, with tables at ``<layer>/<name>.parquet``."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def table_path(layer: str, name: str) -> str:
    """Return the path of a table within a layer."""
    return f"{layer.rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


def read_table(
    spark: SparkSession, layer: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table. An explicit ``schema`` selects the columns and skips schema inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(layer, name))


def create_table(
    spark: SparkSession, layer: str, name: str, schema: StructType
) -> None:
    """Create an empty table with the given schema if it does not exist."""
    empty_table(spark, schema).write.mode("ignore").parquet(table_path(layer, name))


def replace_table(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Overwrite a table with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(table_path(layer, name))
    return read_table(df.sparkSession, layer, name, df.schema)


def append_rows(df: DataFrame, layer: str, name: str) -> int:
    """Append ``df`` to a table and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.mode("append").parquet(table_path(layer, name))
    return observation.get["rows"]


def replace_partitions(
    df: DataFrame, layer: str, name: str, partition_by: str
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table.

    The rebalance hint writes a small partition as one file and splits a large one across tasks.
    """
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        table_path(layer, name)
    )
    return read_table(df.sparkSession, layer, name, df.schema)
