"""JDBC table access, for warehouses that are migrating from or still feeding a SQL database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """A JDBC connection. The database's JDBC driver must be on the classpath.

    Attributes:
        options: additional JDBC options, such as the user and password.
        connections: the maximum number of concurrent connections.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def _options(self, table: str) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.options,
        }

    def read(
        self, spark: SparkSession, table: str, split_by: str = "load_id"
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on a numeric, date or timestamp column."""
        bounds_query = f"(SELECT min({split_by}) AS low, max({split_by}) AS high FROM {table}) bounds"
        lower_bound, upper_bound = (
            spark.read.format("jdbc").load(**self._options(bounds_query)).first()
        )
        options = self._options(table)
        if lower_bound is not None:
            options |= {
                "partitionColumn": split_by,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
        return spark.read.format("jdbc").load(**options)

    def replace(self, rows: DataFrame, table: str) -> None:
        """Truncate a table, keeping its definition, and insert ``rows`` by column name."""
        rows.write.format("jdbc").save(
            mode="overwrite", truncate="true", **self._options(table)
        )

    def append(self, rows: DataFrame, table: str) -> None:
        """Insert ``rows`` by column name."""
        rows.write.format("jdbc").save(mode="append", **self._options(table))
