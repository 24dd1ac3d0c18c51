"""Storage-independent interface for reading vault tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.functions.times import instant
from hubloom.operators.versions import end_dated, get_latest_versions
from hubloom.vault.model import VaultModel


class VaultReader(ABC):
    """Read interface used by data marts and data quality checks."""

    def __init__(self, spark: SparkSession, model: VaultModel):
        self.spark = spark
        self.model = model

    @abstractmethod
    def runs(self) -> list[datetime]:
        """Return the timestamps of the loaded runs, oldest first."""

    @abstractmethod
    def stored_rows(self, name: str) -> DataFrame:
        """Return a table's rows without end dates, including at least the stored columns."""

    def examined_rows(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return :meth:`stored_rows` by table, for checks that must not rely on unverified data."""
        return {name: self.stored_rows(name) for name in names}

    def table(self, name: str) -> DataFrame:
        """Return all rows of a table, adding ``load_end_dts`` after ``load_dts`` if end-dated."""
        table = self.model[name]
        df = self.stored_rows(name)
        columns = table.visible_columns
        if table.end_dated:
            df = end_dated(df, [table.hash_column], "load_dts", "load_end_dts")
            columns.insert(columns.index("load_dts") + 1, "load_end_dts")
        return df.select(*columns)

    def current(self, name: str, as_of: datetime | None = None) -> DataFrame:
        """Return the latest satellite version per key, loaded at or before ``as_of`` if given."""
        table = self.model[name]
        df = self.stored_rows(name).select(*table.visible_columns)
        if as_of is not None:
            df = df.filter(F.col("load_dts") <= instant(as_of))
        return get_latest_versions(df, [table.hash_column], "load_dts")
