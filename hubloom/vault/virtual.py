"""A virtual raw vault, defined as views over sources that retain their full load history."""

from collections import Counter
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubloom.operators.rows import drop_null_rows
from hubloom.operators.versions import filter_changed_records
from hubloom.schema import LOAD_TS
from hubloom.sources.loads import list_load_times
from hubloom.vault import expressions
from hubloom.vault.layout import prepare_sources, get_event_day_columns
from hubloom.vault.model import (
    Hub,
    Link,
    ModelError,
    Satellite,
    VaultModel,
    Versioning,
    key_columns,
)
from hubloom.vault.reader import VaultReader


class VirtualVault(VaultReader):
    """Computes hubs, links and satellites over all loads in one pass, without persisting them.

    Each distinct ``load_ts`` in the sources is treated as a run, and the tables match those of a
    :class:`Vault` that loaded the same runs incrementally. Use it to prototype a model or to build
    a mart directly from a persistent staging area. Tables listed in ``buckets`` are partitioned by
    hash key into the given number of partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, DataFrame],
        model: VaultModel,
        buckets: Mapping[str, int] | None = None,
    ):
        super().__init__(spark, model)
        self._buckets = Counter(buckets)
        self._sources = {
            name: df.withColumn("load_dts", F.col(LOAD_TS.name))
            for name, df in prepare_sources(model, sources).items()
        }

    def runs(self) -> list[datetime]:
        return list_load_times(self._sources.values())

    def stored_rows(self, name: str) -> DataFrame:
        table = self.model[name]
        if isinstance(table, Hub):
            df = self._hub(table)
        elif isinstance(table, Link):
            df = self._link(table)
        elif isinstance(table, Satellite):
            df = self._satellite(table)
        else:
            raise ModelError(f"{name} is computed run by run and needs a stored vault")
        return df.withColumn("record_source", F.lit(self.model.record_source))

    def _hub(self, hub: Hub) -> DataFrame:
        day_columns = get_event_day_columns(self.model, hub)
        source_keys_df = expressions.extract_business_keys(
            hub, self._sources, "load_dts", *day_columns
        )
        keys_df = _earliest_load_per_key(
            source_keys_df, [f.name for f in hub.business_key] + day_columns
        )
        return expressions.with_hub_hash(keys_df, hub, self._buckets[hub.name])

    def _link(self, link: Link) -> DataFrame:
        source_df = self._sources[link.source]
        num_buckets = self._buckets[link.name]
        if self.model.is_plain_relationship(link):
            columns = key_columns(link.key)
            keys_df = _earliest_load_per_key(
                drop_null_rows(source_df, columns), columns
            )
            deduplicated_df = expressions.with_table_hash(keys_df, link, num_buckets)
        else:
            keyed_df = expressions.keyed_rows(source_df, link, num_buckets)
            deduplicated_df = expressions.deduplicate_by_hash_key(
                keyed_df, link, "load_dts"
            )
        return expressions.with_link_columns(deduplicated_df, link)

    def _satellite(self, satellite: Satellite) -> DataFrame:
        source_df = self._sources[satellite.source]
        if num_buckets := self._buckets[satellite.name]:
            keyed_df = expressions.keyed_rows(source_df, satellite, num_buckets)
            dedup_columns = [*key_columns(satellite.key), "load_dts"]
            df = expressions.deduplicate_by_hash_key(
                keyed_df, satellite, per=dedup_columns
            )
        else:
            df = expressions.deduplicate_by_business_key(
                source_df, satellite, "load_dts"
            )
        df = expressions.with_hash_diff(df, satellite)
        if satellite.versioning is not Versioning.DELIVERIES:
            hash_key = satellite.hash_column
            df = filter_changed_records(
                df, [hash_key], "load_dts", ["hash_diff"]
            ).withColumn(
                "version_no",
                F.row_number().over(Window.partitionBy(hash_key).orderBy("load_dts")),
            )
        return expressions.with_attributes(df, satellite.attributes)


def _earliest_load_per_key(df: DataFrame, group_columns: list[str]) -> DataFrame:
    return df.groupBy(*group_columns).agg(F.min("load_dts").alias("load_dts"))
