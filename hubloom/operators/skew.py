"""Skew-aware joins of fact tables to lookup tables, using hot-key salting or broadcast."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.functions.json_text import map_literal
from hubloom.runtime import get_shuffle_partitions

# Maximum row count for broadcasting a lookup table, assuming a few narrow columns.
BROADCAST_ROWS = 500_000

# Shards are hash-partitioned, so they must be much smaller than a partition to distribute evenly.
_SHARDS_PER_PARTITION = 16

# Keys are split across several sketches so that no single task merges them all. Together the
# sketches track enough keys to detect every key with more rows than an average partition.
_SUMMARIES = 64
_TRACKED_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys and the number of shards (salt buckets) to split each one into.

    A key is hot when it has more rows than an average shuffle partition. Regardless of data size,
    there are fewer hot keys than partitions, and at most a fixed multiple of that many shards.

    Attributes:
        keys: the key columns.
        shards: shard count by key hash, in descending order of key frequency.
    """

    keys: tuple[str, ...]
    shards: Mapping[int, int]

    @classmethod
    def measure(cls, rows: DataFrame, *keys: str) -> "HotKeys":
        """Detect hot keys in the fact table, or in a cheaper table with the same key distribution.

        Scans all rows into frequent-items sketches and shuffles only the sketches.
        """
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        top_k = max(_SUMMARIES, _TRACKED_PER_PARTITION * num_partitions // _SUMMARIES)
        sketches = (
            rows.select(F.xxhash64(*keys).alias("key_hash"))
            .groupBy(F.pmod("key_hash", _SUMMARIES))
            .agg(
                F.expr(f"approx_top_k(key_hash, {top_k}, {top_k}) AS frequent"),
                F.count("*").alias("rows"),
            )
            .toArrow()
        )
        total_rows = sum(sketches["rows"].to_pylist())
        key_counts = Counter(
            {
                entry["item"]: entry["count"]
                for sketch in sketches["frequent"].to_pylist()
                for entry in sketch
            }
        )
        shards = {
            key_hash: min(
                count,
                math.ceil(count * num_partitions / total_rows * _SHARDS_PER_PARTITION),
            )
            for key_hash, count in key_counts.most_common(num_partitions)
            if count > max(1, total_rows / num_partitions)
        }
        return cls(keys, shards)

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return F.xxhash64(*self.keys).isin(list(self.shards))

    def _shard_count(self) -> Column:
        shards_by_hash = map_literal(self.shards, "map<bigint,int>")
        return F.when(self.is_hot(), shards_by_hash[F.xxhash64(*self.keys)]).otherwise(
            1
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        *,
        spread_by: str,
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join on the keys, salting the fact rows of hot keys and replicating their lookup rows.

        Args:
            spread_by: the ``facts`` column hashed for the salt. It should vary within a key,
                as a row id does.
            how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
            condition: an additional join condition. Its column names must be unambiguous.
        """
        if not self.shards:
            return _join_on_keys(facts, lookup, self.keys, how, condition)
        shard_count = self._shard_count()
        facts = facts.withColumn("_shard", F.pmod(F.hash(spread_by), shard_count))
        lookup = lookup.withColumn(
            "_shard", F.explode(F.sequence(F.lit(0), shard_count - 1))
        )
        return _join_on_keys(
            facts, lookup, [*self.keys, "_shard"], how, condition
        ).drop("_shard")


def _join_on_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return facts.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Detect hot keys in ``facts``, which should be cheap to scan, and run :meth:`HotKeys.join`."""
    return HotKeys.measure(facts, *keys).join(
        facts, lookup, spread_by=spread_by, how=how
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    lookup_rows: int,
    spread_by: str,
    how: str = "inner",
    condition: Column | None = None,
    distributed_like: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small and a salted join otherwise.

    ``lookup_rows`` is an upper bound on the lookup table's row count. If ``facts`` is expensive to
    recompute, pass ``distributed_like`` to detect hot keys there instead. See :meth:`HotKeys.join`
    for the other arguments.
    """
    if lookup_rows <= BROADCAST_ROWS:
        return _join_on_keys(facts, F.broadcast(lookup), keys, how, condition)
    hot_keys = HotKeys.measure(
        facts if distributed_like is None else distributed_like, *keys
    )
    return hot_keys.join(
        facts, lookup, spread_by=spread_by, how=how, condition=condition
    )
