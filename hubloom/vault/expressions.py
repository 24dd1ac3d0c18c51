"""Derive vault columns from source rows, for both incremental and single-pass loading."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from hubloom.functions.hashing import to_canonical_text, hash_diff, hash_key
from hubloom.operators.rows import first_per_key, union_all, drop_null_rows
from hubloom.operators.text_codes import TextCodes
from hubloom.schema import LOAD_ID, TEXT
from hubloom.sources.increments import EVENT_DAY
from hubloom.vault.model import (
    Attribute,
    Constant,
    Hub,
    KeyParts,
    Link,
    Satellite,
    hash_column_name,
    key_columns,
)

# Types whose string representation never contains the hash input delimiter.
_DELIMITER_SAFE_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)


def _to_canonical_strings(
    df: DataFrame, parts: KeyParts, get_column: Callable[[str], Column] | None = None
) -> list[Column]:
    return [
        (
            F.lit(part.text)
            if isinstance(part, Constant)
            else to_canonical_text(
                get_column(part) if get_column else df[part], df.schema[part].dataType
            )
        )
        for part in parts
    ]


def key_hash(df: DataFrame, parts: KeyParts) -> Column:
    """Return the hash key of the given key parts of ``df``, which may be of any type."""
    return hash_key(*_to_canonical_strings(df, parts))


def diff_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the hash diff of the given columns of ``df``, which may be of any type."""
    return hash_diff(*_to_canonical_strings(df, tuple(columns)))


def with_attributes(df: DataFrame, attributes: Sequence[Attribute]) -> DataFrame:
    """Add the attribute columns that are derived or renamed from source columns."""
    return df.withColumns(
        {
            column.name: column.derive() if column.derive else df[column.source_column]
            for column in attributes
            if column.source_column != column.name
        }
    )


def extract_business_keys(
    hub: Hub, sources: Mapping[str, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union a hub's business keys from all sources, in the hub's schema and with duplicates."""

    def select_keys(df: DataFrame, key: KeyParts) -> DataFrame:
        values = (
            F.lit(part.text) if isinstance(part, Constant) else df[part] for part in key
        )
        typed_cols = (
            v.cast(part.type).alias(part.name)
            for v, part in zip(values, hub.business_key)
        )
        return drop_null_rows(df, key_columns(key)).select(*typed_cols, *extra_columns)

    return union_all(
        select_keys(sources[name], key) for name, key in hub.sources.items()
    )


def _with_hash_key(
    df: DataFrame, column_name: str, parts: KeyParts, buckets: int
) -> DataFrame:
    """Add a hash key column, recomputed after the shuffle because it is larger than its inputs."""
    if buckets:
        df = df.repartition(buckets, key_hash(df, parts))
    return df.withColumn(column_name, key_hash(df, parts))


def with_hub_hash(keys_df: DataFrame, hub: Hub, buckets: int = 0) -> DataFrame:
    """Add the hub's hash key to rows with its business key, optionally bucketing by the hash."""
    return _with_hash_key(
        keys_df, hub.hash_column, tuple(part.name for part in hub.business_key), buckets
    )


def with_table_hash(
    df: DataFrame, table: Link | Satellite, buckets: int = 0
) -> DataFrame:
    """Add a link's or satellite's hash key to its source rows, optionally bucketing by the hash."""
    return _with_hash_key(df, table.hash_column, table.key, buckets)


def keyed_rows(
    source_df: DataFrame, table: Link | Satellite, buckets: int = 0
) -> DataFrame:
    """Drop source rows with a null key column and add the hash key as in :func:`with_table_hash`."""
    source_df = (
        prune_link_source(source_df, table) if isinstance(table, Link) else source_df
    )
    if buckets <= 1:
        return with_table_hash(
            drop_null_rows(source_df, key_columns(table.key)), table, buckets
        )
    encoded_df, decoded_cols = encode_and_bucket_rows(source_df, table, buckets)
    return encoded_df.select(*decoded_cols)


def encode_and_bucket_rows(
    source_df: DataFrame, table: Link | Satellite, buckets: int
) -> tuple[DataFrame, list[Column]]:
    """Bucket rows like :func:`keyed_rows`, but omit hashes and dictionary-encode frequent strings.

    Returns:
        The encoded DataFrame, and the columns to select from it to restore the full rows.
    """
    df = drop_null_rows(source_df, key_columns(table.key))
    codes = TextCodes.measure(df)
    key = hash_key(*_to_canonical_strings(df, table.key, codes.decoded))
    decoded_cols = (codes.decoded(name).alias(name) for name in df.columns)
    return codes.encode(df).repartition(buckets, key), [
        *decoded_cols,
        key.alias(table.hash_column),
    ]


def prune_link_source(source_df: DataFrame, link: Link) -> DataFrame:
    """Select only the key and time columns if the hash key fully determines the link row.

    This requires that all attributes are part of the key and that the key has at most one string
    column, since multiple strings may collide when hashed. Otherwise, all columns are kept.
    """
    key = key_columns(link.key)
    key_types = (source_df.schema[name].dataType for name in key)
    is_unambiguous = [
        t for t in key_types if not isinstance(t, _DELIMITER_SAFE_TYPES)
    ] in ([], [TEXT])
    if not is_unambiguous or any(
        column.source_column not in key for column in link.attributes
    ):
        return source_df
    time_columns = (
        name for name in ("load_dts", EVENT_DAY) if name in source_df.columns
    )
    return source_df.select(*dict.fromkeys([*key, *time_columns]))


def with_hash_diff(df: DataFrame, satellite: Satellite) -> DataFrame:
    """Add a satellite's ``hash_diff`` to its source rows."""
    return df.withColumn("hash_diff", diff_hash(df, satellite.diff_columns))


def with_link_columns(df: DataFrame, link: Link) -> DataFrame:
    """Add a link's hub keys and attributes. Hashing the keys avoids a lookup in each hub."""
    hub_keys = {
        hash_column_name(hub): (
            F.lit(None).cast("string") if key is None else key_hash(df, key)
        )
        for hub, key in link.hubs.items()
    }
    return with_attributes(df.withColumns(hub_keys), link.attributes)


def get_tiebreak_columns(source_df: DataFrame, table: Link | Satellite) -> list[str]:
    """Return the ascending sort columns that break ties between duplicate keys within a load.

    Uses ``load_id`` if present. Otherwise, rows are ordered by their own values, so the result is
    deterministic regardless of partitioning.
    """
    if LOAD_ID.name in source_df.columns:
        return [LOAD_ID.name]
    attribute_columns = [
        column.source_column for column in table.attributes if column.source_column
    ]
    compared_columns = table.compared if isinstance(table, Satellite) else ()
    return [*attribute_columns, *compared_columns, *key_columns(table.key)]


def deduplicate_by_hash_key(
    keyed_df: DataFrame,
    table: Link | Satellite,
    *order_by: str,
    per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the output of :func:`keyed_rows` by hash key and the ``per`` columns.

    Keeps the first row in ascending order of ``order_by``, then :func:`get_tiebreak_columns`.
    """
    return first_per_key(
        keyed_df,
        [table.hash_column, *per],
        [*order_by, *get_tiebreak_columns(keyed_df, table)],
    )


def deduplicate_by_business_key(
    source_df: DataFrame, table: Satellite, *per: str
) -> DataFrame:
    """Deduplicate by business key and ``per``, hashing afterwards to reduce the shuffle size.

    Key columns are sorted in reverse order, since the event time comes last and has the fewest ties.
    """
    columns = key_columns(table.key)
    df = drop_null_rows(source_df, columns)
    deduplicated_df = first_per_key(
        df, [*reversed(columns), *per], get_tiebreak_columns(source_df, table)
    )
    return with_table_hash(deduplicated_df, table)
