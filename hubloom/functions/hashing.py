"""Data Vault hash keys and hash diffs: MD5 of the string parts concatenated with ``||``.

Parts are never trimmed, case-folded or normalized, and the separator is not escaped, so the keys
match those that a SQL database running in UTC computes by casting and concatenating.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from hubloom.functions.times import to_timestamp_ntz_utc

SEPARATOR = "||"
UTC_SUFFIX = "+00"


def to_canonical_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to the canonical string used for hashing.

    Integers are unformatted, decimals keep their full scale, dates are ISO 8601, and timestamps
    are formatted like ``2025-09-01 10:00:00.12+00`` regardless of the session time zone.
    """
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, TimestampType):
        return to_canonical_text(to_timestamp_ntz_utc(value), TimestampNTZType())
    if isinstance(data_type, TimestampNTZType):
        return F.concat(value.cast("string"), F.lit(UTC_SUFFIX))
    return value.cast("string")


def hash_key(first_part: Column, *other_parts: Column) -> Column:
    """Hash the string parts of a business key. Return null if any part is null."""
    delimited_parts = [col for part in other_parts for col in (F.lit(SEPARATOR), part)]
    return F.md5(
        F.concat(first_part, *delimited_parts) if delimited_parts else first_part
    )


def hash_diff(*parts: Column) -> Column:
    """Hash the string values of descriptive attributes, treating nulls as empty strings."""
    empty = F.lit("")
    return F.md5(F.concat_ws(SEPARATOR, *(F.coalesce(part, empty) for part in parts)))


def compact_hash(text: Column) -> Column:
    """Decode a hex MD5 to 16 bytes. Other strings are padded past 16 bytes to avoid collisions."""
    is_hash = (F.octet_length(text) == 32) & (F.lower(F.hex(F.unhex(text))) == text)
    return F.when(is_hash, F.unhex(text)).otherwise(
        F.concat(F.lit(bytes(17)), text.cast("binary"))
    )
