"""Strict parsers for raw string values in feeds.

Each parser accepts one format, ignores surrounding spaces, and returns null for anything else,
whether or not the session is in ANSI mode. A value is *unparseable* when its text is present but
its parser returns null.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that represent missing values in spreadsheet and dataframe exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"


@cache
def _missing_literals() -> list[Column]:
    return [F.lit(token) for token in MISSING_TOKENS]


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(_missing_literals()), text)


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the first capture group on a full match, else null, to avoid slow failing casts."""
    return F.nullif(F.regexp_extract(text, rf"^ *{pattern} *\z", 1), F.lit(""))


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Parse an integer with an optional sign and an optional ``.0`` suffix."""
    return _extract_full_match(text, r"([+-]?\d+)(?:\.0)?").try_cast(type_name)


def parse_decimal(text: Column, type_name: str = "decimal(12,2)") -> Column:
    """Parse a number with an optional decimal fraction, rounding half-up to the type's scale."""
    return _extract_full_match(text, r"([+-]?\d+(?:\.\d+)?)").try_cast(type_name)


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` date."""
    return _extract_full_match(text, f"({_ISO_DATE_PATTERN})").try_cast("date")


def parse_dotted_date(text: Column) -> Column:
    """Parse a ``dd.mm.yyyy`` date, with or without leading zeros in the day and month."""
    date_text = _extract_full_match(text, rf"(\d\d?\.\d\d?\.{_YEAR_PATTERN})")
    return F.regexp_replace(date_text, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1").try_cast(
        "date"
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC. The offset defaults to UTC and the time to midnight."""
    local_time = _extract_full_match(
        text,
        rf"({_ISO_DATE_PATTERN}(?:{_TIME_PATTERN}|(?= *\z))){_UTC_OFFSET_PATTERN}?",
    )
    suffix = F.substring(F.rtrim(text), -6, 6)
    offset = F.when(
        suffix.rlike("^[+-]..:"), suffix.try_cast("interval hour to minute")
    )
    zero_offset = F.expr("INTERVAL '0:0' HOUR TO MINUTE")
    return local_time.try_cast("timestamp_ntz") - F.coalesce(offset, zero_offset)
