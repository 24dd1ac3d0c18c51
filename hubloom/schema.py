"""Schema definitions for typed columns and text-based source feeds."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition with not-null and max-length constraints, which Parquet can't enforce."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None


LOAD_ID = Field("load_id", BIGINT, required=True)
LOAD_TS = Field("load_ts", TIMESTAMP, required=True)


def schema_from_fields(fields: Iterable[Field]) -> StructType:
    """Build a Spark schema from field definitions."""
    return StructType([StructField(column.name, column.type) for column in fields])


def schema_from_types(**types: DataType) -> StructType:
    """Build a Spark schema from ``name=type`` pairs, for tables without constraints."""
    return schema_from_fields(
        Field(name, data_type) for name, data_type in types.items()
    )


@dataclass(frozen=True, kw_only=True)
class FeedField(Field):
    """A column that is ingested as text.

    Attributes:
        sent_as: the field name in source files and messages, if it differs from the column name.
        parse: converts text to the column's type, or to null on failure. Not needed for strings.
        lenient: whether an unparseable value becomes null instead of failing validation.
    """

    sent_as: str | None = None
    parse: Callable[[Column], Column] | None = None
    lenient: bool = False

    @property
    def header(self) -> str:
        """The field's full name in source files and messages."""
        return self.sent_as or self.name

    @property
    def plain_header(self) -> str:
        """The header alias accepted in files: lowercase, without any parenthesized suffix."""
        return self.header.lower().partition(" (")[0]


@dataclass(frozen=True)
class Feed:
    """A source record type delivered as CSV files or topic messages.

    Attributes:
        stem: the file name without ``.csv``, which is also the source tag of its messages.
        table: the name of its staging and cleansed tables.
        fields: its column definitions.
        business_key: the columns that identify an entity or event, most selective first.
        essential: the required columns; cleansing drops rows in which any of them is null.
    """

    stem: str
    table: str
    fields: tuple[FeedField, ...]
    business_key: tuple[str, ...]
    essential: tuple[str, ...]

    @property
    def file_name(self) -> str:
        """The name of the feed's CSV file in a sender's directory."""
        return f"{self.stem}.csv"

    @property
    def columns(self) -> list[str]:
        """The field names, excluding audit columns."""
        return [column.name for column in self.fields]

    @property
    def schema(self) -> StructType:
        """The schema of the staging and cleansed tables."""
        return schema_from_fields((LOAD_ID, LOAD_TS, *self.fields))
