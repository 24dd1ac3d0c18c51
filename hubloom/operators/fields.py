"""Parsing and validation of a feed's raw string fields."""

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.functions.parsing import null_if_missing
from hubloom.schema import FeedField


def text_column(field: FeedField) -> str:
    """Return the name of the field's raw string column, as added by :func:`with_typed_fields`.

    The column is null where the value is missing.
    """
    return f"_text_{field.name}"


@cache
def _parse_field(field: FeedField) -> Column:
    raw_value = F.col(text_column(field))
    return field.parse(raw_value) if field.parse else raw_value


def with_typed_fields(
    df: DataFrame, fields: Sequence[FeedField], raw_values: Column
) -> DataFrame:
    """Add a typed column for each field, null where the raw value is missing or unparseable.

    ``raw_values`` is an array with one string per field. Transforming the array as a whole keeps
    the generated code small enough for the JVM to compile, and separate projections ensure that
    each step is evaluated only once.
    """
    return (
        df.withColumn("_texts", F.transform(raw_values, null_if_missing))
        .withColumns(
            {text_column(f): F.expr(f"_texts[{i}]") for i, f in enumerate(fields)}
        )
        .withColumns({field.name: _parse_field(field) for field in fields})
    )


def first_validation_error(fields: Sequence[FeedField]) -> Column:
    """Return a typed row's most severe validation error, or null if the row is valid.

    The struct holds the error type (``fault``) and the first ``column_name`` with that error.
    """
    errors = (
        F.when(F.expr(condition), validation_error_literal(error_type, f.name))
        for error_type, f, condition in _iter_validation_rules(fields)
    )
    return F.coalesce(
        *errors, F.lit(None).cast("struct<fault:string,column_name:string>")
    )


def _iter_validation_rules(
    fields: Sequence[FeedField],
) -> Iterator[tuple[str, FeedField, str]]:
    """Yield the error type, field and SQL failure condition of each rule, most severe first."""
    for f in fields:
        if f.required:
            yield "missing_value", f, f"{text_column(f)} IS NULL"
    for f in fields:
        if f.parse and not f.lenient:
            yield "unreadable", f, f"{text_column(f)} IS NOT NULL AND `{f.name}` IS NULL"
    for f in fields:
        if f.max_length is not None:
            yield "too_long", f, f"length({text_column(f)}) > {f.max_length}"


def validation_error_literal(error_type: str, column_name: str | None = None) -> Column:
    """Build a struct literal with the same schema as :func:`first_validation_error`."""
    column_name_sql = "string(NULL)" if column_name is None else f"'{column_name}'"
    return F.expr(
        f"named_struct('fault', '{error_type}', 'column_name', {column_name_sql})"
    )
