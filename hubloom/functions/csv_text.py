"""Column expressions for parsing CSV lines whose schema comes from each file's own header.

Spark's CSV reader applies one schema to all files and silently drops extra fields, but each file
in a delivery may have a different column order and is validated independently.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers prevent a stack overflow in the regex engine on very long fields.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on unquoted separators, preserving the quotes in each field."""
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"the separator must be one character and no quote, not {separator!r}"
        )
    escaped_sep = re.escape(separator)
    field_pattern = (
        f'{escaped_sep}((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^{escaped_sep}]*+)'
    )
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, escaped_sep, -1)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside."""
    stripped = F.regexp_replace(field, f'^"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return F.element_at(split_fields(line, separator), -1).rlike(
        f'^"{_QUOTED_CONTENT_PATTERN}\\z'
    )


def parse_header(line: Column, separator: str) -> Column:
    """Parse a header line into column names, stripping any leading byte order mark."""
    content = F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")
    return F.transform(split_fields(content, separator), unquote)
