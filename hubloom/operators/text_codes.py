"""Dictionary encoding of frequent strings to reduce shuffle size.

Shuffle compression covers only a few hundred rows at a time, so values such as city or device names
are repeated in every block. Strings that are not in the dictionary pass through unchanged, so the
dictionary affects only row size, never the results.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.schema import TEXT

_CODE_BITS = 10
_CODES_PER_WORD = 63 // _CODE_BITS
_MAX_CODE = 2**_CODE_BITS - 1
_MAX_ENCODED_BYTES = 100
_DELIMITER = "\x1f"


@dataclass(frozen=True)
class TextCodes:
    """Per-column string dictionaries, most frequent value first. Code 0 means not encoded."""

    texts: Mapping[str, Sequence[str]]

    @classmethod
    def measure(cls, df: DataFrame) -> "TextCodes":
        """Build dictionaries for the string columns dominated by a few short values.

        Scans all rows into frequent-items sketches and shuffles only the sketches.
        """
        string_columns = [field.name for field in df.schema if field.dataType == TEXT]
        if not string_columns:
            return cls({})
        total_rows, *sketches = df.agg(
            F.count("*"), *map(_approx_top_values, string_columns)
        ).collect()[0]
        dictionaries = {}
        for name, sketch in zip(string_columns, sketches):
            value_counts = {
                value: count
                for value, count in sketch
                if value and _DELIMITER not in value
            }
            if 2 * sum(value_counts.values()) > total_rows:
                dictionaries[name] = list(value_counts)
        return cls(dictionaries)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace dictionary values with nulls and add their codes as bit-packed long columns."""
        codes = {
            name: F.zeroifnull(F.array_position(self._lookup(name), _quoted_col(name)))
            for name in self.texts
        }
        packed_cols = {
            _packed_column_name(word_index): sum(
                F.shiftleft(code, _CODE_BITS * i) for i, code in enumerate(batch)
            )
            for word_index, batch in enumerate(batched(codes.values(), _CODES_PER_WORD))
        }
        passthrough_cols = (
            _quoted_col(name) for name in df.columns if name not in codes
        )
        fallback_cols = (
            F.when(self._code(name) == 0, _quoted_col(name)).alias(name)
            for name in codes
        )
        return df.withColumns(packed_cols).select(
            *packed_cols, *passthrough_cols, *fallback_cols
        )

    def decoded(self, name: str) -> Column:
        """Return a column's value from before :meth:`encode`, whether or not it was encoded."""
        if name not in self.texts:
            return _quoted_col(name)
        return F.coalesce(
            _quoted_col(name), F.get(self._lookup(name), self._code(name) - 1)
        )

    def _code(self, name: str) -> Column:
        word_index, slot = divmod(list(self.texts).index(name), _CODES_PER_WORD)
        shifted_word = F.shiftright(_packed_column_name(word_index), _CODE_BITS * slot)
        return shifted_word.bitwiseAND(_MAX_CODE).cast("int")

    def _lookup(self, name: str) -> Column:
        return F.split(F.lit(_DELIMITER.join(self.texts[name])), _DELIMITER)


def _packed_column_name(word_index: int) -> str:
    return f"_text_codes_{word_index}"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _quoted_col(name: str) -> Column:
    return F.col(_quote_identifier(name))


def _approx_top_values(name: str) -> Column:
    short_value_sql = f"if(octet_length({_quote_identifier(name)}) <= {_MAX_ENCODED_BYTES}, {_quote_identifier(name)}, NULL)"
    return F.expr(f"approx_top_k({short_value_sql}, {_MAX_CODE}, {2 * _MAX_CODE})")
