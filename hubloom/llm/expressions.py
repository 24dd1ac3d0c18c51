"""Column expressions for text and token arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Return the number of words in the text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def single_spaced(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, even if it is used per array element."""
    return F.transform(F.array(value), body)[0]


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def window_hashes(tokens: Column, length: int) -> Column:
    """Hash each sliding window of ``length`` tokens, in order, using O(log length) passes."""
    hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    span = 1
    while span < length:
        offset = min(span, length - span)
        hashes = _combine_hashes_at_offset(hashes, offset)
        span = span + offset
    return hashes


def _combine_hashes_at_offset(hashes: Column, offset: int) -> Column:
    def hash_pairs(values: Column) -> Column:
        pair_count = F.greatest(F.size(values) - offset, F.lit(0))
        left = F.slice(values, 1, pair_count)
        right = F.slice(values, offset + 1, pair_count)
        return F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))

    return let(hashes, hash_pairs)
