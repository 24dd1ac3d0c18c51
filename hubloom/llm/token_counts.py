"""Cached token counting, so that a tokenizer never encodes the same text twice."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from hubloom.llm.batches import iter_strings
from hubloom.llm.corpus import Corpus
from hubloom.llm.tokenizer_files import TokenizerFile
from hubloom.operators.skew import salted_join
from hubloom.runtime import materialize
from hubloom.sources import files
from hubloom.sources.tables import empty_table

_CACHE_ENTRY_SCHEMA = (
    StructType().add("digest", BinaryType()).add("n_tokens", LongType())
)


@dataclass(frozen=True)
class TokenCountCache:
    """A Parquet cache of token counts, keyed by text SHA-256 and partitioned by tokenizer version.

    Entries never become stale. Each append writes to its own directory, so concurrent jobs and
    partial failures are safe; at worst they produce duplicate entries.
    """

    spark: SparkSession
    folder: str
    tokenizer: TokenizerFile

    @property
    def _partition(self) -> str:
        return f"{self.folder.rstrip('/')}/tokenizer={self.tokenizer.version_digest}"

    def entries(self) -> DataFrame:
        """Return a snapshot of the ``digest`` and ``n_tokens`` entries for this tokenizer."""
        if not files.exists(self.spark, self._partition):
            return empty_table(self.spark, _CACHE_ENTRY_SCHEMA)
        return (
            self.spark.read.schema(_CACHE_ENTRY_SCHEMA)
            .parquet(self._partition)
            .select(_CACHE_ENTRY_SCHEMA.names)
        )

    def add(self, texts: DataFrame) -> DataFrame:
        """Tokenize each ``text``, cache its count by ``digest`` and return the new entries."""
        broadcast_content = self.spark.sparkContext.broadcast(self.tokenizer.content)
        library = self.tokenizer.library

        @F.arrow_udf("bigint")
        def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_fn = TokenizerFile(library, broadcast_content.value).counter()
            for batch in batches:
                yield pa.array(
                    [count_fn(text) for text in iter_strings(batch)], pa.int64()
                )

        path = f"{self._partition}/batch={uuid.uuid4().hex}"
        texts.select(
            "digest", count_tokens_udf("text").alias("n_tokens")
        ).write.parquet(path)
        return self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(path)


def count_tokens(
    docs: DataFrame,
    cache: TokenCountCache,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Count the tokens in each full text, encoding only the distinct texts that are not cached.

    Null text is treated as empty and has no tokens. Each input row produces one output row, even
    if its id is duplicated or null. Other columns are ignored, and empty input produces an empty
    result.

    Args:
        normalize: applied to each text before the byte count, cache lookup and tokenization.

    Returns:
        ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens``, and ``was_cached``.
    """
    texts = Corpus.of(docs, id_column, text_column).texts
    if normalize:
        texts = texts.withColumn("text", normalize(F.col("text")))
    digests = texts.selectExpr(
        "key",
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "unhex(sha2(text, 256)) AS digest",
    )
    digests = materialize(digests, "digests")

    # Union and group to look up each distinct text and deduplicate cache entries in one shuffle.
    merged = (
        digests.select("digest", "key")
        .unionByName(cache.entries(), allowMissingColumns=True)
        .groupBy("digest")
        .agg(F.min("key").alias("key"), F.max("n_tokens").alias("n_tokens"))
    )
    lookups = materialize(merged.filter("key IS NOT NULL"), "wanted")
    misses = lookups.filter("n_tokens IS NULL").select("key", "digest")
    new_entries = cache.add(texts.select("key", "text").join(misses, "key"))

    hits = lookups.filter("n_tokens IS NOT NULL").select(
        "digest", "n_tokens", F.lit(True)
    )
    counts = new_entries.withColumn("was_cached", F.lit(False)).union(hits)
    doc_counts = salted_join(digests, counts, ["digest"], spread_by="key")
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")
