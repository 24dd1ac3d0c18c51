"""Exact deduplication using composable polynomial fingerprints.

The fingerprint of a byte string ``b`` consists of its length and the sum of ``b[i] * base ** i``
modulo each of several primes. Since ``H(x + y) = H(x) + base ** len(x) * H(y)``, the chunks of a
large document can be hashed by separate tasks. Fingerprints only identify candidate duplicates,
which are then compared chunk by chunk, so a hash collision costs time but never changes the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.llm.batches import iter_bytes
from hubloom.llm.corpus import Corpus, join_by_key
from hubloom.llm.expressions import let
from hubloom.operators.skew import salted_join
from hubloom.runtime import materialize


@dataclass(frozen=True)
class PolynomialHashConfig:
    """Settings for chunking and hashing texts.

    Attributes:
        chunk_bytes: size of the chunks that are hashed and compared, at most 16 MB.
        lanes: a base and a prime modulus below 2 ** 31 for each component of the fingerprint.
    """

    chunk_bytes: int = 1 << 16
    lanes: tuple[tuple[int, int], ...] = (
        (742_938_285, 2_147_483_647),
        (1_226_874_159, 2_147_483_629),
    )

    def __post_init__(self) -> None:
        if not 0 < self.chunk_bytes <= 1 << 24:
            raise ValueError("a chunk must have between 1 byte and 16 MB")

    def chunks(self, texts: DataFrame) -> DataFrame:
        """Explode ``text`` into ``chunk_no`` and ``chunk`` rows. Empty text yields one chunk."""
        chunk_size = self.chunk_bytes

        def split_into_chunks(data: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(chunk_size)
            )
            return F.transform(
                starts, lambda start: F.substring(data, start, chunk_size)
            )

        exploded_chunks = F.posexplode(
            let(F.col("text").cast("binary"), split_into_chunks)
        )
        return texts.select("*", exploded_chunks.alias("chunk_no", "chunk")).drop(
            "text"
        )

    def fingerprints(self, texts: DataFrame) -> DataFrame:
        """Return ``key``, ``doc_id``, ``n_bytes`` and ``fingerprint`` for each text.

        The result is independent of the chunk size. Single-chunk texts are hashed without a
        shuffle; only longer texts are repartitioned.
        """
        doc_columns = ["key", "doc_id", "n_bytes"]
        sized_texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
        is_single_chunk = F.col("n_bytes") <= self.chunk_bytes
        text_hash = self._shifted_hashes(F.col("text").cast("binary"), F.lit(0))
        lane_sums = [
            F.sum(F.col("part")[lane]) % modulus
            for lane, (_, modulus) in enumerate(self.lanes)
        ]
        multi_chunk_fingerprints = (
            self.chunks(sized_texts.filter(~is_single_chunk))
            .repartition("key", "chunk_no")
            .withColumn("part", self._shifted_hashes(F.col("chunk"), F.col("chunk_no")))
            .groupBy(*doc_columns)
            .agg(F.array(*lane_sums).alias("fingerprint"))
        )
        return (
            sized_texts.filter(is_single_chunk)
            .select(*doc_columns, text_hash.alias("fingerprint"))
            .union(multi_chunk_fingerprints)
        )

    def _shifted_hashes(self, chunk: Column, chunk_no: Column) -> Column:
        """Return the chunk's hash for each lane, multiplied by ``base ** byte_offset``."""

        @F.arrow_udf("array<bigint>")
        def hash_chunks(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            powers = np.stack(
                [_modular_powers(*lane, self.chunk_bytes) for lane in self.lanes]
            )

            def hash_chunk(data: bytes, chunk_index: int) -> list[int]:
                lane_sums = powers[:, : len(data)] @ np.frombuffer(data, np.uint8)
                return [
                    total * pow(base, chunk_index * self.chunk_bytes, modulus) % modulus
                    for total, (base, modulus) in zip(lane_sums.tolist(), self.lanes)
                ]

            for chunks, chunk_indices in batches:
                chunk_hashes = list(
                    map(hash_chunk, iter_bytes(chunks), chunk_indices.to_pylist())
                )
                yield pa.array(chunk_hashes, pa.list_(pa.int64()))

        return hash_chunks(chunk, chunk_no)


def _modular_powers(base: int, modulus: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), modulus) % modulus)
    return powers


def find_exact_duplicates(
    docs: DataFrame,
    *extra_columns: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    hashing: PolynomialHashConfig = PolynomialHashConfig(),
) -> DataFrame:
    """Group documents with byte-identical text, marking the one with the largest id as kept.

    Null text is treated as empty. Each input row produces one output row. If rows tie on both id
    and text, exactly one is kept. A row with a null id is kept only if none of its duplicates has
    an id. Other columns are ignored, and empty input returns an empty result.

    Args:
        extra_columns: named expressions over ``text`` to add to the output, such as a checksum.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the extra columns.
    """
    texts = Corpus.of(docs, id_column, text_column, missing_ids_first=True).texts
    duplicates = materialize(_verify_duplicate_groups(texts, hashing), "copies")
    group_sizes = duplicates.groupBy("leader").agg(F.count("*").alias("group_size"))
    groups = salted_join(duplicates, group_sizes, ["leader"], spread_by="key")
    is_unique = F.col("leader").isNull()
    doc_details = texts.select(
        "key", "doc_id", F.struct(*extra_columns).alias("details")
    )
    return doc_details.join(groups, "key", "left").select(
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("leader") == F.col("key"))).alias("kept"),
        "details.*",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    hashing: PolynomialHashConfig = PolynomialHashConfig(),
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, preserving all columns."""
    corpus = Corpus.of(docs, id_column, text_column, missing_ids_first=True)
    return corpus.without(
        _verify_duplicate_groups(corpus.texts, hashing).filter("key != leader")
    )


def _verify_duplicate_groups(
    texts: DataFrame, hashing: PolynomialHashConfig
) -> DataFrame:
    """Return ``key``, ``leader`` and ``keep_id`` for every document that has a duplicate.

    Each pass compares documents that share a fingerprint against the group's leader, the one with
    the largest key. Mismatches are regrouped in another pass, which only happens after a hash
    collision. A collision can also leave a unique document in the result as its own leader.
    """
    group_keys = ["n_bytes", "fingerprint"]
    pending = materialize(hashing.fingerprints(texts), "fingerprints")
    verified_dfs = []
    while True:
        leaders = (
            pending.groupBy(*group_keys)
            .agg(
                F.max("key").alias("leader"),
                F.max_by("doc_id", "key").alias("keep_id"),
                F.count("*").alias("members"),
            )
            .filter("members > 1")
        )
        candidates = materialize(
            salted_join(pending, leaders, group_keys, spread_by="key"), "members"
        )
        collisions = materialize(
            _find_hash_collisions(texts, candidates, hashing), "strangers"
        )
        verified_dfs.append(candidates.join(collisions, "key", "left_anti"))
        if collisions.isEmpty():
            return reduce(DataFrame.union, verified_dfs).select(
                "key", "leader", "keep_id"
            )
        pending = candidates.join(collisions, "key", "left_semi").select(
            pending.columns
        )


def _find_hash_collisions(
    texts: DataFrame, candidates: DataFrame, hashing: PolynomialHashConfig
) -> DataFrame:
    candidate_texts = join_by_key(
        texts.select("key", "text"), candidates.select("key", "leader")
    )
    chunks = materialize(hashing.chunks(candidate_texts), "chunks")
    leader_chunks = chunks.filter("key = leader").selectExpr(
        "leader", "chunk_no", "chunk AS expected"
    )
    chunk_pairs = salted_join(
        chunks.filter("key != leader"),
        leader_chunks,
        ["leader", "chunk_no"],
        spread_by="key",
    )
    return chunk_pairs.filter("chunk != expected").select("key").distinct()
