"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If 64 bits are split into ``k + 3`` blocks, two fingerprints that differ in at most ``k`` bits match
on at least three blocks. Joining on every combination of three blocks therefore finds all close
pairs (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).
Near-duplicates of one text cause bucket skew, so oversized buckets are split recursively on their
remaining bits until they are small enough.
"""

import itertools
import json
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.llm.batches import iter_bytes
from hubloom.llm.corpus import Corpus
from hubloom.operators.graphs import connected_components
from hubloom.operators.skew import salted_join
from hubloom.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Maximum number of fingerprints per bucket for pairwise comparison. Larger buckets are split.
BUCKET_SIZE = 32

_SEED = 42
_SHARED_BLOCKS = 3
_SHINGLES_PER_SLICE = 1 << 15
_ALL_BITS_MASK = -1
_BUCKET_KEY = ["free_bits", "shared"]


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a bigint.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. ASCII letters are
    lowercased, and repeated shingles count once per occurrence. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words hash to 0.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in iter_bytes(texts)],
            pa.int64(),
        )

    return simhash_udf(text)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = zip(
        *(itertools.islice(words, offset, None) for offset in range(shingle_size))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while chunk := b"".join(itertools.islice(hashes, _SHINGLES_PER_SLICE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0), signed=True)


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within ``max_distance`` bits.

    Texts without words, including nulls, share the fingerprint 0 and form one cluster. Each input
    row produces one output row. Exactly one row per cluster is marked as kept, even if ids tie, and
    a row with a null id is kept only if all ids in its cluster are null. Other columns are ignored,
    and empty input produces an empty result.

    Returns:
        ``doc_id``, ``fingerprint``, ``component_id`` (the cluster's smallest id) and ``kept``.
    """
    texts = Corpus.of(docs, id_column, text_column).texts
    return _group_near_duplicates(texts, shingle_words, max_distance).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first row of each :func:`find_near_duplicates` cluster, preserving all columns."""
    corpus = Corpus.of(docs, id_column, text_column)
    return corpus.without(
        _group_near_duplicates(corpus.texts, shingle_words, max_distance).filter(
            "NOT kept"
        )
    )


def _group_near_duplicates(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(texts.select("key", "doc_id", fingerprint), "simhash")
    edges = find_close_pairs(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = salted_join(
        fingerprints, components, ["fingerprint"], spread_by="key", how="left"
    )
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    representatives = members.groupBy("component").agg(
        F.min("key").alias("leader"), F.min_by("doc_id", "key").alias("component_id")
    )
    return salted_join(
        members, representatives, ["component"], spread_by="key"
    ).selectExpr("key", "doc_id", "fingerprint", "component_id", "key = leader AS kept")


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs ``a < b`` of distinct fingerprints within Hamming distance ``max_distance``.

    Pairs are not deduplicated: a pair appears once for each bucket it shares.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be between 0 and 31 bits")
    # A bucket with at most max_distance free bits cannot be split any further.
    is_small = F.col("members") <= max(bucket_size, 1 << max_distance)
    oversized = fingerprints.withColumn("free_bits", F.lit(_ALL_BITS_MASK).cast("long"))
    masks, pair_dfs = [_ALL_BITS_MASK], []
    while masks:
        members = _assign_candidate_buckets(oversized, masks, max_distance)
        left, right = (
            members.filter(is_small).select(
                *_BUCKET_KEY, F.col("fingerprint").alias(side)
            )
            for side in "ab"
        )
        matches = left.join(right, _BUCKET_KEY).filter(
            f"a < b AND bit_count(a ^ b) <= {max_distance}"
        )
        pair_dfs.append(matches.select("a", "b"))
        oversized = members.filter(~is_small)
        masks = [
            row.free_bits for row in oversized.select("free_bits").distinct().collect()
        ]
    return reduce(DataFrame.union, pair_dfs)


def _assign_candidate_buckets(
    df: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Assign rows to buckets by splitting their free bits into blocks, dropping singletons."""
    submasks_json = json.dumps(
        {mask: _block_combination_masks(mask, max_distance) for mask in masks}
    )
    submasks = F.from_json(F.lit(submasks_json), "map<string,array<bigint>>")[
        F.expr("string(free_bits)")
    ]
    entries = df.select("fingerprint", F.explode(submasks).alias("free_bits"))
    if len(masks) > 1:
        # Deduplicate, since different masks can produce the same submask.
        entries = entries.distinct()
    entries = entries.withColumn("shared", F.expr("fingerprint & ~free_bits"))
    buckets = (
        entries.groupBy(*_BUCKET_KEY)
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return materialize(
        salted_join(entries, buckets, _BUCKET_KEY, spread_by="fingerprint"), "buckets"
    )


def _block_combination_masks(mask: int, max_distance: int) -> list[int]:
    """Return a signed bitmask for each combination of ``max_distance`` blocks of ``mask``."""
    bits = [
        -(1 << 63) if bit == 63 else 1 << bit for bit in range(64) if mask >> bit & 1
    ]
    num_blocks = min(len(bits), max_distance + _SHARED_BLOCKS)
    blocks = [sum(bits[block::num_blocks]) for block in range(num_blocks)]
    return [
        sum(combination) for combination in itertools.combinations(blocks, max_distance)
    ]
