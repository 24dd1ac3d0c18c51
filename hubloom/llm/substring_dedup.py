"""Cross-document substring deduplication using level-wise window doubling.

Two documents can only share a window if they share all of its sub-windows. The search therefore
starts with short windows and doubles the length at each level, pruning candidates that contain an
unshared sub-window. It ends when no candidates remain or at the target length, since any longer
repeat is covered by its windows of that length.

Documents are hash-partitioned into shards once, and every level reuses that shuffle. At each level
a shard sends the fingerprints of its distinct candidates to buckets, packed into one row per
bucket, and receives one bit per fingerprint in response. A passage with millions of copies thus
costs a bucket only one fingerprint per shard, and the exchange carries neither words nor positions.

Windows are compared by hash: last-level fingerprints have 64 bits and are only compared within a
bucket chosen by an independent hash. With the default sizes, the false positive rate is below one
in 10 ** 13 candidates.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from hubloom.llm.batches import iter_bytes
from hubloom.llm.corpus import Corpus
from hubloom.runtime import get_shuffle_partitions

WINDOW_WORDS = 13

# Nearly all shorter windows in prose are shared, so a smaller seed would prune nothing.
SEED_WORDS = 4

# A task needs about 25 times this much memory. Larger shards produce fewer, larger messages.
SHARD_BYTES = 4 << 20

# One request per shard carries the shard's candidate bitmap, which is echoed in the response.
_ROUTING_FIELDS = [
    ("shard", pa.int64()),
    ("bucket", pa.int64()),
    ("candidates", pa.binary()),
]
_REQUEST_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("names", pa.binary()), ("first_keys", pa.binary())]
)
_RESPONSE_SCHEMA = pa.schema([*_ROUTING_FIELDS, ("elsewhere", pa.binary())])
_SPANS_TYPE = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))
_RESULT_SCHEMA = pa.schema(
    [
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", _SPANS_TYPE),
    ]
)

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    seed_words: int = SEED_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in an earlier document.

    Documents are ordered by id and compared on their original text. Repeats within a document are
    kept. Null text is treated as empty, and texts shorter than the window are never changed. Each
    input row produces one output row: duplicate rows count as later copies, and null ids sort last.
    Other columns are ignored, and empty input produces an empty result.

    Returns:
        ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``, ``n_removed``
        and the removed ``spans``, with zero-based word offsets.
    """
    if min(window, seed_words, shard_bytes) < 1:
        raise ValueError("windows and shards cannot be empty")
    texts = Corpus.of(docs, id_column, text_column).texts
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / shard_bytes)
    )
    shards = texts.withColumn("shard", F.pmod(F.xxhash64("key"), num_shards)).groupBy(
        "shard"
    )

    level = _Level(min(seed_words, window), window, buckets=num_shards)
    requests = _apply_per_group(shards, level.ask_about_all, _REQUEST_SCHEMA)
    while True:
        responses = _apply_per_group(
            requests.groupBy("bucket"), level.answer, _RESPONSE_SCHEMA
        )
        cogrouped = shards.cogroup(responses.groupBy("shard"))
        if level.is_last:
            output_schema = StructType(
                [texts.schema["doc_id"], *from_arrow_schema(_RESULT_SCHEMA)]
            )
            return cogrouped.applyInArrow(
                partial(_Level.cut, level), output_schema.toNullable()
            )
        requests = cogrouped.applyInArrow(
            partial(_Level.extend, level), requests.schema
        )
        level = level.doubled()


def _apply_per_group(
    groups: GroupedData, method: Callable, schema: pa.Schema
) -> DataFrame:
    # Wrap the bound method, or Spark would count ``self`` as a parameter and pass the grouping key.
    def apply(table: pa.Table) -> pa.Table:
        return method(table)

    return groups.applyInArrow(apply, from_arrow_schema(schema))


class _Shard:
    """The word hashes of a shard's documents, concatenated in key order."""

    def __init__(self, documents: pa.Table) -> None:
        self.documents = documents.sort_by("key")
        digests = [
            b"".join(map(xxhash.xxh3_128_digest, text.split()))
            for text in iter_bytes(self.documents["text"])
        ]
        self.words = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        self.sizes = np.array([len(digest) // 16 for digest in digests], np.int64)
        self.keys = np.repeat(self.documents["key"].to_numpy(), self.sizes)

    def hashes(self, lane: int, length: int) -> np.ndarray:
        """Hash each window of ``length`` words. ``lane`` selects one of two independent hashes."""
        hashes, span = self.words[:, lane], 1
        while span < length:
            step = min(span, length - span)
            mixed = hashes[:-step] * _HASH_MULTIPLIER
            mixed += hashes[step:]
            mixed ^= mixed >> np.uint64(29)
            hashes, span = mixed, span + step
        return hashes

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the positions where a ``length``-word window fits in one document."""
        return np.repeat(np.cumsum(self.sizes) - length, self.sizes) >= np.arange(
            len(self.keys)
        )


class _WindowIndex:
    """An index of a shard's distinct candidate windows, sorted by hash and therefore by bucket."""

    def __init__(
        self, shard: _Shard, candidates: np.ndarray, length: int, buckets: int
    ) -> None:
        starts = np.flatnonzero(candidates)
        hashes = shard.hashes(0, length)[starts]
        order = np.argsort(hashes)
        self.starts, hashes = starts[order], hashes[order]
        self.keys = shard.keys[self.starts]
        self.heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        bucket_ids = (hashes[self.heads] >> np.uint64(33)).astype(
            np.int64
        ) * buckets >> 31
        self.buckets, self.bucket_sizes = np.unique(bucket_ids, return_counts=True)

    def over_keys(self, aggregate: np.ufunc) -> np.ndarray:
        """Aggregate the document keys of each distinct window, e.g. to their minimum or maximum."""
        return aggregate.reduceat(self.keys, self.heads)

    def at_each_start(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct window to one value per occurrence."""
        return np.repeat(values, np.diff(self.heads, append=len(self.starts)))


class _Level:
    """One request/response round for windows of a given length.

    Intermediate levels check whether any other document contains a window. They use 32-bit
    fingerprints, since a collision only retains an extra candidate. The last level checks whether
    an earlier document contains the window.
    """

    def __init__(self, length: int, window: int, buckets: int) -> None:
        self.length = length
        self.window = window
        self.buckets = buckets
        self.is_last = length == window
        self.name_type = np.dtype(np.uint64 if self.is_last else np.uint32)

    def doubled(self) -> "_Level":
        return _Level(min(2 * self.length, self.window), self.window, self.buckets)

    def ask_about_all(self, documents: pa.Table) -> pa.Table:
        """Build lookup requests for every window in a shard."""
        shard = _Shard(documents)
        return self._ask(shard, shard.fits(self.length))

    def extend(self, documents: pa.Table, responses: pa.Table) -> pa.Table:
        """Build requests for the next level's windows whose sub-windows are all shared."""
        if not len(responses):
            return _REQUEST_SCHEMA.empty_table()
        shard = _Shard(documents)
        next_level = self.doubled()
        num_subwindows = next_level.length - self.length + 1
        has_unshared_subwindow = _rolling_any(
            ~self._repeated(shard, responses)[::-1], num_subwindows
        )[::-1]
        return next_level._ask(
            shard, ~has_unshared_subwindow & shard.fits(next_level.length)
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Respond to a bucket's requests with bitmaps of the fingerprints found in other shards."""
        payloads = requests["names"].to_pylist()
        fingerprints = np.frombuffer(b"".join(payloads), self.name_type)
        _, window_ids, shard_counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        if self.is_last:
            keys = np.frombuffer(b"".join(requests["first_keys"].to_pylist()), np.int64)
            first_keys = np.full(len(shard_counts), np.iinfo(np.int64).max)
            np.minimum.at(first_keys, window_ids, keys)
            has_remote_match = first_keys[window_ids] < keys
        else:
            has_remote_match = shard_counts[window_ids] > 1
        sizes = [len(payload) // self.name_type.itemsize for payload in payloads]
        bitmaps = [
            np.packbits(chunk).tobytes()
            for chunk in _split_by_sizes(has_remote_match, sizes)
        ]
        return pa.table(
            [*(requests[name] for name, _ in _ROUTING_FIELDS), bitmaps],
            schema=_RESPONSE_SCHEMA,
        )

    def cut(self, documents: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove the words covered by a repeated window from each document in a shard."""
        shard = _Shard(documents)
        removal_mask = _rolling_any(self._repeated(shard, responses), self.length)
        texts = iter_bytes(shard.documents["text"])
        rows = map(_remove_words, texts, _split_by_sizes(removal_mask, shard.sizes))
        result = pa.Table.from_pylist(list(rows), _RESULT_SCHEMA)
        return result.add_column(0, "doc_id", shard.documents["doc_id"])

    def _ask(self, shard: _Shard, candidates: np.ndarray) -> pa.Table:
        if not candidates.any():
            return _REQUEST_SCHEMA.empty_table()
        windows = _WindowIndex(shard, candidates, self.length, self.buckets)

        def pack_by_bucket(values: np.ndarray) -> list[bytes]:
            return [
                chunk.tobytes()
                for chunk in _split_by_sizes(values, windows.bucket_sizes)
            ]

        shard_id = shard.documents["shard"][0].as_py()
        num_requests = len(windows.buckets)
        bitmaps = [None] * num_requests
        bitmaps[shard_id % num_requests] = np.packbits(candidates).tobytes()
        fingerprints = shard.hashes(1, self.length)[
            windows.starts[windows.heads]
        ].astype(self.name_type)
        first_keys = (
            pack_by_bucket(windows.over_keys(np.minimum))
            if self.is_last
            else [None] * num_requests
        )
        columns = [
            [shard_id] * num_requests,
            windows.buckets,
            bitmaps,
            pack_by_bucket(fingerprints),
            first_keys,
        ]
        return pa.table(columns, schema=_REQUEST_SCHEMA)

    def _repeated(self, shard: _Shard, responses: pa.Table) -> np.ndarray:
        """Return a mask of the start positions of windows repeated within or across shards."""
        is_repeated = np.zeros(len(shard.keys), bool)
        if not len(responses):
            return is_repeated
        (bitmap,) = responses["candidates"].drop_null().to_pylist()
        windows = _WindowIndex(
            shard, _unpack_bitmap(bitmap, len(is_repeated)), self.length, self.buckets
        )
        match_bitmaps = responses.sort_by("bucket")["elsewhere"].to_pylist()
        has_remote_match = np.concatenate(
            list(map(_unpack_bitmap, match_bitmaps, windows.bucket_sizes))
        )
        first_keys = windows.over_keys(np.minimum)
        if self.is_last:
            has_local_match = windows.at_each_start(first_keys) < windows.keys
        else:
            has_local_match = windows.at_each_start(
                first_keys < windows.over_keys(np.maximum)
            )
        is_repeated[windows.starts] = has_local_match | windows.at_each_start(
            has_remote_match
        )
        return is_repeated


def _split_by_sizes(values: np.ndarray, sizes: Sequence[int]) -> Iterator[np.ndarray]:
    return (
        values[end - size : end]
        for size, end in zip(sizes, itertools.accumulate(sizes))
    )


def _unpack_bitmap(bitmap: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count).view(bool)


def _rolling_any(flags: np.ndarray, count: int) -> np.ndarray:
    """Return whether any flag is set in the trailing window of size ``count`` at each position."""
    positions = np.arange(len(flags))
    return positions - np.maximum.accumulate(np.where(flags, positions, -count)) < count


def _remove_words(text: bytes, removed: np.ndarray) -> dict:
    """Build a result row by removing the flagged words and their trailing whitespace."""
    spans = []
    if removed.any():
        boundaries = np.flatnonzero(np.diff(removed, prepend=False, append=False))
        data = np.frombuffer(text, np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        word_starts = np.append(
            np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text)
        )
        offsets = [0, *word_starts[boundaries].tolist(), len(text)]
        text = b"".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        spans = [
            (start, end - start) for start, end in boundaries.reshape(-1, 2).tolist()
        ]
    return {
        "text": text.decode(errors="replace"),
        "n_words": len(removed),
        "n_removed": sum(length for _, length in spans),
        "spans": spans,
    }
