"""TF-IDF vectors of hashed character n-grams."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.llm.batches import iter_strings

# A sparse vector as (indices, values).
SparseVector = tuple[np.ndarray, np.ndarray]

_CHARACTERS_PER_SLICE = 1 << 20

# An odd multiplier with well-mixed bits: a prime near 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _build_word_character_mask() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.array([category[0] in "LM" for category in categories])


@dataclass(frozen=True)
class NgramHasher:
    """Counts n-grams of 1 to ``longest`` characters, hashed to ``bits`` bits.

    Text is lowercased, and each run of characters other than Unicode letters and marks is
    collapsed to a single space.
    """

    longest: int = 3
    bits: int = 18
    in_words: np.ndarray = field(
        default_factory=_build_word_character_mask, repr=False, compare=False
    )

    def counts(self, text: str) -> SparseVector:
        """Return the distinct n-gram hashes of the full text and their counts."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        is_word_char = self.in_words.take(code_points)
        code_points = np.where(is_word_char, code_points, ord(" "))[
            np.append(True, is_word_char[1:] | is_word_char[:-1])
        ]
        if len(code_points) <= _CHARACTERS_PER_SLICE:
            return np.unique(self._hashes(code_points), return_counts=True)
        totals = np.zeros(1 << self.bits, np.int64)
        for start in range(0, len(code_points), _CHARACTERS_PER_SLICE):
            totals += np.bincount(
                self._hashes(code_points[start:]), minlength=len(totals)
            )
        return np.flatnonzero(totals), totals[totals > 0]

    def _hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Hash the n-grams that start within the first ``_CHARACTERS_PER_SLICE`` code points."""
        code_points = code_points[: _CHARACTERS_PER_SLICE + self.longest - 1]
        ngram_hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, self.longest):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            )
        return np.concatenate(
            [hashes[:_CHARACTERS_PER_SLICE] for hashes in ngram_hashes]
        ) >> (32 - self.bits)


@dataclass(frozen=True)
class TfIdf:
    """Converts texts to L2-normalized TF-IDF vectors over a corpus's n-gram vocabulary.

    Attributes:
        hasher: the hasher used to count n-grams.
        feature_of: the feature index of each hash, or 0 if the hash is out of vocabulary.
        idf: the IDF weight of each feature. Index 0 is reserved for a bias term.
    """

    hasher: NgramHasher
    feature_of: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, hasher: NgramHasher) -> "TfIdf":
        """Fit the vocabulary and IDF weights on the full ``text`` of every document."""

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(1 << hasher.bits, np.int64)
            for batch in batches:
                for text in iter_strings(batch["text"]):
                    doc_freqs[hasher.counts(text)[0]] += 1
            seen_hashes = np.flatnonzero(doc_freqs)
            yield pa.record_batch(
                {"hash": seen_hashes, "documents": doc_freqs[seen_hashes]}
            )

        doc_freq_table = (
            texts.select("text")
            .mapInArrow(count_doc_freqs, "hash bigint, documents bigint")
            .groupBy("hash")
            .agg(F.sum("documents").alias("documents"))
            .toArrow()
            .sort_by("hash")
        )
        doc_freqs = doc_freq_table["documents"].to_numpy()
        hash_to_index = np.zeros(1 << hasher.bits, np.int32)
        hash_to_index[doc_freq_table["hash"].to_numpy()] = np.arange(
            1, len(doc_freq_table) + 1
        )
        # Every text contains the n-gram " ", so the maximum frequency is the number of documents.
        idf = 1 + np.log((1 + doc_freqs.max(initial=0)) / (1 + doc_freqs))
        return cls(hasher, hash_to_index, np.append(0.0, idf))

    def vector(self, text: str) -> SparseVector:
        """Return the normalized TF-IDF vector with sublinear TF, ignoring unknown n-grams."""
        hashes, counts = self.hasher.counts(text)
        indices = self.feature_of.take(hashes)
        in_vocabulary = indices > 0
        indices = indices[in_vocabulary]
        values = (1 + np.log(counts[in_vocabulary])) * self.idf.take(indices)
        return indices, values / (np.linalg.norm(values) or 1)
