"""Helpers for iterating over Arrow text batches in small slices to bound task memory."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices of about ``slice_bytes``. A longer text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(texts)]))


def iter_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_strings(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Yield each text as a string, treating null as empty. Invalid UTF-8 becomes U+FFFD."""
    return (text.decode(errors="replace") for text in iter_bytes(texts))
