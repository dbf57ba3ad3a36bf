"""Utilities for splitting a task's Arrow batches into size-bounded chunks and working with ragged arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
# Added to each text's size so that the byte limit also bounds the rows per chunk.
ROW_OVERHEAD_BYTES = 256


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized element gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES, limit
    )


def iter_text_chunks(
    batches: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    for texts in batches:
        for row_slice in slice_by_bytes(texts, limit):
            yield texts[row_slice]


def decoded(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``key`` into batches of about ``limit`` bytes, keeping each key in a single batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows_per_chunk = max(1, batch.num_rows * limit // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk)
            keys = chunk[key].to_numpy()
            last_key_start = int(np.searchsorted(keys, keys[-1]))
            if last_key_start or (
                buffered and buffered[-1][key][-1].as_py() != keys[-1]
            ):
                yield pa.concat_batches([*buffered, chunk.slice(0, last_key_start)])
                buffered = []
            buffered.append(chunk.slice(last_key_start))
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_array(lengths: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
