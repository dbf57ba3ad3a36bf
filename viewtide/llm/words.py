"""Vectorized word splitting and word and shingle hashing, without creating a Python object per word."""

from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtide.llm.batches import lengths_to_offsets, concat_ranges, iter_text_chunks

# Lookup tables for two definitions of a word: 1 marks the UTF-8 bytes that can be part of a word.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

SHINGLE_BITS = 58
# Text chunk size that keeps the intermediate arrays in the CPU cache.
_RUN_BYTES = 3 << 17
_LANE_BYTES, _VECTORIZED_BYTES = 8, 48
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words in a batch of texts, stored as byte ranges from ``starts`` to ``ends`` in ``data``.

    Text ``i`` begins at byte ``text_starts[i]`` and has ``counts[i]`` words. A null text has no words.
    Lowercasing affects only A-Z.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = True
    ):
        texts = texts.cast(pa.large_string()).fill_null("")
        # Pad with spaces to separate the texts and keep a full-lane read of the last word in bounds.
        left_pad, right_pad, separator = (
            pa.scalar(" " * size, pa.large_string()) for size in (1, _LANE_BYTES, 0)
        )
        padded = pc.binary_join_element_wise(left_pad, texts, right_pad, separator)
        offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        raw = bytes((padded.buffers()[2] or b"")[: offsets[-1]])
        # Avoid Arrow's ``ascii_lower``, which corrupts sliced arrays in version 23.
        self.data = np.frombuffer(raw.lower() if lower else raw, np.uint8)
        is_word_byte = np.frombuffer(raw.translate(word_bytes), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.text_starts = offsets[:-1] + 1
        self.counts = np.diff(np.searchsorted(self.starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self) -> pa.LargeBinaryArray:
        if not len(self):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        if not len(self):
            return np.zeros(0, np.uint64)
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * _ODD_MULTIPLIER
        pending = slice(None)
        for offset in range(0, _VECTORIZED_BYTES, _LANE_BYTES):
            mask = _LANE_MASKS[np.minimum(lengths[pending] - offset, _LANE_BYTES)]
            hashes[pending] = splitmix64_mix(
                hashes[pending] ^ (lanes[self.starts[pending] + offset] & mask)
            )
            pending = np.flatnonzero(lengths > offset + _LANE_BYTES)
        for index in pending:
            word = self.data[self.starts[index] : self.ends[index]]
            hashes[index] = int.from_bytes(blake2b(word, digest_size=8).digest())
        return hashes


class IntegerSets(NamedTuple):
    """One sorted integer set per text, concatenated in ``members``; set ``i`` has ``sizes[i]`` elements."""

    members: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        return [
            self.members[start:stop]
            for start, stop in pairwise(lengths_to_offsets(self.sizes).tolist())
        ]


def to_sets(values: np.ndarray, lengths: np.ndarray) -> IntegerSets:
    """Sort each segment of ``values`` in place and return the deduplicated segments."""
    offsets = lengths_to_offsets(lengths)
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return IntegerSets(
        values[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))
    )


def shingle_sets(texts: pa.Array, width: int) -> IntegerSets:
    """Hash each text's distinct ``width``-word shingles. A shorter text with at least one word is a single shingle."""
    chunks = list(iter_text_chunks([texts], _RUN_BYTES)) or [texts]
    return IntegerSets(
        *map(np.concatenate, zip(*(_shingle_sets(chunk, width) for chunk in chunks)))
    )


def _shingle_sets(texts: pa.Array, width: int) -> IntegerSets:
    words = Words(texts)
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    lengths = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = splitmix64_mix(
        rolling_hashes[concat_ranges(offsets[:-1], lengths)]
    ) >> np.uint64(64 - SHINGLE_BITS)
    return to_sets(shingles.view(np.int64), lengths)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
