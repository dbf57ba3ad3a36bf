"""Detect and remove benchmark passages in training texts, using one FM-index per shard.

Texts are indexed within their input partition, so the corpus is never shuffled and duplicates or
common passages cause no skew. Words are compared as strings, not by hash.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from viewtide.llm.batches import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
    slice_by_bytes,
)
from viewtide.llm.fm_index import FMIndex
from viewtide.llm.frames import with_struct_fields
from viewtide.llm.words import ALPHANUMERIC, Words
from viewtide.sources.workspace import materialize

_SPANS_TYPE = (
    "array<struct<first_word: long, n_words: long, start_byte: long, end_byte: long>>"
)
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, items array<string>, spans {_SPANS_TYPE}, clean_text string"
# Symbol ids within a shard: 0 is reserved by the FM-index, 1 terminates each text, and word ids start at 2.
_TEXT_END, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 2 << 20,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate ``docs`` with the n-gram overlap between their ``text`` and benchmark items (``item_id``, ``text``).

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. Every n-gram
    of ``ngram_size`` words in an item is searched for; a shorter item with at least one word is a single
    n-gram. A word is matched if it lies within any occurrence of an n-gram. These columns are added,
    overwriting any with the same name:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``contaminated``: true if at least one word and at least ``min_percent`` percent of the words match;
    - ``items``: the distinct ids of the matched items, sorted as strings;
    - ``spans``: the merged ranges of matched words;
    - ``clean_text``: the text with those spans removed.

    A benchmark larger than ``broadcast_bytes`` is searched in chunks of about that size, with the same result.

    Null and empty texts have no words and are left unchanged, and an empty benchmark matches nothing.
    Duplicate documents each keep their row, and duplicate items count once. An item with a null id still
    matches words but is omitted from ``items``. A text larger than ``shard_bytes`` gets its own shard.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text").isNotNull()
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_chunks = max(1, math.ceil(total_bytes / broadcast_bytes))
    if num_chunks > 1:
        items = materialize(items.distinct())
    result = docs.withColumns(
        {"items": array().cast("array<string>"), "spans": array().cast(_SPANS_TYPE)}
    )
    for chunk in range(num_chunks):
        chunk_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_chunks)) == chunk
        )
        result = with_struct_fields(
            materialize(result) if chunk else result,
            _match_benchmark_items(chunk_items, ngram_size, shard_bytes),
        )
    hits, words = col("n_hit"), col("n_words")
    return result.withColumns(
        {
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (hits > 0) & (100 * hits >= min_percent * words),
        }
    )


def _match_benchmark_items(
    items: DataFrame, ngram_size: int, shard_bytes: int
) -> Column:
    """Match each text against these items, merging with the row's ``items`` and ``spans`` from previous chunks."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    @arrow_udf(_CONTAMINATION_SCHEMA)
    def search(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        ngrams = _BenchmarkPhrases(broadcast_items.value, ngram_size)
        for texts, prev_items, prev_spans in batches:
            for row_slice in slice_by_bytes(texts, shard_bytes):
                yield _IndexedShard(texts[row_slice]).findings(
                    ngrams, prev_items[row_slice], prev_spans[row_slice]
                )

    # Mark as nondeterministic so Spark doesn't evaluate the UDF once for a filter and again for the projection.
    return search.asNondeterministic()("text", "items", "spans")


class _BenchmarkPhrases:
    """The n-grams of benchmark items, stored as ranges over a single word sequence."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        ngram_lengths = np.minimum(words.counts, ngram_size)
        ngram_counts = np.where(words.counts > 0, words.counts - ngram_lengths + 1, 0)
        self.words = words.spelled().dictionary_encode()
        self.ends = concat_ranges(
            lengths_to_offsets(words.counts)[:-1] + ngram_lengths, ngram_counts
        )
        self.lengths = np.repeat(ngram_lengths, ngram_counts)
        self.item_ids = np.repeat(items["item_id"].to_numpy(), ngram_counts)


class _IndexedShard:
    """A shard of texts encoded as a single symbol sequence, with its FM-index."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._words = Words(texts, ALPHANUMERIC)
        encoded = self._words.spelled().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._text_firsts = lengths_to_offsets(self._words.counts + 1)
        symbols = np.full(self._text_firsts[-1], _TEXT_END, np.int32)
        symbols[concat_ranges(self._text_firsts[:-1], self._words.counts)] = (
            encoded.indices.to_numpy() + _FIRST_WORD
        )
        self._index = FMIndex(symbols)

    def findings(
        self, ngrams: _BenchmarkPhrases, prev_items: pa.Array, prev_spans: pa.Array
    ) -> pa.StructArray:
        starts, lengths, items_by_text = self._occurrences(ngrams)
        flat_spans = prev_spans.flatten()
        prev_starts = np.repeat(
            self._text_firsts[:-1], prev_spans.value_lengths()
        ) + flat_spans.field("first_word")
        starts, ends = self._merged(
            np.append(starts, prev_starts),
            np.append(lengths, flat_spans.field("n_words")),
        )

        text_indices = self._text_at(starts)
        words = self._words
        # Each preceding text adds one terminator, so word index = symbol position - text index.
        span_structs = struct_array(
            first_word=starts - self._text_firsts[text_indices],
            n_words=ends - starts,
            start_byte=words.starts[starts - text_indices]
            - words.text_starts[text_indices],
            end_byte=words.ends[ends - 1 - text_indices]
            - words.text_starts[text_indices],
        )
        spans = list_array(
            np.bincount(text_indices, minlength=len(self._texts)), span_structs
        )
        all_items = [
            sorted(items_by_text[i].union(prev_ids))
            for i, prev_ids in enumerate(prev_items.to_pylist())
        ]
        clean_texts = {
            i: self._without(i, spans[i].as_py()) for i in set(text_indices.tolist())
        }
        return struct_array(
            n_words=words.counts,
            n_hit=np.bincount(text_indices, ends - starts, len(self._texts)).astype(
                np.int64
            ),
            items=pa.array(all_items, pa.list_(pa.string())),
            spans=spans,
            clean_text=pa.array(
                map(clean_texts.get, range(len(self._texts))), pa.binary()
            ).view(pa.string()),
        )

    def _occurrences(
        self, ngrams: _BenchmarkPhrases
    ) -> tuple[np.ndarray, np.ndarray, dict[int, set[str]]]:
        """Return the start and length of every n-gram occurrence, and the matched item ids for each text."""
        vocab_ids = (
            pc.index_in(ngrams.words.dictionary, self._vocabulary)
            .fill_null(-_FIRST_WORD)
            .to_numpy()
        )
        symbols = (vocab_ids + _FIRST_WORD)[ngrams.words.indices.to_numpy()]
        rows, counts = self._index.search(symbols, ngrams.ends, ngrams.lengths)

        # Identical n-grams have the same index rows and length. Deduplicate so each is located only once.
        items_by_ngram = defaultdict(set)
        for i in np.flatnonzero(counts):
            items_by_ngram[rows[i], counts[i], ngrams.lengths[i]].add(
                ngrams.item_ids[i]
            )
        rows, counts, lengths = (
            np.array(list(items_by_ngram), np.int64).reshape(-1, 3).T
        )
        starts = self._index.locate(concat_ranges(rows, counts))

        item_sets = [ids - {None} for ids in items_by_ngram.values()]
        items_by_text = defaultdict(set)
        for text_index, ngram_index in set(
            zip(self._text_at(starts).tolist(), parent_indices(counts).tolist())
        ):
            items_by_text[text_index] |= item_sets[ngram_index]
        return starts, np.repeat(lengths, counts), items_by_text

    def _merged(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent symbol ranges and return their starts and ends."""
        size = self._text_firsts[-1]
        coverage = np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(starts + lengths, minlength=size)
        )
        boundaries = np.flatnonzero(np.diff(coverage > 0, prepend=False))
        return boundaries[::2], boundaries[1::2]

    def _text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._text_firsts, positions, "right") - 1

    def _without(self, text_index: int, spans: list[dict]) -> bytes:
        raw_bytes = self._texts[text_index].as_buffer().to_pybytes()
        offsets = [
            0,
            *(span[field] for span in spans for field in ("start_byte", "end_byte")),
            len(raw_bytes),
        ]
        return b"".join(
            raw_bytes[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
        )
