"""Executor-side operations of the Jaccard join on Arrow batches of texts and count vectors."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewtide.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    iter_text_chunks,
    rebatch_by_key,
)
from viewtide.llm.count_tree import GROUPS, CountTree, count_vectors
from viewtide.llm.words import SHINGLE_BITS, shingle_sets, to_sets

# Number of hash slots for counting shingles. Collisions affect shingle order, but never the result.
NUM_SLOTS = 1 << 22
# A shingle's frequency level is stored in the bits above its hash.
MAX_LEVEL = (1 << (63 - SHINGLE_BITS)) - 1
PAIR_COLUMNS = ["one", "other", "one_copies", "other_copies", "n_shared", "n_union"]
_SCREENED_BYTES = 1 << 20
_PAIRS_PER_BATCH = 1 << 16


class ShingleComparer(NamedTuple):
    width: int
    threshold: Fraction

    def recurring(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count shingle ``repeats`` per hash ``slot`` across the texts of each chunk."""
        for chunk in iter_text_chunks(batch["text"] for batch in batches):
            shingles = np.sort(shingle_sets(chunk, self.width).members)
            slots, repeats = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]] % NUM_SLOTS,
                return_counts=True,
            )
            yield pa.record_batch({"slot": slots.astype(np.int32), "repeats": repeats})

    def sketches(self, texts: pa.Array, frequency_levels: np.ndarray) -> pa.StructArray:
        """Return each text's shingle set ``size``, count vector (``point``) and rarest shingles (``prefix``).

        Prefix filter: for similar sets, the larger one's prefix contains one of the smaller one's first ``indexed`` shingles.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        shingles, sizes = sets = shingle_sets(texts, self.width)
        ranked = to_sets(
            frequency_levels[shingles % NUM_SLOTS].astype(np.int64) << SHINGLE_BITS
            | shingles,
            sizes,
        )
        probe_lengths = np.minimum(
            sizes * (denominator - numerator) // denominator + 1, sizes
        )
        index_lengths = np.minimum(
            sizes * (denominator - numerator) // (denominator + numerator) + 1, sizes
        )
        return struct_array(
            size=sizes,
            point=pa.array(map(bytes, count_vectors(sets)), pa.binary()),
            prefix=list_array(
                probe_lengths,
                ranked.members[
                    concat_ranges(lengths_to_offsets(sizes)[:-1], probe_lengths)
                ],
            ),
            indexed=index_lengths.astype(np.int32),
        )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep documents whose label may link to another label in the same tile, using only count vectors."""
        for batch in rebatch_by_key(batches, "tile", _SCREENED_BYTES):
            vectors = np.frombuffer(
                b"".join(batch["point"].to_pylist()), np.uint8
            ).reshape(-1, GROUPS)
            initial_groups = _group_start_indices(batch)
            tree = CountTree(
                batch["tile"].to_numpy(),
                batch["size"].to_numpy(),
                vectors,
                self.threshold,
            )
            groups = tree.connect(initial_groups)
            yield batch.select(["tile", "doc_id", "label"]).filter(
                np.isin(groups, groups[groups != initial_groups])
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link each label (``node``) to the minimum label (``root``) connected to it by similar texts in its tile."""
        return map(self._verified_links, rebatch_by_key(batches, "tile"))

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``PAIR_COLUMNS`` for each pair of similar texts in a tile. Input must be sorted by tile and label.

        A pair is skipped if its rows share a value in ``elsewhere``, which means another tile handles it.
        """
        similar_pairs = (
            pair
            for batch in rebatch_by_key(batches, "tile")
            for pair in self._measured_pairs(batch)
        )
        for pairs in batched(similar_pairs, _PAIRS_PER_BATCH):
            yield pa.record_batch(list(np.array(pairs, np.int64).T), PAIR_COLUMNS)

    def _indexed(self, batch: pa.RecordBatch) -> tuple[list[np.ndarray], CountTree]:
        chunks = [
            shingle_sets(chunk, self.width)
            for chunk in iter_text_chunks([batch["text"]])
        ]
        sets = [members for chunk in chunks for members in chunk.each()]
        sizes = np.concatenate([chunk.sizes for chunk in chunks])
        vectors = np.concatenate([count_vectors(chunk) for chunk in chunks])
        return sets, CountTree(batch["tile"].to_numpy(), sizes, vectors, self.threshold)

    def _measured_pairs(self, batch: pa.RecordBatch) -> Iterator[tuple[int, ...]]:
        sets, tree = self._indexed(batch)
        labels = batch["label"].to_pylist()
        copy_counts = batch["copies"].to_pylist()
        other_tile_markers = [
            set(markers) for markers in batch["elsewhere"].to_pylist()
        ]
        for left, right in map(sorted, tree.candidates()):
            if other_tile_markers[left].isdisjoint(other_tile_markers[right]):
                intersection_size = _intersection_size(sets[left], sets[right])
                union_size = len(sets[left]) + len(sets[right]) - intersection_size
                if (
                    self.threshold.denominator * intersection_size
                    >= self.threshold.numerator * union_size
                ):
                    yield labels[left], labels[right], copy_counts[left], copy_counts[
                        right
                    ], intersection_size, union_size

    def _verified_links(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        sets, tree = self._indexed(batch)
        groups = tree.connect(
            _group_start_indices(batch),
            lambda left, right: _intersection_size(sets[left], sets[right]),
        )
        labels = batch["label"].to_numpy()
        min_labels = labels.copy()
        np.minimum.at(min_labels, groups, labels)
        return pa.record_batch({"node": labels, "root": min_labels[groups]}).filter(
            min_labels[groups] != labels
        )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _group_start_indices(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each row's (tile, label) group. Rows must be sorted by tile and label."""
    tiles = batch["tile"].to_numpy()
    labels = batch["label"].to_numpy()
    is_group_start = np.append(
        True, (tiles[1:] != tiles[:-1]) | (labels[1:] != labels[:-1])
    )
    return np.maximum.accumulate(np.arange(len(is_group_start)) * is_group_start)
