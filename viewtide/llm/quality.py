"""Score text quality with k-nearest neighbours in a latent semantic analysis (LSA) space.

The model is a bounded set of labelled vectors. It is broadcast, and each text is compared with all of
them within its input partition, so scoring needs no shuffle.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from viewtide.llm.batches import list_array, parent_indices, iter_text_chunks
from viewtide.llm.frames import bounded_sample
from viewtide.llm.words import Words, splitmix64_mix, to_sets
from viewtide.sources.workspace import materialize

# Character classes for word shape features; all other ASCII characters are class 0.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(128)
    ]
    + [_NUM_CHAR_CLASSES - 1] * 128
)
_WORD_TERMS = 512
_LENGTH_TERMS = 24
_REPETITION_TERMS = 3
NUM_TERMS = _WORD_TERMS + _NUM_CHAR_CLASSES**3 + _LENGTH_TERMS + _REPETITION_TERMS
# Number of cells per block of the text-by-example cosine similarity matrix.
_BLOCK_CELLS = 1 << 19
_TIE_TOLERANCE = 1e-9


class NeighbourModel(NamedTuple):
    """``projection`` maps term weights to the latent space; ``examples`` are unit vectors in it with ``labels``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 5000,
    dimensions: int = 64,
) -> NeighbourModel:
    """Fit an LSA projection on at most ``max_examples`` labelled texts and embed them.

    ``labels`` maps each ``doc_id`` to a value from 0 to 1 in ``label_col``. Examples are sampled by id hash.
    Null ids, null labels and labels whose text is missing or has no words are ignored. If an id has
    multiple labels they are averaged; if it has multiple texts, the lexicographically greatest is used.
    """
    doc_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(doc_labels, max_examples, "doc_id")), "doc_id"
    )
    examples = sampled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

    @arrow_udf("array<int>")
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield list_array(
                np.full(len(texts), NUM_TERMS),
                term_counts(texts).astype(np.int32).ravel(),
            )

    table = (
        examples.select("doc_id", "label", count_terms("text").alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    counts = (
        table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_TERMS)
    )
    has_words = counts.any(axis=1)
    return _fit_lsa_model(
        counts[has_words], table["label"].to_numpy()[has_words], dimensions
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, num_neighbours: int = 15
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, and ``predicted``, which is 1 if the score is at least 0.5.

    The score is the mean label of the ``num_neighbours`` nearest examples, weighted by cosine similarity.
    Examples tied with the last neighbour are included. A null, empty or blank text scores 0. Any other text
    with no similar example gets the mean label, or 0.5 if the model has no examples. Only the text column
    is read, all rows are preserved, and existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        projection, examples, labels = broadcast_model.value
        for texts in iter_text_chunks(batches):
            counts = term_counts(texts)
            scores = predict_knn(
                _normalize_rows(np.sqrt(counts) @ projection),
                examples,
                labels,
                num_neighbours,
            )
            yield pa.array(np.where(counts.any(axis=1), scores, 0.0))

    # Mark the UDF nondeterministic so Spark doesn't evaluate it once for a downstream filter and again for the column.
    scored = docs.withColumn("score", score.asNondeterministic()("text"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return one row of term counts per text: hashed words, word shapes, word lengths and repetition features."""
    words = Words(texts, lower=False)
    text_indices = parent_indices(words.counts)
    hashes = words.hashes()
    lengths = words.ends - words.starts

    def count_per_text(terms: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            text_indices * num_bins + terms, minlength=len(texts) * num_bins
        ).reshape(-1, num_bins)

    shapes = 0
    for positions in (words.starts, words.starts + (lengths - 1) // 2, words.ends - 1):
        shapes = shapes * _NUM_CHAR_CLASSES + _BYTE_TO_CHAR_CLASS[words.data[positions]]
    prev_hashes = np.where(
        np.diff(text_indices, prepend=-1) == 0, np.roll(hashes, 1), np.uint64(0)
    )
    consecutive_repeats = np.bincount(
        text_indices[hashes == prev_hashes], minlength=len(texts)
    )
    distinct_bigrams = to_sets(splitmix64_mix(prev_hashes) + hashes, words.counts).sizes
    return np.column_stack(
        [
            count_per_text(
                (hashes % np.uint64(_WORD_TERMS)).view(np.int64), _WORD_TERMS
            ),
            count_per_text(shapes, _NUM_CHAR_CLASSES**3),
            count_per_text(np.minimum(lengths, _LENGTH_TERMS) - 1, _LENGTH_TERMS),
            consecutive_repeats,
            distinct_bigrams,
            words.counts - distinct_bigrams,
        ]
    )


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each unit vector's neighbours, using exact blockwise search."""
    if not len(labels):
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), labels.mean())
    kth = max(len(labels) - num_neighbours, 0)
    block_size = max(_BLOCK_CELLS // len(labels), 1)
    for start in range(0, len(vectors), block_size):
        similarities = vectors[start : start + block_size] @ examples.T
        cutoff = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        similarities *= similarities >= cutoff[:, None]
        weight_sums = similarities.sum(axis=1)
        np.divide(
            similarities @ labels,
            weight_sums,
            out=scores[start : start + block_size],
            where=weight_sums > 0,
        )
    return scores.clip(0, 1)


def _fit_lsa_model(
    counts: np.ndarray, labels: np.ndarray, dimensions: int
) -> NeighbourModel:
    """Fit a truncated SVD on the examples' TF-IDF matrix, using square-root term frequencies."""
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = _normalize_rows(np.sqrt(counts) * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    basis = eigenvectors[:, eigenvalues > _TIE_TOLERANCE][:, -dimensions:]
    return NeighbourModel(idf[:, None] * basis, _normalize_rows(tfidf @ basis), labels)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
