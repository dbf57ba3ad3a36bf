"""Score texts with a hidden Markov language model trained on the corpus itself.

The hidden states emit symbols. Each word frequent enough to learn from gets a dedicated symbol. Rarer words
are bucketed into classes by suffix and share their class's probability according to their counts. The model
sent to tasks therefore grows only with the frequent words, while the full word counts stay distributed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
)

from viewtide.llm import hidden_markov
from viewtide.llm.batches import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    struct_array,
    iter_text_chunks,
)
from viewtide.llm.frames import with_struct_fields
from viewtide.llm.hidden_markov import HiddenMarkovModel
from viewtide.llm.words import Words, splitmix64_mix
from viewtide.operators.lookup import salted_lookup
from viewtide.session import session_settings
from viewtide.sources.workspace import materialize

# A token is a 64-bit word hash whose lowest bits hold the suffix class. Token 0 marks the end of a text.
_CLASSES, _END = 256, 0
_SYMBOL = np.dtype("<u4")
_COUNTED_BYTES = 16 << 20
_BLOCK_TOKENS = 1 << 18
_BATCH_ENTRIES = 1 << 16
# Each training task shuffles one row per symbol, so it should read far more tokens than there are symbols.
_TOKENS_PER_SYMBOL = 256
# Without this setting, shuffle files from every iteration accumulate until the next garbage collection.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Training(NamedTuple):
    """Training settings for the language model.

    Each iteration reads all training tokens, split into passages of ``passage_tokens`` to bound memory use.
    Every word seen at least ``min_count`` times gets a dedicated symbol, with no cap on their number.
    Counts are broadcast for those words and for any with a relative frequency above ``1 / common_words``;
    the rest are looked up with a join. ``common_words`` does not affect the scores.
    """

    states: int = 16
    iterations: int = 6
    passage_tokens: int = 256
    common_words: int = 1 << 21
    seed: int = 0
    min_count: int = 20


class _Lexicon(NamedTuple):
    """Common ``tokens`` with their ``counts`` and ``symbols``, plus each symbol's smoothed count in ``masses``."""

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray


def score_with_language_model(
    docs: DataFrame, held_out: Column, config: Training = Training()
) -> DataFrame:
    """Train on the texts that aren't ``held_out``, then score every ``text`` in full.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Returns one row
    per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities: ``base_score`` from a unigram baseline with add-one smoothing,
    and the model's ``score``. ``perplexity`` is the model's per-token perplexity.

    A null or blank text has only the end-of-text token. Rows with a null ``held_out`` are used for training.
    Duplicate rows are each counted and scored, ids may be null, and other columns are ignored. With no training
    texts, every token is unknown and the untrained model is used. Ties in word count are broken by hash.
    """
    texts = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    vocabulary = materialize(_count_token_frequencies(texts.where(~col("held_out"))))
    lexicon, total_tokens, vocab_size = _build_lexicon(
        vocabulary, config.common_words, config.min_count
    )
    encoded = with_struct_fields(texts, _encode_texts(texts, lexicon)).drop("text")
    encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))
    num_partitions = max(
        total_tokens // (_TOKENS_PER_SYMBOL * len(lexicon.masses)),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    train_df = encoded.where(~col("held_out")).coalesce(num_partitions)
    model = _baum_welch(train_df, lexicon.masses / lexicon.masses.sum(), config)

    @arrow_udf("double")
    def log_likelihood(sequences: pa.Array) -> pa.Array:
        return pa.array(
            hidden_markov.log10_likelihoods(model, *_unpack_sequences(sequences))
        )

    rare = salted_lookup(
        encoded.select("row", explode("rare").alias("token")),
        vocabulary,
        "token",
        "row",
    )
    rare = rare.dropna().groupBy("row")
    rare = rare.agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
    )
    scored = (
        encoded.withColumn("likelihood", log_likelihood("symbols"))
        .drop("symbols", "rare")
        .join(rare, "row", "left")
    )
    log_counts = col("common_log_counts") + coalesce("rare_log_counts", lit(0.0))
    score = col("likelihood") + log_counts - col("log_masses")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("common_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_counts - col("n_tokens") * log10(lit(total_tokens + vocab_size + 1))
        ).alias("base_score"),
        score.alias("score"),
        F.pow(lit(10.0), -score / col("n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    words = Words(texts)
    last_byte = words.data[words.ends - 1]
    second_last_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    classes = splitmix64_mix(
        second_last_byte.astype(np.uint64) << np.uint64(8) | last_byte
    ) % np.uint64(_CLASSES)
    tokens = (words.hashes() & ~np.uint64(_CLASSES - 1) | classes).view(np.int64)
    return (
        np.insert(tokens, lengths_to_offsets(words.counts)[1:], _END),
        words.counts + 1,
    )


def _count_token_frequencies(texts: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in iter_text_chunks(
            (batch["text"] for batch in batches), _COUNTED_BYTES
        ):
            tokens = np.concatenate(
                [_tokenize(chunk)[0] for chunk in iter_text_chunks([text_batch])]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_lexicon(
    vocabulary: DataFrame, common_words: int, min_count: int
) -> tuple[_Lexicon, int, int]:
    """Return the lexicon along with the total and distinct training token counts."""
    by_class = vocabulary.groupBy(pmod("token", lit(_CLASSES))).agg(
        F.sum("count"), count("*")
    )
    classes, class_totals, class_sizes = (
        np.array(by_class.collect(), np.int64).reshape(-1, 3).T
    )
    common = vocabulary.where(
        col("count") >= min(int(class_totals.sum()) // common_words + 1, min_count)
    ).toArrow()
    common = common.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = common["token"].to_numpy()
    counts = common["count"].to_numpy()
    num_dedicated = int((counts >= min_count).sum())

    # Apply add-one smoothing, reserving a count of one in each class for an unseen word.
    symbols = tokens % _CLASSES
    masses = np.append(np.ones(_CLASSES, np.int64), counts[:num_dedicated] + 1)
    masses[classes] += class_totals + class_sizes
    np.subtract.at(masses, symbols[:num_dedicated], counts[:num_dedicated] + 1)
    symbols[:num_dedicated] = _CLASSES + np.arange(num_dedicated)
    return (
        _Lexicon(tokens, counts, symbols.astype(_SYMBOL), masses),
        int(class_totals.sum()),
        int(class_sizes.sum()),
    )


def _encode_texts(texts: DataFrame, lexicon: _Lexicon) -> Column:
    """Encode each text as a struct of its ``symbols``, common-token score terms, and ``rare`` tokens to look up."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(tuple(lexicon))

    @arrow_udf(
        "symbols binary, rare array<long>, n_tokens long, common_known long, "
        "common_log_counts double, log_masses double"
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_lexicon = _Lexicon(*broadcast_lexicon.value)
        token_index = pd.Index(local_lexicon.tokens)
        log_masses = np.log10(local_lexicon.masses)
        log_counts = np.append(np.log10(local_lexicon.counts + 1), 0.0)
        for chunk in iter_text_chunks(batches):
            tokens, lengths = _tokenize(chunk)
            lexicon_indices = token_index.get_indexer(tokens)
            offsets = lengths_to_offsets(lengths)
            common = np.flatnonzero(lexicon_indices >= 0)
            rare = np.flatnonzero(lexicon_indices < 0)
            symbols = (tokens & (_CLASSES - 1)).astype(_SYMBOL)
            symbols[common] = local_lexicon.symbols[lexicon_indices[common]]
            rare_counts = np.diff(np.searchsorted(rare, offsets))
            yield struct_array(
                symbols=pa.array(
                    map(bytes, np.split(symbols, offsets[1:-1])), pa.binary()
                ),
                rare=list_array(rare_counts, tokens[rare]),
                n_tokens=lengths,
                common_known=lengths - rare_counts,
                common_log_counts=np.add.reduceat(
                    log_counts[lexicon_indices], offsets[:-1]
                ),
                log_masses=np.add.reduceat(log_masses[symbols], offsets[:-1]),
            )

    return encode("text")


def _baum_welch(
    encoded: DataFrame, background: np.ndarray, config: Training
) -> HiddenMarkovModel:
    model = hidden_markov.initialize_model(background, config.states, config.seed)
    for _ in range(config.iterations):
        model = hidden_markov.estimate_parameters(
            _expected_counts(encoded, model, config.passage_tokens), background
        )
    return model


def _expected_counts(
    encoded: DataFrame, model: HiddenMarkovModel, passage_tokens: int
) -> HiddenMarkovModel:
    """Run the E-step: accumulate one expected-count matrix per partition, then sum them by row in a shuffle.

    Counts are accumulated in double precision and transferred in single precision.
    """
    spark = encoded.sparkSession
    state_cols = [f"state_{state}" for state in range(len(model.initial))]
    num_entries = 1 + len(state_cols) + model.emissions.shape[1]
    broadcast_model = spark.sparkContext.broadcast(
        model._replace(emissions=model.emissions.astype(np.float32, order="F"))
    )

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        totals = np.zeros((num_entries, len(state_cols)))
        chain_counts, emission_counts = np.split(totals, [1 + len(state_cols)])
        for batch in batches:
            symbols, lengths = _unpack_sequences(batch["symbols"])
            passage_lengths = _passage_lengths(lengths, passage_tokens)
            offsets = lengths_to_offsets(passage_lengths)
            for block in slice_by_weight(passage_lengths, _BLOCK_TOKENS):
                # Restrict the model to this block's symbols so the cost doesn't grow with the vocabulary.
                codes, unique_symbols = pd.factorize(
                    symbols[offsets[block.start] : offsets[block.stop]]
                )
                block_model = local_model._replace(
                    emissions=local_model.emissions[:, unique_symbols]
                )
                block_counts = hidden_markov.expected_counts(
                    block_model, codes, passage_lengths[block]
                )
                chain_counts += np.column_stack(
                    [block_counts.initial, block_counts.transitions]
                ).T
                emission_counts[unique_symbols] += block_counts.emissions.T
        nonzero_entries = np.flatnonzero(totals.any(axis=1))
        for entries in np.array_split(
            nonzero_entries, len(nonzero_entries) // _BATCH_ENTRIES + 1
        ):
            yield pa.record_batch(
                [entries, *totals[entries].T.astype(np.float32, order="C")],
                ["entry", *state_cols],
            )

    schema = ", ".join(["entry long", *(f"{state} float" for state in state_cols)])
    partial_counts = encoded.select("symbols").mapInArrow(accumulate_counts, schema)
    with session_settings(spark, _FREE_SHUFFLES):
        summed = (
            partial_counts.groupBy("entry")
            .agg(*(F.sum(state).cast("float") for state in state_cols))
            .toArrow()
        )
    broadcast_model.destroy()
    counts = np.zeros((len(state_cols), num_entries))
    counts[:, summed["entry"].to_numpy()] = [
        column.to_numpy() for column in summed.columns[1:]
    ]
    initial, transitions, emissions = np.split(counts, [1, 1 + len(state_cols)], axis=1)
    return HiddenMarkovModel(initial[:, 0], transitions, emissions)


def _passage_lengths(lengths: np.ndarray, limit: int) -> np.ndarray:
    """Return the passage lengths that result from splitting each sequence every ``limit`` symbols."""
    passage_counts = -(-lengths // limit)
    sequence_indices = parent_indices(passage_counts)
    passage_starts = (
        np.arange(len(sequence_indices))
        - lengths_to_offsets(passage_counts)[sequence_indices]
    ) * limit
    return np.minimum(lengths[sequence_indices] - passage_starts, limit)


def _unpack_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(b"".join(sequences.to_pylist()), _SYMBOL)
    return (
        symbols,
        pc.binary_length(sequences).to_numpy().astype(np.int64) // symbols.itemsize,
    )
