import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_dataframe,
    random_text,
    spaced_words,
    with_conflicting_columns,
)
from viewtide.llm import lm_scoring
from viewtide.llm.hidden_markov import (
    HiddenMarkovModel,
    expected_counts,
    log10_likelihoods,
)
from viewtide.llm.jobs import language_model_scores
from viewtide.llm.lm_scoring import Training, score_with_language_model
from viewtide.session import session_settings

FAST_TRAINING_CONFIG = Training(states=4, iterations=2)


def test_likelihoods_and_expected_counts_match_brute_force():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    sequences = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2, 1, 0]]
    likelihoods = []
    counts = HiddenMarkovModel(*map(np.zeros_like, model))
    for sequence in sequences:
        path_probs = {
            path: model.initial[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * math.prod(model.emissions[emission] for emission in zip(path, sequence))
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            for table, indices in zip(
                counts, ([path[0]], pairwise(path), zip(path, sequence))
            ):
                for index in indices:
                    table[index] += prob / likelihoods[-1]
    packed = np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )
    assert log10_likelihoods(model, *packed) == pytest.approx(np.log10(likelihoods))
    assert all(
        np.allclose(actual, expected)
        for actual, expected in zip(expected_counts(model, *packed), counts)
    )


def test_word_counts_are_exact_with_broadcast_or_join(spark, without_broadcasts):
    rng = random.Random(5)
    texts = [
        f"the {random_text(rng, 8, 3)} {random_text(rng, 30, 900)}" for _ in range(90)
    ] + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(documents(spark, texts))
    is_held_out = col("doc_id") % 7 == 0
    tokenized_docs = [[*spaced_words(text), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized_docs)
        if doc_id % 7
        for token in tokens
    )
    broadcast_scores, join_scores = (
        collect_by_id(
            score_with_language_model(
                df,
                is_held_out,
                FAST_TRAINING_CONFIG._replace(common_words=common_words),
            )
        )
        for df, common_words in ((docs_df, 1 << 20), (docs_df.repartition(5), 200))
    )
    for doc_id, tokens in enumerate(tokenized_docs):
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        expected = (
            doc_id,
            doc_id % 7 == 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
        )
        assert tuple(join_scores[doc_id])[:6] == pytest.approx(expected)
        assert tuple(join_scores[doc_id]) == pytest.approx(
            tuple(broadcast_scores[doc_id])
        )
        assert -math.inf < join_scores[doc_id].score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = language_model_scores(spark, medium_dir).filter("held_out")
    log_likelihood_gain, n_tokens = held_out_df.agg(
        F.sum(col("score") - col("base_score")), F.sum("n_tokens")
    ).first()
    assert 10 ** (log_likelihood_gain / n_tokens) > 1.5


def test_model_learns_emissions_for_all_frequent_words_in_large_vocabulary(spark):
    # All words share a suffix and frequency, so their scores differ only if each has its own emission symbol.
    words = [f"w{i}ed" for i in range(70_000)]
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ] * 20
    held_out_texts = words[::70]
    is_held_out = col("doc_id") >= len(texts)
    config = FAST_TRAINING_CONFIG._replace(common_words=1_000)
    scored_rows = (
        score_with_language_model(
            documents(spark, texts + held_out_texts), is_held_out, config
        )
        .filter("held_out")
        .collect()
    )
    assert len({row.base_score for row in scored_rows}) == 1
    assert len({row.score for row in scored_rows}) == len(held_out_texts)


def test_training_on_small_files_uses_at_most_one_partition_per_core(
    spark, monkeypatch
):
    rng = random.Random(3)
    n_cores = spark.sparkContext.defaultParallelism
    docs_df = documents(spark, [random_text(rng, 30, 40) for _ in range(12 * n_cores)])
    expected = collect_by_id(
        score_with_language_model(docs_df.coalesce(1), lit(False), FAST_TRAINING_CONFIG)
    )
    original_expected_counts = lm_scoring._expected_counts
    partition_counts = []

    def spy_expected_counts(encoded_df, *args):
        partition_counts.append(encoded_df.rdd.getNumPartitions())
        return original_expected_counts(encoded_df, *args)

    monkeypatch.setattr(lm_scoring, "_expected_counts", spy_expected_counts)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        actual = collect_by_id(
            score_with_language_model(
                docs_df.repartition(3 * n_cores), lit(False), FAST_TRAINING_CONFIG
            )
        )
    assert (
        len(partition_counts) == FAST_TRAINING_CONFIG.iterations
        and max(partition_counts) <= n_cores
    )
    assert all(
        tuple(actual[doc_id]) == pytest.approx(tuple(row), rel=1e-5)
        for doc_id, row in expected.items()
    )


def test_counts_include_duplicate_rows_and_null_ids(spark):
    docs_df = create_dataframe(
        spark, [(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string"
    )
    scored_df = score_with_language_model(
        docs_df, col("doc_id") > 5, FAST_TRAINING_CONFIG
    )
    expected = {(1, False, 3, 8): 2, (None, False, 2, 8): 1}
    assert (
        collect_row_counts(scored_df, "doc_id", "held_out", "n_known", "train_tokens")
        == expected
    )


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_df = score_with_language_model(
        documents(spark, ["a b"]), lit(True), FAST_TRAINING_CONFIG
    )
    assert collect_row_counts(
        scored_df, "n_tokens", "n_known", "base_score", col("score") < 0
    ) == {(3, 0, 0.0, True): 1}
    assert (
        score_with_language_model(
            documents(spark, []), lit(False), FAST_TRAINING_CONFIG
        ).count()
        == 0
    )
