import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_dataframe,
    random_text,
    with_conflicting_columns,
)
from viewtide.llm.inputs import in_fold, read_table
from viewtide.llm.jobs import quality_scores
from viewtide.llm.quality import fit_quality_model, score_quality, predict_knn

LABELS_SCHEMA = "doc_id long, quality int"


def test_knn_matches_brute_force_cosine_ranking():
    rng = np.random.default_rng(0)
    query_vectors, train_vectors = (
        matrix / np.linalg.norm(matrix, axis=1)[:, None]
        for matrix in rng.normal(size=(2, 900, 6))
    )
    labels = rng.integers(2, size=900).astype(float)
    similarities = query_vectors @ train_vectors.T
    expected = [
        np.average(labels[np.argsort(row)[-5:]], weights=np.sort(row)[-5:])
        for row in similarities
    ]
    assert predict_knn(query_vectors, train_vectors, labels, 5) == pytest.approx(
        expected
    )


def test_knn_includes_ties_and_falls_back_to_mean_label():
    train_vectors = np.array([[1.0, 0], [1, 0], [1, 0], [0.6, 0.8]])
    labels = np.array([1.0, 0, 0, 0])
    assert predict_knn(
        np.array([[1.0, 0], [-1, 0]]), train_vectors, labels, 1
    ) == pytest.approx([1 / 3, 1 / 4])


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = read_table(spark, medium_dir, "labels")
    scored_df = quality_scores(spark, medium_dir)
    confusion_matrix = collect_row_counts(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    assert (
        confusion_matrix[0, 0] > 10 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 50 * confusion_matrix[1, 0]
    )

    flipped_label = when(in_fold(1, 3), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, medium_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    comparison_cols = ("doc_id", F.round("score", 6))
    assert collect_row_counts(
        quality_scores(spark, tmp_path), *comparison_cols
    ) == collect_row_counts(scored_df, *comparison_cols)


def test_edge_case_texts_and_labels_produce_valid_scores(spark):
    rng = random.Random(3)
    texts = [
        random_text(rng, 80) if doc_id % 2 else f"BUY{doc_id}!! " * 80
        for doc_id in range(100)
    ] + EDGE_CASE_TEXTS
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(80)] * 2 + [
        (None, 1),
        (81, None),
        (100, 1),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    model = fit_quality_model(
        docs_df.union(docs_df),
        with_conflicting_columns(create_dataframe(spark, label_rows, LABELS_SCHEMA)),
        max_examples=60,
    )
    assert 59 <= len(model.labels) <= 60
    scored_df = score_quality(docs_df.union(docs_df), model)
    actual = collect_by_id(scored_df)
    assert [actual[doc_id].predicted for doc_id in range(100)] == [0, 1] * 50
    assert [actual[doc_id].score for doc_id in (100, 101, 102)] == [0, 0, 0]
    assert scored_df.filter(
        "score BETWEEN 0 AND 1 AND label = 'mine'"
    ).count() == 2 * len(texts)


def test_model_without_training_examples_accepts_nonblank_text(spark):
    model = fit_quality_model(
        documents(spark, []), create_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert collect_row_counts(
        score_quality(documents(spark, ["a text"]), model), "score", "predicted"
    ) == {(0.5, 1): 1}
    assert score_quality(documents(spark, []), model).collect() == []
