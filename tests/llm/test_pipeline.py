import random

import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    create_dataframe,
    random_text,
    with_conflicting_columns,
)
from viewtide.llm.stages import run_stages

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "w1 w2 w3 w4 w5 w6"


def write_corpus(spark, data_dir, docs, labels, benchmark_items):
    with_conflicting_columns(
        create_dataframe(spark, docs, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_dataframe(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(7)
    benchmark_text = random_text(rng, 20)
    clean_texts = {doc_id: random_text(rng, 150) for doc_id in range(80)}
    spam_texts = {doc_id: "SPAM!! " * doc_id for doc_id in range(100, 140)}
    texts = (
        clean_texts
        | spam_texts
        | {doc_id: f"{clean_texts[doc_id]}\n{FOOTER}" for doc_id in range(0, 80, 2)}
    )
    texts |= {
        200: FOOTER,
        201: clean_texts[0],
        202: apply_random_edits(rng, clean_texts[1], 1),
        203: f"{random_text(rng, 100)} {benchmark_text}",
    }
    texts[204] = f"{(clean_prefix := random_text(rng, 500))} {benchmark_text}"
    docs = [
        (doc_id, text, "en", f"s{doc_id % 4}", len(text))
        for doc_id, text in texts.items()
    ]
    write_corpus(
        spark,
        tmp_path,
        docs,
        [(doc_id, int(doc_id in clean_texts)) for doc_id in clean_texts | spam_texts],
        [(1, benchmark_text)],
    )

    packed_df = corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    *filter_outputs, _ = (
        collect_by_id(spark.read.parquet(str(path)))
        for path in sorted((tmp_path / "out").iterdir())
    )
    dropped_ids = [
        sorted(before.keys() - after.keys())
        for before, after in zip([texts, *filter_outputs], filter_outputs)
    ]
    assert dropped_ids == [list(spam_texts), [200], [201, 202], [203]]
    expected_texts = clean_texts | {204: f"{clean_prefix} "}
    assert {
        doc_id: (row.text, row.n_chars) for doc_id, row in filter_outputs[-1].items()
    } == {doc_id: (text, len(text)) for doc_id, text in expected_texts.items()}
    assert collect_by_id(packed_df).keys() == expected_texts.keys()


def test_keeps_one_intact_copy_of_heavily_duplicated_document(spark, tmp_path):
    rng = random.Random(8)
    distinct_texts = [
        f"{random_text(rng, 40)}\n{random_text(rng, 40)}" for _ in range(60)
    ]
    texts = [f"{text}\n{FOOTER}" for text in distinct_texts + distinct_texts[:1] * 30]
    docs = [(doc_id, text, "en", "s", len(text)) for doc_id, text in enumerate(texts)]
    write_corpus(spark, tmp_path, docs, [(doc_id, 1) for doc_id in range(60)], [])

    deduplicated_df = run_stages(spark, corpus_pipeline.STAGES[:3], tmp_path)
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduplicated_df).items()
    } == dict(enumerate(distinct_texts))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    docs = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs += [(50, "twice the same", "en", "s", 14)] * 2 + [
        (None, "no id", "en", "s", 5),
        (None,) * 5,
    ]
    write_corpus(
        spark,
        tmp_path,
        docs,
        [(50, 1), (50, 1), (None, 0), (4, None)],
        [(None, None), (1, "one")],
    )
    input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    result_df = stage(spark, input_df, tmp_path)
    expected_dropped_ids = {
        "quality_classifier": [0, 1, 2, None],
        "ngram_jaccard_join": [5, 50],
        "benchmark_decontamination": [4, 5],
    }.get(name, [])
    assert collect_row_counts(input_df, "doc_id") - collect_row_counts(
        result_df, "doc_id"
    ) == {(doc_id,): 1 for doc_id in expected_dropped_ids}
    if name != "best_fit_packing":
        assert result_df.dtypes == input_df.dtypes and not collect_row_counts(
            result_df
        ) - collect_row_counts(input_df)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    write_corpus(spark, tmp_path, [(1, "", "en", "s", 0)], [], [])
    started_stages, output_dir = [], tmp_path / "out"

    def make_append_stage(name, suffix):
        def stage(spark, docs_df, data_dir):
            started_stages.append(name)
            return docs_df.withColumn("text", concat("text", suffix))

        return name, stage

    stages = [make_append_stage(name, lit(name)) for name in "abc"]
    with pytest.raises(Exception, match="made-up failure"):
        run_stages(
            spark,
            [
                stages[0],
                make_append_stage("b", raise_error("made-up failure")),
                stages[2],
            ],
            tmp_path,
            output_dir,
        )
    with pytest.raises(FileExistsError):
        run_stages(spark, stages, tmp_path, output_dir)
    for _ in range(2):
        assert collect_row_counts(
            run_stages(spark, stages, tmp_path, output_dir, resume=True), "text"
        ) == {("abc",): 1}
    assert started_stages == ["a", "b", "b", "c"]
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "1-a",
        "2-b",
        "2-b.2",
        "3-c",
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, tmp_path).count() == 0
