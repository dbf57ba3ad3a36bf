import random
from collections import Counter
from itertools import batched, pairwise

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_dataframe,
    random_text,
    with_conflicting_columns,
)
from viewtide.llm.inputs import resolve_tokenizer_path
from viewtide.llm.jobs import packed_sequences, training_sequences
from viewtide.llm.sequences import exact_duplicate_cluster_id, build_sequences
from viewtide.llm.stages import pack_sequences

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def collect_training_sequences(spark, data_dir, rows, **options):
    with_conflicting_columns(
        create_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    return training_sequences(spark, data_dir, **options).collect()


def test_sequences_contain_every_input_token_exactly_once(
    spark, tmp_path, without_broadcasts
):
    rng = random.Random(9)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(None))
    texts = [
        *EDGE_CASE_TEXTS,
        "an <|endoftext|> inside",
        *(random_text(rng, rng.randrange(1, 40)) for _ in range(60)),
    ]
    rows = [(doc_id, f"s{doc_id % 7}", text) for doc_id, text in enumerate(texts)]
    rows += [(100, "s", "again")] * 3 + [
        (100, "s", "another text"),
        (None, None, "no id"),
        (None, None, "nor this"),
    ]
    sequences = collect_training_sequences(
        spark, tmp_path, rows, capacity=64, per_source=2
    )

    pieces = Counter(
        (doc_id, tuple(row.token_ids[start:stop]))
        for row in sequences
        for doc_id, (start, stop) in zip(
            row.doc_ids, pairwise([*row.offsets, None]), strict=True
        )
    )
    assert pieces == Counter(
        (doc_id, piece)
        for doc_id, _, text in rows
        for piece in batched(
            tokenizer.encode(text or "", add_special_tokens=False).ids, 64
        )
    )
    assert all(row.offsets[0] == 0 and len(row.token_ids) <= 64 for row in sequences)


def test_near_duplicates_are_packed_separately_regardless_of_doc_id(spark, tmp_path):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(None))
    original = random_text(rng, 100)
    duplicate_docs = [
        (doc_id, apply_random_edits(rng, original, 1))
        for doc_id in (1, 2, 3, 4, 4, None, None)
    ]
    duplicate_docs += [(0, original), (0, original), (None, original)]
    unique_docs = [(100 + i, random_text(rng, 20)) for i in range(20)]
    rows = [
        (doc_id, f"s{i}", text)
        for i, (doc_id, text) in enumerate(duplicate_docs + unique_docs)
    ]
    sequences = collect_training_sequences(spark, tmp_path, rows)

    assert [
        sum(doc_id in dict(duplicate_docs) for doc_id in row.doc_ids)
        for row in sequences
    ] == [1] * len(duplicate_docs)
    assert Counter(
        (doc_id, *row.token_ids[start:stop])
        for row in sequences
        for doc_id, (start, stop) in zip(
            row.doc_ids, pairwise([*row.offsets, None]), strict=True
        )
    ) == Counter(
        (doc_id, *tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, _, text in rows
    )

    pieces = packed_sequences(spark, tmp_path).collect()
    assert len(pieces) == len(rows)
    assert len({row.bin_id for row in pieces if row.cluster == "0"}) == len(
        duplicate_docs
    )


def test_rejects_text_modified_after_packing(spark, tmp_path):
    original_df, modified_df = (
        create_dataframe(spark, [(1, "s", text)], DOCUMENTS_SCHEMA)
        for text in ("one two", "one")
    )
    pieces_df = pack_sequences(spark, original_df, tmp_path)
    with pytest.raises(Exception, match="piece 0 of document 1"):
        build_sequences(
            pieces_df,
            modified_df,
            exact_duplicate_cluster_id(),
            resolve_tokenizer_path(None),
        ).collect()


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert collect_training_sequences(spark, tmp_path, []) == []
