"""Run the jobs on the sample tables and compare the output with reference SQL or the tokenizer."""

import html
import re

import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_matches_sql, run_query, collect_row_counts
from viewtide import Table
from viewtide.cli import main
from viewtide.llm import jobs, jobs_sql
from viewtide.llm.inputs import resolve_tokenizer_path


@pytest.mark.parametrize(
    "job, statement, unstated",
    [
        (jobs.license_scan, jobs_sql.LICENSE_NAME_POSITIONS, ["labels", "score"]),
        (jobs.benchmark_contamination, jobs_sql.BENCHMARK_CONTAMINATION, []),
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES, []),
        (jobs.boilerplate_free_texts, jobs_sql.BOILERPLATE_FREE_TEXTS, []),
    ],
    ids=["licenses", "contamination", "near_duplicates", "boilerplate"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement, unstated):
    assert (
        assert_matches_sql(
            job(spark, medium_dir).drop(*unstated), medium_dir, statement
        )
        > 0
    )


def test_page_texts_match_article_content(spark, medium_dir):
    expected = {}
    for page_id, page_html in run_query(medium_dir, "SELECT page_id, html FROM pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected[page_id] = "\n".join(filter(None, texts))
    assert (
        dict(jobs.page_texts(spark, medium_dir).select("page_id", "text").collect())
        == expected
    )


def test_token_counts_and_packed_totals_match_tokenizer(spark, small_dir, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(None))
    texts = dict(run_query(small_dir, "SELECT doc_id, text FROM documents"))
    expected_counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    main(
        [
            "token_counts",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--limit",
            "500",
        ],
        jobs.JOBS,
    )
    assert collect_row_counts(
        Table(spark, tmp_path / "token_counts").read().drop("fitting_chars")
    ) == {
        (doc_id, len(texts[doc_id].encode()), count, count > 500): 1
        for doc_id, count in expected_counts.items()
    }
    assert (
        dict(
            jobs.packed_sequences(spark, small_dir)
            .groupBy("doc_id")
            .sum("n_tokens")
            .collect()
        )
        == expected_counts
    )
