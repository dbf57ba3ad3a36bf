"""Check that every job with a reference SQL query returns exactly the same result as that query."""

import pytest

from tests.helpers import (
    LARGE_INPUT_SETTINGS,
    assert_table_matches_sql,
    run_in_parallel,
    get_reference_sql,
)
from viewtide import StreamRun
from viewtide.plans import JOBS
from viewtide.session import session_settings

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
# These jobs update previously emitted results, so their input is split into several batches.
UPDATING_JOBS = {
    "gender_counts_stream",
    "late_data_grace_stream",
    "page_totals_changelog_stream",
    "stream_to_table",
    "top_pages_live_upsert",
    "top_pages_partition_clocks",
    "user_table_stream",
    "word_count_stream",
}


def get_job_result(name, spark, data_dir):
    options = {"run": StreamRun(spark, deliveries=3)} if name in UPDATING_JOBS else {}
    return JOBS[name](spark, data_dir, **options).toArrow()


@pytest.fixture(scope="module")
def sample_results(spark, small_dir, request):
    return run_in_parallel(
        request,
        test_on_the_sample_logs,
        lambda name: get_job_result(name, spark, small_dir),
    )


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir, request):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        return run_in_parallel(
            request,
            test_on_awkward_logs,
            lambda name: get_job_result(name, spark, awkward_dir),
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_the_sample_logs(sample_results, small_dir, name):
    assert_table_matches_sql(
        sample_results[name].result(), small_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_awkward_logs(awkward_results, awkward_dir, name):
    assert (
        assert_table_matches_sql(
            awkward_results[name].result(), awkward_dir, get_reference_sql(name)
        )
        > 0
    )
