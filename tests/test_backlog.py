"""Backlog results do not depend on micro-batch size or on how rows are distributed across files."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    SiteFixture,
    write_dataset_file,
    assert_matches_sql,
    assert_table_matches_sql,
    connect,
    run_in_parallel,
    seconds,
    get_reference_sql,
)
from viewtide import StreamRun
from viewtide.plans import JOBS
from viewtide.schemas import PAGEVIEWS, TEXT_LINES, USER_CHANGES
from viewtide.streaming.backlog import UnreadFiles


@pytest.fixture(scope="module")
def results(spark, awkward_dir, tmp_path_factory, request):
    """Run each job with one file per micro-batch.

    Every file spans the log's full time range, and the directory name requires URI escaping.
    """
    data_dir = tmp_path_factory.mktemp("backlog") / "50% of é"
    conn = connect(awkward_dir)
    for dataset, num_files in ((PAGEVIEWS, 3), (TEXT_LINES, 3), (USER_CHANGES, 4)):
        for part in range(num_files):
            rows = conn.sql(
                f"FROM {dataset.name} WHERE hash(log_offset) % {num_files} = {part}"
            )
            write_dataset_file(data_dir, dataset, rows.to_arrow_table().to_pylist())

    def run_job(name):
        return JOBS[name](spark, data_dir, StreamRun(spark, max_files=1)).toArrow()

    return run_in_parallel(
        request, test_a_file_per_batch_gives_the_result_of_one_batch, run_job
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_pages_stream",
        "emit_on_window_close",
        "top_pages_per_period",
        "top_pages_two_streams",
        "top_pages_throttled",
        "top_pages_partition_clocks",
        "page_totals_changelog_stream",
        "page_viewtime_updates_stream",
        "stream_table_asof_join_stream",
        "late_data_grace_stream",
        "throttle_updates",
        "user_sessions_stream",
        "heavy_user_alerts_stream",
        "trending_pages_stream",
        "page_spike_scores_stream",
        "top_words_stream",
    ],
)
def test_a_file_per_batch_gives_the_result_of_one_batch(results, awkward_dir, name):
    assert (
        assert_table_matches_sql(
            results[name].result(), awkward_dir, get_reference_sql(name)
        )
        > 0
    )


def test_buffers_rows_only_while_unread_files_may_contain_earlier_rows(spark, tmp_path):
    site, batches = SiteFixture(tmp_path), []
    for event_times in ([1, 12, 40], [10, 20], [30, 35]):
        site.views(*[(second, "u", "p", 1) for second in event_times])
    run = StreamRun(spark, max_files=1)
    views_df = run.stream(site.data, PAGEVIEWS).selectExpr(
        "ts", "to_timestamp_ntz(ts) AS clock"
    )
    run.each_batch_in_order(
        views_df,
        lambda df, _: batches.append(sorted(seconds(r.clock) for r in df.collect())),
    )
    assert (
        batches == [[1], [10, 12, 20], [30, 35, 40]]
        and run.table("waiting_rows").read().isEmpty()
    )


def test_recovers_buffered_rows_after_failure_and_batch_size_change(
    spark, tmp_path, monkeypatch
):
    site = (
        SiteFixture(tmp_path)
        .changes()
        .views((100, "u", "p", 1), (300, "u", "p", 10))
        .views((90, "u", "p", 100))
    )
    original_least_position = UnreadFiles.least_position

    def fail_on_last_batch(self):
        return original_least_position(self) or 1 / 0

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(UnreadFiles, "least_position", fail_on_last_batch)
        JOBS["top_pages_stream"](
            spark, site.data, StreamRun(spark, site.output, max_files=1)
        )
    resumed_df = JOBS["top_pages_stream"](
        spark, site.data, StreamRun(spark, site.output)
    )
    assert (
        assert_matches_sql(resumed_df, site.data, get_reference_sql("top_pages_stream"))
        == 7
    )
