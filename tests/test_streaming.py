"""Tests for behavior across micro-batches: restarts, retries, late data and state eviction."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.helpers import (
    SiteFixture,
    write_dataset_file,
    assert_matches_sql,
    assert_table_matches_sql,
    at,
    connect,
    run_in_parallel,
    seconds,
    get_reference_sql,
    collect_row_counts,
)
from viewtide import StreamRun, Table, Windows
from viewtide.plans import JOBS
from viewtide.plans.activity import user_sessions_stream
from viewtide.plans.ranking_streams import (
    emit_on_window_close,
    top_pages_stream,
    top_pages_throttled,
)
from viewtide.plans.users import gender_counts_stream
from viewtide.plans.view_log import (
    drop_repeated_views_stream,
    sink_keyed_stream,
    throttle_updates,
)
from viewtide.schemas import PAGEVIEWS, TEXT_LINES, USER_CHANGES
from viewtide.sources import tables
from viewtide.streaming.upserts import maintain_rankings_from_totals

# Each input batch ends mid-burst, so windows, sessions and timers are left open.
BATCH_END_TIMES = ["2024-10-27 00:20:45", "2024-10-27 00:51:31", "infinity"]


def write_batches_in_time_order(source_dir, target_dir, datasets):
    conn, start = connect(source_dir), "-infinity"
    for end in BATCH_END_TIMES:
        for dataset in datasets:
            rows = conn.sql(
                f"FROM {dataset.name} WHERE ts > '{start}' AND ts <= '{end}'"
            ).to_arrow_table()
            write_dataset_file(target_dir, dataset, rows.to_pylist())
        start = end
        yield


@pytest.fixture(scope="module")
def resumed_results(spark, awkward_dir, tmp_path_factory, request):
    """Return each job's result after one run per input batch and a final run with no new input."""

    def run_job(name):
        data_dir = tmp_path_factory.mktemp(name)
        streamed_datasets = [PAGEVIEWS, TEXT_LINES]
        if name == "top_pages_two_streams":
            streamed_datasets.append(USER_CHANGES)
        else:
            list(write_batches_in_time_order(awkward_dir, data_dir, [USER_CHANGES]))
        for _ in write_batches_in_time_order(awkward_dir, data_dir, streamed_datasets):
            JOBS[name](spark, data_dir, StreamRun(spark, data_dir / "run"))
        return JOBS[name](spark, data_dir, StreamRun(spark, data_dir / "run")).toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "COMPACT_AFTER", 2)
        return run_in_parallel(
            request, test_stopping_and_resuming_gives_the_result_of_one_run, run_job
        )


@pytest.mark.parametrize(
    "name",
    [
        "top_pages_stream",
        "top_pages_per_period",
        "top_pages_two_streams",
        "page_viewtime_updates_stream",
        "top_pages_throttled",
        "scan_event_stream",
        "stream_table_left_join",
        "invalid_view_quarantine",
        "throttle_updates",
        "user_sessions_stream",
        "heavy_user_alerts_stream",
        "trending_pages_stream",
        "page_spike_scores_stream",
        "top_words_stream",
    ],
)
def test_stopping_and_resuming_gives_the_result_of_one_run(
    resumed_results, awkward_dir, name
):
    assert_table_matches_sql(
        resumed_results[name].result(), awkward_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("top_pages_stream", "top_pages"),
        ("top_pages_live_upsert", "audience"),
        ("gender_counts_stream", "members"),
        ("page_spike_scores_stream", "scores"),
        ("drop_repeated_views_stream", "distinct_views"),
    ],
)
def test_retry_is_idempotent_when_batch_fails_after_write(
    spark, tmp_path, monkeypatch, name, table
):
    site = (
        SiteFixture(tmp_path)
        .changes(("u", 0, "F"))
        .views((1, "u", "p", 1), (70, "u", "p", 10))
    )
    JOBS[name](spark, site.data, StreamRun(spark, site.output))
    site.changes(("v", 0, "F")).views((75, "v", "p", 100), (200, "u", "p", 1_000))
    original_append = Table.append

    def append_then_fail(self, *args, **kwargs):
        original_append(self, *args, **kwargs)
        if self.path.endswith(table):
            raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(Table, "append", append_then_fail)
        JOBS[name](spark, site.data, StreamRun(spark, site.output))
    assert_matches_sql(
        JOBS[name](spark, site.data, StreamRun(spark, site.output)),
        site.data,
        get_reference_sql(name),
    )


@pytest.mark.parametrize(
    "grace, totals",
    [
        (0, [1] * 6 + [1_010] * 3 + [10] * 3),
        (20, [1] * 4 + [11_001] * 2 + [1_010] * 3 + [10] * 3),
    ],
)
def test_late_view_counts_only_in_open_windows(spark, tmp_path, grace, totals):
    site = SiteFixture(tmp_path).changes()
    for views in ([(5, 1), (65, 10)], [(30, 1_000), (2, 10_000), (1_000, 0)]):
        site.views(*[(second, "u", "p", viewtime) for second, viewtime in views])
        run = StreamRun(spark, site.output)
        result_df = emit_on_window_close(spark, site.data, run, Windows(60, 10, grace))
    assert [
        row.totalviewtime for row in result_df.orderBy("window_start").collect()
    ] == totals
    assert collect_row_counts(run.table("open_windows").read(), "viewtime") == {(0,): 1}
    assert collect_row_counts(
        spark.read.parquet(f"{run.folder}/open_windows"), "viewtime"
    ) == {(0,): 1}
    assert collect_row_counts(run.table("late_views").read(), "viewtime") == {
        (1_000,): 1,
        (10_000,): 1,
    }


def test_rerunning_replay_emits_no_new_rows(spark, tmp_path):
    site = (
        SiteFixture(tmp_path)
        .changes()
        .views(*[(second, "u", "p", 1) for second in (5, 65, 30, 200)])
    )
    for _ in range(2):
        result_df = JOBS["top_pages_stream_restart"](
            spark, site.data, StreamRun(spark, site.output)
        )
        assert_matches_sql(
            result_df, site.data, get_reference_sql("top_pages_stream_restart")
        )


def test_fresh_start_ignores_but_preserves_saved_state(spark, tmp_path):
    site = SiteFixture(tmp_path).changes().views((1, "u", "p", 1), (60, "u", "p", 0))
    windows = Windows(60, 60)
    first_df = top_pages_stream(
        spark, site.data, StreamRun(spark, site.output), windows
    )
    site.views((2, "u", "p", 10))
    fresh_df = top_pages_stream(
        spark, site.data, StreamRun(spark, site.output, fresh=True), windows
    )
    assert collect_row_counts(fresh_df, "msg_key", "totalviewtime") == {
        ("[null@1704067200000/1704067260000]", 11): 1
    }
    assert collect_row_counts(first_df, "totalviewtime") == {(1,): 1}


def test_resume_rejects_incompatible_window_config(spark, tmp_path):
    site = SiteFixture(tmp_path).changes().views()
    StreamRun(spark, site.output).pin(Windows(60, 10))
    StreamRun(spark, site.output).pin(Windows(60, 10, grace=30))
    with pytest.raises(ValueError, match="start fresh"):
        top_pages_stream(
            spark, site.data, StreamRun(spark, site.output), Windows(60, 20)
        )


def test_short_rate_limit_emits_ranking_after_each_interval(spark, tmp_path):
    site = SiteFixture(tmp_path).changes()
    for views in ([(1, 1), (12, 10)], [(20, 100)], [(25, 1_000), (500, 0)]):
        site.views(*[(second, "u", "p", viewtime) for second, viewtime in views])
        run = StreamRun(spark, site.output)
        result_df = top_pages_throttled(
            spark, site.data, run, Windows(60, 60), limit=10
        )
    assert collect_row_counts(result_df, "release_at", "totalviewtime") == {
        (at(11), 11): 1,
        (at(30), 1_111): 1,
    }
    assert run.table("open_windows").read().count() == 1


def test_throttle_intervals_start_at_updates_and_include_late_updates(spark, tmp_path):
    site = SiteFixture(tmp_path)
    for updates in (
        [("a", 10, 1), ("b", 20, 9), ("a", 40, 2), ("a", 65, 3), ("a", 70, 4)],
        [("a", 125, 5), ("a", 11, 0), ("a", 200, 6), ("end", 1_000, 0)],
    ):
        site.views(*[(second, "u", page, value) for page, second, value in updates])
        emitted_rows = throttle_updates(
            spark, site.data, StreamRun(spark, site.output)
        ).collect()
    assert sorted(
        (row.pageid, seconds(row.interval_start), row.updates, row.viewtime)
        for row in emitted_rows
    ) == [
        ("a", 10, 3, 3),
        ("a", 70, 3, 5),
        ("a", 200, 1, 6),
        ("b", 20, 1, 9),
    ]


def test_throttle_deduplicates_updates_across_restarts(spark, tmp_path):
    for offsets in ([1, 2], [2, 100], [2, 200]):
        updates = [
            {"log_partition": 0, "log_offset": offset, "ts": at(offset), "pageid": "p"}
            for offset in offsets
        ]
        write_dataset_file(tmp_path, PAGEVIEWS, updates)
        run = StreamRun(spark, tmp_path / "run")
        result_df = throttle_updates(spark, tmp_path, run)
    assert collect_row_counts(result_df, "interval_start", "updates") == {
        (at(1), 2): 1,
        (at(100), 1): 1,
    }
    assert collect_row_counts(run.table("late_views").read(), "log_offset") == {(2,): 1}
    assert collect_row_counts(run.table("recent_updates").read(), "log_offset") == {
        (200,): 1
    }


def test_very_late_view_joins_correct_profile_after_history_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    site = SiteFixture(tmp_path).changes(("u", 0, "F"), ("u", 10, "M"))
    for second in (5, 10**7, 10**8, 5):
        site.views((second, "u", "p", 1))
        joined_df = JOBS["stream_table_asof_join_stream"](
            spark, site.data, StreamRun(spark, site.output)
        )
    assert collect_row_counts(joined_df, "gender") == {("F",): 2, ("M",): 2}


def test_late_view_reads_only_its_hourly_partition_of_serving_state(
    spark, tmp_path, monkeypatch
):
    site = (
        SiteFixture(tmp_path)
        .changes()
        .views(*[(hour * 3_600 + 600, "u", "p", 1) for hour in range(12)])
    )
    JOBS["top_pages_live_upsert"](spark, site.data, StreamRun(spark, site.output))
    site.views((615, "u", "p", 10), (11 * 3_600 + 590, "v", "p", 100))
    original_read, partition_counts = Table.read, []

    def read_and_count_partitions(self, before=None, sections=None):
        df = original_read(self, before, sections)
        if self.sections:
            partition_counts.append(
                len({path.split("/")[-2] for path in df.inputFiles()})
            )
        return df

    monkeypatch.setattr(Table, "read", read_and_count_partitions)
    serving_df = JOBS["top_pages_live_upsert"](
        spark, site.data, StreamRun(spark, site.output)
    )
    assert partition_counts == [2, 2, 2, 12]
    assert_matches_sql(
        serving_df, site.data, get_reference_sql("top_pages_live_upsert")
    )


def test_view_for_closed_session_is_routed_to_late_views(spark, tmp_path):
    site = SiteFixture(tmp_path)
    for views in (
        [(0, "u", "a", 1), (10, "u", "b", 1), (21, "u", "a", 1)],
        [(5, "u", "late", 1), (31, None, "a", 1)],
    ):
        run = StreamRun(spark, site.views(*views).output)
        sessions_df = user_sessions_stream(spark, site.data, run, gap=10)
    assert collect_row_counts(sessions_df, "first_ts", "last_ts", "pagecount") == {
        (at(0), at(10), 2): 1,
        (at(21), at(21), 1): 1,
    }
    assert collect_row_counts(run.table("late_views").read(), "pageid") == {
        ("late",): 1
    }


@pytest.mark.parametrize(
    "options, passed", [({}, [-2e9, 1, 2, 900]), ({"horizon": 3_600}, [1, 2, 900])]
)
def test_deduplicates_views_across_restarts(spark, tmp_path, options, passed):
    site = SiteFixture(tmp_path)
    for event_times in ([1, 1, 900], [1, 2, -2e9]):
        site.views(*[(second, None, "p", 1) for second in event_times])
        deduplicated_df = drop_repeated_views_stream(
            spark, site.data, StreamRun(spark, site.output), **options
        )
    assert sorted(seconds(row.ts) for row in deduplicated_df.collect()) == passed


def test_messages_with_same_key_are_written_to_one_partition(spark, awkward_dir):
    run = StreamRun(spark, max_files=1)
    sink_keyed_stream(spark, awkward_dir, run)
    key_buckets = collect_row_counts(
        spark.read.parquet(f"{run.folder}/views_by_user"), "msg_key", "key_bucket"
    )
    assert (
        len(key_buckets) == len({key for key, _ in key_buckets})
        and len({bucket for _, bucket in key_buckets}) > 1
    )


def test_emits_only_changed_counts(spark, tmp_path):
    site = SiteFixture(tmp_path)
    for changes in (
        [("a", 0, "F"), ("b", 0, "M"), ("c", 0, "O")],
        [("a", 1, "F"), ("b", 1, None), ("c", 1, "M")],
    ):
        run = StreamRun(spark, site.changes(*changes).output)
        counts_df = gender_counts_stream(spark, site.data, run)
    assert collect_row_counts(counts_df) == {("F", 1): 1, ("M", 1): 1}
    assert collect_row_counts(
        run.table("counts").read_version(1), "gender", "is_delete"
    ) == {("O", True): 1}


def test_displaced_page_reenters_top_n_and_empty_rank_is_deleted(spark, tmp_path):
    site = SiteFixture(tmp_path)
    for updates, expected in (
        ([("p1", 100), ("p2", 80), ("p3", 90), ("p2", 150)], ["p2", "p1"]),
        ([("p1", 20)], ["p2", "p3"]),
        ([("p2", None), ("p3", None)], ["p1"]),
    ):
        run = StreamRun(
            spark,
            site.views(*[(0, None, page, total) for page, total in updates]).output,
        )
        totals_df = run.stream(site.data, PAGEVIEWS).withColumn(
            "totalviewtime", col("viewtime")
        )
        rankings = maintain_rankings_from_totals(
            totals_df, run, ["userid"], ["log_offset"], depth=2
        )
        assert [
            row.pageid for row in rankings.read().orderBy("rank").collect()
        ] == expected
