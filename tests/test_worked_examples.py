"""Small end-to-end tests with hand-computed expected results."""

from datetime import datetime

import pytest

from tests.helpers import START_TIME, SiteFixture, at, seconds, collect_row_counts
from viewtide import StreamRun, Windows
from viewtide.plans import JOBS

MINUTE_WINDOWS = Windows(60, 60)


def test_rankings_at_window_boundaries(spark, tmp_path):
    site = SiteFixture(tmp_path).changes(("u1", 0, "F"), ("u2", 0, "F"), ("u3", 0, "M"))
    site.views(
        (1, "u1", "p1", 100),
        (5, "u2", "p1", 50),
        (9, "u1", "p1", 25),
        (10, "u1", "p2", 200),
    )
    site.views((15, "u3", "p1", 70), (60, "u2", "p2", 5))
    expected = {
        (at(start), *row): 1
        for starts, *row in [
            ([-50], "F", 1, "p1", 175, 2),
            (range(-40, 10, 10), "F", 1, "p2", 200, 1),
            (range(-40, 10, 10), "F", 2, "p1", 175, 2),
            (range(-40, 20, 10), "M", 1, "p1", 70, 1),
            ([10], "F", 1, "p2", 205, 2),
            (range(20, 70, 10), "F", 1, "p2", 5, 1),
        ]
        for start in starts
    }
    assert (
        collect_row_counts(JOBS["top_pages"](spark, site.data).drop("window_end"))
        == expected
    )
    expected_closed = {row: 1 for row in expected if row[0] <= START_TIME}
    assert (
        collect_row_counts(
            JOBS["top_pages_stream"](spark, site.data).drop("msg_key", "window_end")
        )
        == expected_closed
    )


def test_asof_join_uses_event_time_profile_and_left_join_uses_latest(spark, tmp_path):
    site = SiteFixture(tmp_path)
    views = [(10, "u1"), (20, "u1"), (25, "u2"), (35, "u2"), (36, "u9"), (45, "u1")]
    site.views(*[(second, userid, "p", 1) for second, userid in views])
    site.changes(("u1", 0, "FEMALE")).changes(("u1", 20, "OTHER")).changes(
        ("u2", 30, "MALE"), ("u1", 40, None)
    )

    def collect_genders(name, *args):
        return [
            row.gender
            for row in JOBS[name](spark, site.data, *args).orderBy("ts").collect()
        ]

    expected_asof = ["FEMALE", "OTHER", None, "MALE", None, None]
    assert collect_genders("stream_table_asof_join") == expected_asof
    assert (
        collect_genders("stream_table_asof_join_stream", StreamRun(spark, max_files=1))
        == expected_asof
    )
    assert collect_genders("stream_table_left_join") == [
        None,
        None,
        "MALE",
        "MALE",
        None,
        None,
    ]


def test_late_view_is_excluded_from_windows_behind_partition_watermark(spark, tmp_path):
    views = [(5, 1), (65, 10), (66, 100), (30, 1_000), (2, 10_000), (1_000, 0)]
    site = (
        SiteFixture(tmp_path)
        .changes()
        .views(*[(second, "u", "p", viewtime) for second, viewtime in views])
    )
    run = StreamRun(spark)
    output_rows = (
        JOBS["top_pages_partition_clocks"](spark, site.data, run)
        .orderBy("window_start")
        .collect()
    )
    assert [row.totalviewtime for row in output_rows] == [1] * 6 + [1_110] * 3 + [
        110
    ] * 3
    assert collect_row_counts(
        run.table("late_views").read(), "ts", "windows_missed"
    ) == {(at(30), 3): 1, (at(2), 6): 1}


def test_ranking_waits_for_stalled_partition_and_uses_late_profile(spark, tmp_path):
    site = SiteFixture(tmp_path).changes().views((1, "u", "p", 1), (500, "u", "p", 0))

    def run_job():
        job = JOBS["top_pages_partition_clocks"]
        return job(
            spark,
            site.data,
            StreamRun(spark, site.output),
            MINUTE_WINDOWS,
            partitions=[0, 1],
        )

    assert run_job().isEmpty()
    site.changes(("u", 0, "F")).views((2, "u", "p", 10), (61, "u", "p", 0), partition=1)
    assert collect_row_counts(run_job(), "window_start", "gender", "totalviewtime") == {
        (START_TIME, "F", 11): 1
    }


def test_changelog_counts_distinct_users_across_restarts(spark, tmp_path):
    site = SiteFixture(tmp_path).changes()
    for views in (
        [(1, "u", "p", 5)],
        [(2, "u", "p", 0)],
        [(3, "v", "p", None), (61, None, "q", None)],
    ):
        run = StreamRun(spark, site.views(*views).wait(60).output)
        changelog_df = JOBS["page_totals_changelog_stream"](
            spark, site.data, run, MINUTE_WINDOWS
        )
    assert collect_row_counts(
        changelog_df.drop("window_start", "window_end", "gender")
    ) == {
        (at(0), "p", 5, 1, None, None): 1,
        (at(120), "p", 5, 2, 5, 1): 1,
        (at(120), "q", None, 0, None, None): 1,
    }
    assert collect_row_counts(run.table("open_windows").read(), "pageid") == {("q",): 1}


def test_delayed_incremental_refresh_includes_all_views(spark, tmp_path):
    site = SiteFixture(tmp_path).changes().views((1, "u", "a", 1))
    JOBS["top_pages_incremental_refresh"](spark, site.data, site.output, MINUTE_WINDOWS)
    site.views((100, "u", "b", 1)).wait(62 * 60).views((200, "u", "c", 1))
    refreshed_df = JOBS["top_pages_incremental_refresh"](
        spark, site.data, site.output, MINUTE_WINDOWS
    )
    assert collect_row_counts(refreshed_df, "pageid") == {
        ("a",): 1,
        ("b",): 1,
        ("c",): 1,
    }


@pytest.mark.parametrize(
    "name",
    [
        "top_pages_per_period",
        "page_spike_scores_stream",
        "page_viewtime_updates_stream",
    ],
)
def test_views_before_unix_epoch_are_included(spark, tmp_path, name):
    pre_epoch_ts = datetime(1960, 1, 1)
    site = (
        SiteFixture(tmp_path)
        .changes()
        .views((seconds(pre_epoch_ts) + 1, "u", "old", 1), (1, "u", "new", 1))
    )
    output_df = JOBS[name](spark, site.data, windows=MINUTE_WINDOWS).filter(
        "pageid = 'old'"
    )
    assert collect_row_counts(output_df, "window_start") == {(pre_epoch_ts,): 1}


def test_signup_is_attributed_to_preceding_views(spark, tmp_path):
    site = SiteFixture(tmp_path).changes(
        ("u", 0, None), ("u", 10, "F"), ("u", 50, "M"), ("v", 10, "F")
    )
    site.views(
        (1, "u", "a", 1),
        (2, "u", "b", 1),
        (3, "u", "a", 1),
        (3, "u", "c", 1),
        (10, "u", "late", 1),
    )
    site.views((5, "v", "b", 1), (5, "never", "b", 1))
    expected = {
        ("a", 1, 1, 0, 0.5): 1,
        ("b", 2, 1, 1, 1.25): 1,
        ("c", 1, 0, 1, 0.25): 1,
    }
    assert collect_row_counts(JOBS["signup_attribution"](spark, site.data)) == expected
