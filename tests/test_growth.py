"""Check that task and broadcast sizes stay bounded as the input grows, and that jobs avoid extra shuffles."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import (
    SiteFixture,
    assert_matches_sql,
    get_reference_sql,
    collect_row_counts,
)
from tests.test_physical_plans import get_physical_plan
from viewtide import StreamRun
from viewtide.models import segments
from viewtide.operators.lateness import assign_open_windows, with_stream_time
from viewtide.operators.ranking import rank_on_time_and_complete, rank_pages
from viewtide.operators.sizes import TASK_BYTES_SETTING, scale_partitions_for
from viewtide.operators.windows import HOPPING_WINDOWS, MINUTE_WINDOWS, Windows
from viewtide.plans import JOBS
from viewtide.plans._inputs import read_views_with_gender
from viewtide.session import session_settings
from viewtide.sources.workspace import materialize

NUM_TASKS = 12


@pytest.fixture
def writes(monkeypatch):
    """Capture the physical plan of every Parquet write, keyed by output path."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def capture_plan_and_write(self, path, **options):
        plans[path] = get_physical_plan(self._df)
        original_write(self, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def small_task_settings(spark, data_dir):
    bytes_per_task = Path(data_dir, "pageviews.parquet").stat().st_size // NUM_TASKS
    return session_settings(spark, {TASK_BYTES_SETTING: str(bytes_per_task)})


def test_partition_scaling_keeps_finer_settings_and_restores_config(spark, small_dir):
    with small_task_settings(spark, small_dir), session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1k"}
    ):
        original_conf = spark.conf.getAll
        with scale_partitions_for(spark.read.parquet(f"{small_dir}/pageviews.parquet")):
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= NUM_TASKS
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        assert spark.conf.getAll == original_conf


def test_recommendations_avoid_broadcast_even_for_small_files(spark, tmp_path, writes):
    site = SiteFixture(tmp_path).views(
        *[(second, "u", f"p{second}", 1) for second in range(6)], (0, "v", "p2", 1)
    )
    recommendations = (
        JOBS["page_recommendations"](spark, site.data).orderBy("rank").collect()
    )
    assert [(row.userid, row.pageid) for row in recommendations] == [
        ("v", "p3"),
        ("v", "p0"),
        ("v", "p1"),
        ("v", "p4"),
    ]
    assert not any("BroadcastExchange" in plan for plan in writes.values())


def get_write_plans(writes, table):
    return [plan for path, plan in writes.items() if f"/{table}/" in path]


@pytest.fixture
def busy_site(tmp_path):
    """Create a skewed dataset with six minutes of arrivals: half the views hit one page and every seventh is late."""
    views = [
        (
            n // 2 - 45 * (n % 7 == 0),
            f"u{n % 5}" if n % 11 else None,
            "hot" if n % 2 else f"p{n % 60}",
            n % 9 or None,
        )
        for n in range(360)
    ]
    return SiteFixture(tmp_path).changes(("u1", 0, "F"), ("u2", 0, "F")).views(*views)


def test_streaming_changelog_shuffles_unskewed_page_once(spark, busy_site, writes):
    name = "page_totals_changelog_stream"
    assert_matches_sql(
        JOBS[name](spark, busy_site.data), busy_site.data, get_reference_sql(name)
    )
    assert [
        plan.count("Exchange hashpartitioning")
        for plan in get_write_plans(writes, "changelog")
    ] == [1]


def test_streaming_changelog_partitions_skewed_page_by_user(
    spark, busy_site, writes, as_if_large
):
    name = "page_totals_changelog_stream"
    assert_matches_sql(
        JOBS[name](spark, busy_site.data), busy_site.data, get_reference_sql(name)
    )
    assert re.search(
        r"Exchange hashpartitioning\(_strip.*userid",
        get_write_plans(writes, "changelog")[0],
    )


def assert_shuffles_scale_with_input(spark, data_dir, writes, name):
    with small_task_settings(spark, data_dir):
        result = JOBS[name](spark, data_dir)
    plans = "\n".join([*writes.values(), get_physical_plan(result)])
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plans
    )
    assert min(map(int, partition_counts)) >= NUM_TASKS
    assert_matches_sql(result, data_dir, get_reference_sql(name))


@pytest.mark.parametrize("name", ["top_pages", "top_pages_incremental_refresh"])
def test_stored_ranking_partitions_scale_with_input(spark, small_dir, writes, name):
    assert_shuffles_scale_with_input(spark, small_dir, writes, name)


def test_serving_table_detects_new_users_with_one_window_operator(
    spark, busy_site, writes
):
    name = "top_pages_live_upsert"
    serving_df = JOBS[name](spark, busy_site.data, StreamRun(spark, deliveries=2))
    assert_matches_sql(serving_df, busy_site.data, get_reference_sql(name))
    assert [
        plan.count("Window [") for plan in get_write_plans(writes, "page_totals")
    ] == [1, 1]


def test_running_totals_shuffle_unskewed_page_once(spark, busy_site, writes):
    changelog = JOBS["table_to_changelog"](spark, busy_site.data)
    assert (
        "\n".join([*writes.values(), get_physical_plan(changelog)]).count(
            "Exchange hashpartitioning(_strip"
        )
        == 1
    )
    assert_matches_sql(
        changelog, busy_site.data, get_reference_sql("table_to_changelog")
    )


def test_running_totals_split_skewed_page_into_chunks(spark, busy_site, as_if_large):
    changelog = JOBS["table_to_changelog"](spark, busy_site.data)
    assert re.search(
        r"Exchange hashpartitioning\(_strip.*_chunk", get_physical_plan(changelog)
    )
    assert_matches_sql(
        changelog, busy_site.data, get_reference_sql("table_to_changelog")
    )


def test_segment_fitting_does_not_shuffle_vectors_by_page(
    spark, busy_site, writes, as_if_large
):
    JOBS["audience_segments"](spark, busy_site.data, segments=2)
    plans = get_write_plans(writes, "assignments")
    assert plans and all(
        re.search(r"BroadcastHashJoin \[pageid.*LeftOuter", plan) for plan in plans
    )
    assert not any(
        re.search(r"Exchange hashpartitioning\(userid.*\n.*partial_sum", plan)
        for plan in plans
    )


def test_segments_match_for_broadcast_and_shuffle_joins(spark, tmp_path, monkeypatch):
    views = [(0, f"u{n % 23}", f"p{n * n % 31 % (n % 7 + 3)}", 1) for n in range(200)]
    data_dir = SiteFixture(tmp_path).views(*views).data
    broadcast_rows = sorted(
        JOBS["audience_segments"](spark, data_dir, segments=2).collect()
    )
    monkeypatch.setattr(segments, "MAX_BROADCAST_PAGES", 3)
    shuffle_rows = sorted(
        JOBS["audience_segments"](spark, data_dir, segments=2).collect()
    )
    assert [row[:3] for row in shuffle_rows] == [row[:3] for row in broadcast_rows]
    assert [row.distance for row in shuffle_rows] == pytest.approx(
        [row.distance for row in broadcast_rows]
    )


def test_cube_partitions_scale_with_input(spark, small_dir, writes):
    assert_shuffles_scale_with_input(spark, small_dir, writes, "page_totals_cube")


def test_delimited_distinct_count_partitions_scale_with_input(spark, small_dir, writes):
    assert_shuffles_scale_with_input(
        spark, small_dir, writes, "delimited_distinct_count"
    )


def test_ranking_update_feed_partitions_scale_with_input(spark, small_dir, writes):
    assert_shuffles_scale_with_input(spark, small_dir, writes, "ranking_update_feed")


def test_viewtime_update_partitions_scale_with_input(spark, small_dir, writes):
    assert_shuffles_scale_with_input(
        spark, small_dir, writes, "page_viewtime_updates_stream"
    )


@pytest.mark.parametrize(
    "windows", [HOPPING_WINDOWS, MINUTE_WINDOWS, Windows(85, 10, grace=5)]
)
def test_on_time_and_complete_rankings_match_separate_computations(
    spark, busy_site, as_if_large, windows
):
    def union_rankings(on_time, complete):
        return on_time.selectExpr("*", "true").union(complete.selectExpr("*", "false"))

    views_df = materialize(
        with_stream_time(materialize(read_views_with_gender(spark, busy_site.data)))
    )
    actual = union_rankings(
        *rank_on_time_and_complete(windows.span(views_df), windows, 3)
    )
    expected = union_rankings(
        *[
            rank_pages(df, windows, 3)
            for df in (assign_open_windows(views_df, windows), windows.span(views_df))
        ]
    )
    assert collect_row_counts(actual) == collect_row_counts(expected)


def test_late_corrections_shuffle_views_by_page_once(spark, busy_site, writes):
    name = "top_pages_late_corrections"
    assert (
        assert_matches_sql(
            JOBS[name](spark, busy_site.data), busy_site.data, get_reference_sql(name)
        )
        > 0
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*pageid", "\n".join(writes.values())
            )
        )
        == 1
    )
