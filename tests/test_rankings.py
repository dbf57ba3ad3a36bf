"""Ranking tests with inputs small enough to verify by hand."""

import pytest

from tests.helpers import (
    SiteFixture,
    assert_matches_sql,
    at,
    seconds,
    collect_row_counts,
)
from viewtide import Table, Windows
from viewtide.operators import ranking
from viewtide.operators.leaderboard import get_top_k_candidate_updates
from viewtide.operators.ranking import (
    PRUNE_BYTES_SETTING,
    TopKPruner,
    view_time_order,
    ranking_lists,
    top_k,
)
from viewtide.plans.ranking_reports import ranking_update_feed
from viewtide.plans.rankings import top_pages, top_pages_incremental_refresh
from viewtide.plans.rankings_sql import TOP_PAGES
from viewtide.session import session_settings

TUMBLING_WINDOWS = Windows(60, 60)


def test_window_boundaries(spark, tmp_path):
    site = SiteFixture(tmp_path).changes(("u1", 0, "F"), ("u2", 0, "F"), ("u3", 0, "M"))
    site.views((1, "u1", "p1", 100), (5, "u2", "p1", 50), (9, "u1", "p1", 25))
    site.views((10, "u1", "p2", 200), (15, "u3", "p1", 70), (60, "u2", "p2", 5))
    expected = [
        (-50, "F", 1, "p1", 175, 2),
        (10, "F", 1, "p2", 205, 2),
        (10, "M", 1, "p1", 70, 1),
    ]
    for start in range(-40, 10, 10):
        expected += [
            (start, "F", 1, "p2", 200, 1),
            (start, "F", 2, "p1", 175, 2),
            (start, "M", 1, "p1", 70, 1),
        ]
        expected += [(start + 60, "F", 1, "p2", 5, 1)]
    actual = [
        (seconds(start), *rest)
        for start, _, *rest in top_pages(spark, site.data).collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_tie_at_rank_cutoff_is_broken_by_lowest_page_id(spark, tmp_path):
    totals = [3_000_000_000, 110, 100, 90, 80, 70, 60, 50, 40, 30, 30, None]
    site = (
        SiteFixture(tmp_path)
        .changes()
        .views(*[(1, "x|y", f"p{n:02d}", total) for n, total in enumerate(totals, 1)])
    )
    actual = collect_row_counts(
        top_pages(spark, site.data, windows=TUMBLING_WINDOWS),
        "gender",
        "rank",
        "pageid",
        "usercount",
    )
    assert sorted(actual.elements()) == [
        (None, n, f"p{n:02d}", 1) for n in range(1, 11)
    ]


def test_rerun_overwrites_output_and_overflow_leaves_it_unchanged(spark, tmp_path):
    site = SiteFixture(tmp_path).changes().views((1, "u", "p", 2**63 - 2))
    top_pages(spark, site.data, site.output, TUMBLING_WINDOWS)
    top_pages(spark, site.views((2, "u", "p", 1)).data, site.output, TUMBLING_WINDOWS)
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        top_pages(
            spark, site.views((3, "u", "p", 1)).data, site.output, TUMBLING_WINDOWS
        )
    assert collect_row_counts(
        Table(spark, f"{site.output}/top_pages").read(), "totalviewtime"
    ) == {(2**63 - 1,): 1}


def test_incremental_refresh_writes_only_changes_and_is_idempotent(spark, tmp_path):
    site = (
        SiteFixture(tmp_path)
        .changes(("u", 0, "F"))
        .views((1, "u", "a", 5), (500, "u", "a", 5), (900, "u", "a", 1))
    )
    top_pages_incremental_refresh(spark, site.data, site.output, lookback=1)
    site.views((2, "u", "b", 9))
    table = Table(spark, f"{site.output}/rankings")
    for expected_rows_written in (12, 0):
        actual_df = top_pages_incremental_refresh(
            spark, site.data, site.output, lookback=1
        )
        assert (
            table.read_version(table.next_version() - 1).count()
            == expected_rows_written
        )
    assert_matches_sql(actual_df.drop("refreshed"), site.data, TOP_PAGES)
    assert max(
        row.window_start for row in actual_df.filter("refreshed").collect()
    ) == at(0)


def test_page_reenters_leaderboard_when_leader_total_drops(spark, tmp_path):
    deltas = [("a", 100), ("b", 80), ("c", 90), ("b", 70), ("a", -80), ("c", 70)]
    site = (
        SiteFixture(tmp_path)
        .changes()
        .views(*[(1, "u", page, delta) for page, delta in deltas])
    )
    feed_df = ranking_update_feed(spark, site.data, depth=2).orderBy("log_offset")
    assert [tuple(row)[-4:] for row in feed_df.collect()] == [
        ("a", 100, None, 1),
        ("b", 80, None, 2),
        ("c", 90, None, 2),
        ("b", 150, None, 1),
        ("a", 20, 2, None),
        ("c", 160, 2, 1),
    ]


@pytest.fixture
def totals(spark):
    return spark.range(300).selectExpr(
        "if(id < 295, 'large', NULL) AS gender",
        "string(id) AS pageid",
        "nullif(id % 17 - 5, 3) AS totalviewtime",
    )


def test_long_ranking_list_is_single_record_by_default(spark):
    totals_df = spark.range(100_001).selectExpr(
        "'F' AS gender", "string(id) AS pageid", "id AS totalviewtime"
    )
    lists_df = ranking_lists(totals_df, ["gender"])
    assert collect_row_counts(
        lists_df.selectExpr("size(pages)", "pages[0].pageid")
    ) == {(100_001, "100000"): 1}


def test_only_top_k_candidate_updates_are_replayed(spark):
    views_df = spark.range(20_000).selectExpr(
        *[f"0 AS {name}" for name in ("board", "arrived_at", "log_partition")],
        "id AS log_offset",
        "string(id % 5000) AS pageid",
        "bigint(hash(id) % 1000 + 900) AS viewtime",
    )
    assert get_top_k_candidate_updates(views_df, ["board"], depth=10).count() < 1_000


def test_ranking_lists_are_split_by_part_length(totals, as_if_large):
    records = ranking_lists(totals, ["gender"], part_length=100).collect()
    assert sorted((r.list_size, r.ranks_before, len(r.pages)) for r in records) == [
        (5, 0, 5),
        (295, 0, 100),
        (295, 100, 100),
        (295, 200, 95),
    ]
    flattened = {
        (r.gender, rank, *page)
        for r in records
        for rank, page in enumerate(r.pages, r.ranks_before + 1)
    }
    assert flattened == set(
        collect_row_counts(top_k(totals, ["gender"], view_time_order(), 300))
    )


def test_top_k_is_unchanged_above_window_group_limit_threshold(spark, totals):
    expected = collect_row_counts(top_k(totals, ["gender"], view_time_order(), 20))
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}
    ):
        assert (
            collect_row_counts(top_k(totals, ["gender"], view_time_order(), 20))
            == expected
        )


@pytest.mark.parametrize(
    "buckets, share_left", [(ranking.FLOOR_BUCKETS, 0.2), (3, 1.0)]
)
def test_pruning_preserves_top_k_pages(spark, monkeypatch, buckets, share_left):
    monkeypatch.setattr(ranking, "FLOOR_BUCKETS", buckets)
    views_df = Windows().span(
        spark.range(4_000).selectExpr(
            "timestamp_seconds(id % 199) AS ts",
            "CASE WHEN id % 400 = 0 THEN 'rare' WHEN id % 2 = 0 THEN 'common' END AS gender",
            "string(nullif(id % 701, 0)) AS pageid",
            "string(id % 13) AS userid",
            "bigint(nullif(hash(id) % 40, 7)) - if(id % 2 = 0, 0, 100) AS viewtime",
        )
    )
    full_df = ranking.page_totals(views_df, Windows())
    with session_settings(spark, {PRUNE_BYTES_SETTING: "0"}):
        pruned_df = ranking.page_totals(
            views_df,
            Windows(),
            only=TopKPruner(["gender"], "pageid", "totalviewtime", 5),
        )
    assert pruned_df.count() <= share_left * full_df.count()
    actual_df, expected_df = (
        top_k(df, ["window_start", "gender"], view_time_order(), 5)
        for df in (pruned_df, full_df)
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)
