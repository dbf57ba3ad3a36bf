"""Check that approximate results stay within their stated error bounds."""

import math

import pytest

from tests.helpers import SiteFixture, run_query, collect_row_counts
from viewtide import StreamRun, Windows
from viewtide.operators.similarity import compute_num_bands, find_candidate_pairs
from viewtide.plans._sql import IDENTIFIED_VIEWS, VIEWS_WITH_GENDER, closed
from viewtide.plans.activity import heavy_hitter_pages_stream
from viewtide.plans.audience import reach_summary_rollup, similar_audience_pages
from viewtide.plans.ranking_streams import top_pages_approx_users
from viewtide.plans.rankings_sql import TOP_PAGES
from viewtide.plans.totals import viewtime_quantiles


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Create a single-page dataset with more distinct users and view times than a sketch can store exactly."""
    views = [
        (n % 7_000, f"user{n % 30_000}", "home", 2**45 + n * n) for n in range(60_000)
    ]
    return SiteFixture(tmp_path_factory.mktemp("crowded")).changes().views(*views).data


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(df, data_dir, sql, max_relative_error):
    """Assert that the approximate count in the last column is within tolerance and all other columns match exactly."""
    exact = {
        row[:-1]: row[-1]
        for row in run_query(data_dir, f"SELECT {', '.join(df.columns)} FROM ({sql})")
    }
    actual = list(collect_row_counts(df).elements())
    assert len(actual) == len(exact) and {row[:-1] for row in actual} == exact.keys()
    errors = [(abs(row[-1] - exact[row[:-1]]), exact[row[:-1]]) for row in actual]
    assert all(error <= 3 + max_relative_error * count for error, count in errors)
    assert sum(error <= 1 + 0.05 * count for error, count in errors) >= 0.95 * len(
        errors
    )


def test_rankings_are_exact_with_approximate_user_counts(spark, data_dir):
    assert_counts_are_close(
        top_pages_approx_users(spark, data_dir), data_dir, closed(TOP_PAGES), 0.2
    )


def test_page_state_size_is_bounded_as_audience_grows(spark, tmp_path):
    site = SiteFixture(tmp_path).changes()
    for second, users in ((1, range(30_000)), (2, range(20_000, 50_000)), (60, [0])):
        run = StreamRun(
            spark, site.views(*[(second, f"user{n}", "home", 1) for n in users]).output
        )
        published = top_pages_approx_users(spark, site.data, run, Windows(60, 60))
        [state] = run.table("open_windows").read().collect()
        assert len(state.audience) < 10_000
    [top_page] = published.collect()
    assert (top_page.totalviewtime, top_page.usercount) == (
        60_000,
        pytest.approx(50_000, rel=0.05),
    )


@pytest.mark.parametrize(
    "data_dir", ["medium_dir", "awkward_dir", "crowded_dir"], indirect=True
)
def test_reach_rollup_approximates_distinct_user_counts(spark, data_dir):
    exact_sql = f"""
        SELECT ['page_gender', 'page', 'gender'][grouping(pageid, gender) + 1] AS level, pageid, gender,
            count(*) AS views, count(DISTINCT userid) AS usercount
        FROM ({VIEWS_WITH_GENDER}) WHERE userid IS NOT NULL GROUP BY GROUPING SETS ((pageid, gender), pageid, gender)
    """
    assert_counts_are_close(
        reach_summary_rollup(spark, data_dir), data_dir, exact_sql, 0.1
    )


@pytest.mark.parametrize(
    "data_dir", ["medium_dir", "awkward_dir", "crowded_dir"], indirect=True
)
def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = f"SELECT gender, pageid, list(viewtime) FROM ({VIEWS_WITH_GENDER}) WHERE viewtime IS NOT NULL GROUP BY ALL"
    exact = {
        (gender, pageid): sorted(values)
        for gender, pageid, values in run_query(data_dir, sql)
    }
    actual = viewtime_quantiles(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for gender, pageid, views, *estimates in actual:
        values = exact[gender, pageid]
        assert views == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * views), 1)
            max_rank = math.ceil((quantile + 0.005) * views)
            assert estimate in values[min_rank - 1 : max_rank]


@pytest.mark.parametrize(
    "data_dir, share",
    [("medium_dir", 0.01), ("awkward_dir", 0.25)],
    indirect=["data_dir"],
)
def test_finds_heavy_hitters_with_bounded_counters(spark, data_dir, share):
    counts_sql = f"""
        SELECT date_trunc('hour', ts) AS hour, gender, pageid, count(*), sum(count(*)) OVER (PARTITION BY hour, gender)
        FROM ({VIEWS_WITH_GENDER}) WHERE pageid IS NOT NULL GROUP BY hour, gender, pageid
    """
    exact = {row[:3]: row[3:] for row in run_query(data_dir, counts_sql)}
    run = StreamRun(spark, deliveries=3)
    actual = {
        row[:3]: row[3:]
        for row in collect_row_counts(
            heavy_hitter_pages_stream(spark, data_dir, run, share)
        )
    }
    assert actual.keys() >= {
        key for key, (views, total) in exact.items() if views >= share * total
    }
    for key, (estimate, group_views) in actual.items():
        views, total = exact[key]
        assert (
            group_views == total
            and views >= share / 2 * total
            and abs(estimate - views) <= share / 2 * total
        )
    assert (
        max(len(row.counters or []) for row in run.table("summaries").read().collect())
        <= 2 / share
    )


def exact_pairs(data_dir):
    return set(
        run_query(
            data_dir,
            f"""
            WITH audiences AS (
                SELECT *, count(*) OVER (PARTITION BY pageid) AS users
                FROM (SELECT DISTINCT pageid, userid FROM ({IDENTIFIED_VIEWS})) QUALIFY users >= 20)
            SELECT a.pageid, b.pageid, count(*), count(*) / (a.users + b.users - count(*)) AS similarity
            FROM audiences a JOIN audiences b ON a.userid = b.userid AND a.pageid < b.pageid
            GROUP BY a.pageid, b.pageid, a.users, b.users HAVING similarity >= 0.25
            """,
        )
    )


def test_similar_pages_have_no_false_positives_and_high_recall(spark, medium_dir):
    actual = collect_row_counts(similar_audience_pages(spark, medium_dir))
    exact = exact_pairs(medium_dir)
    assert (
        set(actual) <= exact and actual.total() == len(actual) >= 0.97 * len(exact) > 0
    )


def test_finds_pairs_at_thresholds_despite_crawler_traffic(spark, tmp_path):
    views = []
    for pair_id in range(150):
        for page, users in ((f"a{pair_id}", range(19)), (f"b{pair_id}", range(12, 31))):
            views += [
                (0, user, page, 1)
                for user in ["crawler", *[f"{pair_id}/{n}" for n in users]]
            ]
    site = SiteFixture(tmp_path).views(*views)
    actual = set(collect_row_counts(similar_audience_pages(spark, site.data)))
    exact = exact_pairs(site.data)
    assert len(exact) == 150 and actual <= exact and len(actual) >= 143


def test_multiple_crawlers_do_not_inflate_candidate_pairs(spark):
    audiences = spark.range(600 * 20).selectExpr(
        "string(id div 20) AS pageid",
        "if(id % 20 < 6, 'crawler' || id % 20, (id div 40) || '/' || id % 20) AS userid",
        "20L AS users",
    )
    pairs = set(
        collect_row_counts(
            find_candidate_pairs(audiences, 20, 0.25, 0.005), "small", "large"
        )
    )
    assert pairs >= {(str(page), str(page + 1)) for page in range(0, 600, 2)}
    assert len(pairs) < 0.01 * math.comb(600, 2)


def test_rejects_thresholds_too_low_for_lsh():
    with pytest.raises(ValueError):
        compute_num_bands(min_users=3, min_similarity=0.1, miss_rate=0.01)
