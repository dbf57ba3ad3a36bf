"""Check that models outperform their baselines on held-out data without data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import (
    SiteFixture,
    write_dataset_file,
    connect,
    run_query,
    collect_row_counts,
)
from viewtide import Table
from viewtide.plans._sql import IDENTIFIED_VIEWS, LATEST_USER_CHANGES
from viewtide.plans.learning import (
    audience_segments,
    estimate_missing_gender,
    page_recommendations,
    page_traffic_forecast,
)
from viewtide.schemas import PAGEVIEWS


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def report(spark, output_dir):
    return Table(spark, output_dir / "report").read().first()


def test_gender_estimates(spark, data_dir, medium_dir, tmp_path):
    predictions = estimate_missing_gender(spark, data_dir, tmp_path).collect()
    splits_sql = f"""
        SELECT userid, CASE WHEN label IS NULL THEN 'unlabelled' WHEN log_offset % 5 = 0 THEN 'test' ELSE 'train' END,
            label
        FROM (SELECT DISTINCT userid FROM pageviews WHERE userid IS NOT NULL) LEFT JOIN (
            SELECT *, profile.gender AS label FROM ({LATEST_USER_CHANGES}) WHERE label IN ('FEMALE', 'MALE', 'OTHER')
        ) USING (userid)
    """
    assert Counter(row[:3] for row in predictions) == Counter(
        run_query(data_dir, splits_sql)
    )
    train_label_counts = Counter(
        row.label for row in predictions if row.role == "train"
    )
    assert {row.predicted for row in predictions} <= train_label_counts.keys()
    test_rows = [row for row in predictions if row.role == "test"]
    assert report(spark, tmp_path).test_users == len(test_rows)
    if data_dir == medium_dir:
        accuracy = np.mean([row.predicted == row.label for row in test_rows])
        assert report(spark, tmp_path).accuracy == pytest.approx(accuracy)
        assert (
            accuracy
            >= np.mean(
                [
                    row.label == train_label_counts.most_common(1)[0][0]
                    for row in test_rows
                ]
            )
            + 0.08
        )


def test_predictions_are_null_without_training_users(spark, tmp_path):
    site = (
        SiteFixture(tmp_path)
        .changes(("u", 0, "MALE"))
        .views((1, "u", "p", 1), (1, "pageless", None, 1))
    )
    assert collect_row_counts(
        estimate_missing_gender(spark, site.data, test_every=1)
    ) == {
        ("u", "test", "MALE", None): 1,
        ("pageless", "unlabelled", None, None): 1,
    }


def test_segments(spark, data_dir, medium_dir, tmp_path):
    actual = (
        audience_segments(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("userid", verify_integrity=True)
    )
    counts = (
        connect(data_dir)
        .sql(IDENTIFIED_VIEWS)
        .df()
        .groupby(["userid", "pageid"])
        .size()
        .unstack(fill_value=0)
    )
    assert actual.views.to_dict() == counts.sum(axis=1).to_dict()
    vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0).loc[actual.index]
    centroids = vectors.groupby(actual.segment).mean()
    distances = np.linalg.norm(
        vectors.values - centroids.loc[actual.segment].values, axis=1
    )
    assert actual.distance.values == pytest.approx(distances, abs=1e-7)
    min_distances = np.min(
        [
            np.linalg.norm(vectors.values - centroid, axis=1)
            for centroid in centroids.values
        ],
        axis=0,
    )
    assert np.mean(distances <= min_distances + 1e-9) >= 0.95
    stored = (
        Table(spark, tmp_path / "segment_centres")
        .read()
        .toPandas()
        .set_index("pageid")
        .loc[centroids.columns]
    )
    assert stored[
        [f"centre_{segment}" for segment in centroids.index]
    ].values.T == pytest.approx(centroids.values)
    if data_dir == medium_dir:
        assert list(centroids.index) == list(range(8))
        assert (distances**2).sum() <= 0.95 * (
            (vectors - vectors.mean()) ** 2
        ).values.sum()


def test_equal_vectors_share_a_segment(spark, tmp_path):
    views = [
        (0, f"same{scale}", page, 1) for scale in (1, 3, 7) for page in "aab" * scale
    ] + [(0, "other", "b", 1)]
    actual = audience_segments(spark, SiteFixture(tmp_path).views(*views).data)
    segments = {row.userid: row.segment for row in actual.collect()}
    assert (
        segments["same1"] == segments["same3"] == segments["same7"] != segments["other"]
    )


def test_recommendations(spark, data_dir, medium_dir, tmp_path):
    pages_by_user = defaultdict(list)
    first_views_sql = f"SELECT userid, pageid FROM ({IDENTIFIED_VIEWS}) GROUP BY userid, pageid ORDER BY min(ts), pageid"
    for userid, pageid in run_query(data_dir, first_views_sql):
        pages_by_user[userid].append(pageid)
    held_out = {
        userid: pages.pop()
        for userid, pages in pages_by_user.items()
        if len(pages) >= 5
    }
    user_counts = Counter(page for pages in pages_by_user.values() for page in pages)
    popular_pages = sorted(user_counts, key=lambda page: (-user_counts[page], page))

    recommended = defaultdict(list)
    for row in (
        page_recommendations(spark, data_dir, tmp_path).orderBy("rank").collect()
    ):
        recommended[row.userid].append(row.pageid)
        assert (row.rank, row.held_out) == (
            len(recommended[row.userid]),
            held_out.get(row.userid),
        )
    hits = baseline_hits = 0
    for userid, pages in pages_by_user.items():
        seen_pages = set(pages)
        candidates = [page for page in popular_pages if page not in seen_pages]
        assert (
            len(set(recommended[userid]) & set(candidates))
            == len(recommended[userid])
            == min(10, len(candidates))
        )
        hits += held_out.get(userid) in recommended[userid]
        baseline_hits += held_out.get(userid) in candidates[:10]
    assert report(spark, tmp_path).hit_rate == pytest.approx(hits / len(held_out))
    if data_dir == medium_dir:
        assert hits >= 1.5 * baseline_hits > 0


def test_forecast(spark, data_dir, medium_dir, tmp_path):
    forecasts = page_traffic_forecast(spark, data_dir, tmp_path).collect()
    examples_sql = """
        WITH counts AS (
            SELECT date_trunc('minute', ts) AS minute, pageid, count(*) AS views
            FROM pageviews WHERE pageid IS NOT NULL GROUP BY ALL)
        SELECT a.minute + INTERVAL 1 MINUTE, a.pageid, a.views, coalesce(b.views, 0)
        FROM counts a LEFT JOIN counts b ON a.pageid = b.pageid AND b.minute = a.minute + INTERVAL 1 MINUTE
        WHERE date_diff('minute', a.minute, (SELECT max(minute) FROM counts)) BETWEEN 1 AND 60
    """
    assert Counter(row[:4] for row in forecasts) == Counter(
        run_query(data_dir, examples_sql)
    )
    assert all(0 <= row.predicted < np.inf for row in forecasts)
    errors = [
        sum((row[column] - row.views) ** 2 for row in forecasts)
        for column in ("predicted", "previous_views")
    ]
    assert list(report(spark, tmp_path)) == pytest.approx(errors)
    if data_dir == medium_dir:
        assert errors[0] <= 0.9 * errors[1]


def test_future_views_do_not_leak_into_forecast(spark, small_dir, tmp_path):
    views = (
        connect(small_dir)
        .sql("FROM pageviews WHERE pageid IS NOT NULL ORDER BY ts")
        .to_arrow_table()
        .to_pylist()
    )
    write_dataset_file(tmp_path, PAGEVIEWS, views)
    before = page_traffic_forecast(spark, tmp_path).collect()
    first_test_minute = min(row.window_start for row in before)
    write_dataset_file(
        tmp_path,
        PAGEVIEWS,
        [view for view in views if view["ts"] >= first_test_minute] * 9,
    )
    after = page_traffic_forecast(spark, tmp_path).collect()

    def get_first_minute_forecasts(rows):
        return {
            row.pageid: row.predicted
            for row in rows
            if row.window_start == first_test_minute
        }

    assert get_first_minute_forecasts(after) == pytest.approx(
        get_first_minute_forecasts(before)
    )


def test_forecast_falls_back_to_previous_minute_without_training_data(spark, tmp_path):
    site = SiteFixture(tmp_path).views(
        (1, "u", "p", 1), (2, "u", "p", 1), (61, "u", "p", 1)
    )
    assert collect_row_counts(
        page_traffic_forecast(spark, site.data), "previous_views", "views", "predicted"
    ) == {(2, 1, 2.0): 1}
