"""DuckDB reference queries for the output of the ``ranking_streams`` jobs on a stored log."""

from viewtide.plans._sql import (
    MAX_VIEW_TS,
    VIEW_TIME,
    VIEWS_WITH_GENDER,
    VIEWS_WITH_GENDER_ASOF,
    WINDOWED_VIEWS,
    closed,
    explode_windows,
    with_window_key,
    page_totals,
    top_ten,
    with_stream_time,
)
from viewtide.plans.rankings_sql import TOP_PAGES

TOP_PAGES_STREAM = with_window_key(closed(TOP_PAGES))

EMIT_ON_WINDOW_CLOSE = with_window_key(
    closed(page_totals(WINDOWED_VIEWS)),
    "coalesce(gender, 'null') || coalesce(pageid, 'null')",
)

PAGE_VIEWTIME_UPDATES_STREAM = f"""
    SELECT window_start, window_end, pageid, {VIEW_TIME} FROM ({explode_windows("FROM pageviews")}) GROUP BY ALL
"""

TOP_PAGES_PER_PERIOD = with_window_key(
    closed(top_ten(page_totals(explode_windows(VIEWS_WITH_GENDER, 60, 60))))
)

TOP_PAGES_STREAM_RESTART = f"""
    WITH arrivals AS (
        SELECT *, 2 * epoch_us(arrived_at) <= (
            SELECT epoch_us(min(arrived_at)) + epoch_us(max(arrived_at)) FROM pageviews) AS in_first_run
        FROM ({WINDOWED_VIEWS})),
    first_run AS (SELECT max(ts) AS clock FROM arrivals WHERE in_first_run),
    counted AS (SELECT * FROM arrivals WHERE in_first_run OR window_end > (FROM first_run))
    SELECT *, CASE WHEN window_end <= (FROM first_run) THEN 1 ELSE 2 END AS run_number
    FROM ({closed(top_ten(page_totals("FROM counted")))})
"""

TOP_PAGES_TWO_STREAMS = closed(
    top_ten(page_totals(explode_windows(VIEWS_WITH_GENDER_ASOF)))
)

TOP_PAGES_THROTTLED = f"""
    SELECT r.*, t.release_at
    FROM ({TOP_PAGES}) r JOIN (
        SELECT window_start, gender, min(ts) + INTERVAL 60 SECOND AS release_at FROM ({WINDOWED_VIEWS}) GROUP BY ALL
    ) t ON r.window_start = t.window_start AND r.gender IS NOT DISTINCT FROM t.gender
    WHERE release_at <= {MAX_VIEW_TS}
"""

TOP_PAGES_LIVE_UPSERT = TOP_PAGES

_ON_TIME_VIEWS = f"""
    FROM ({explode_windows(with_stream_time(VIEWS_WITH_GENDER_ASOF))}) WHERE (window_end <= stream_time) IS NOT TRUE
"""

TOP_PAGES_PARTITION_CLOCKS = f"""
    FROM ({top_ten(page_totals(_ON_TIME_VIEWS))})
    WHERE window_end <= ALL (SELECT max(ts) FROM pageviews GROUP BY log_partition)
"""

PAGE_TOTALS_CHANGELOG_STREAM = f"""
    WITH timed AS (
        SELECT *, date_trunc('minute', arrived_at) AS arrival_minute,
            max(ts) OVER (PARTITION BY log_partition ORDER BY arrived_at, log_offset) AS stream_time
        FROM ({VIEWS_WITH_GENDER})),
    so_far AS (
        SELECT DISTINCT arrival_minute, window_start, window_end, gender, pageid,
            (sum(viewtime) OVER page)::BIGINT AS totalviewtime, (count(DISTINCT userid) OVER page)::INTEGER AS usercount
        FROM ({explode_windows("FROM timed")}) WHERE window_end > stream_time
        WINDOW page AS (PARTITION BY window_start, gender, pageid ORDER BY arrival_minute))
    SELECT *, lag(totalviewtime) OVER minutes AS old_totalviewtime, lag(usercount) OVER minutes AS old_usercount
    FROM so_far WINDOW minutes AS (PARTITION BY window_start, gender, pageid ORDER BY arrival_minute)
    QUALIFY totalviewtime IS DISTINCT FROM old_totalviewtime OR usercount IS DISTINCT FROM old_usercount
"""
