"""DuckDB reference queries for the exact (non-approximate) ``activity`` jobs, evaluated over a stored log."""

from viewtide.plans._sql import (
    IDENTIFIED_VIEWS,
    MAX_VIEW_TS,
    VIEW_TIME,
    closed,
    explode_windows,
    top_ten,
)

USER_SESSIONS_STREAM = f"""
    WITH marked AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY userid ORDER BY ts) + INTERVAL 30 MINUTE AS opens
        FROM pageviews WHERE userid IS NOT NULL)
    SELECT userid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS views,
        count(DISTINCT pageid)::INTEGER AS pagecount, {VIEW_TIME}
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts) AS visit FROM marked)
    GROUP BY userid, visit HAVING last_ts + INTERVAL 30 MINUTE <= {MAX_VIEW_TS}
"""

HEAVY_USER_ALERTS_STREAM = f"""
    SELECT window_start, window_end, userid, count(*) AS views, count(DISTINCT pageid)::INTEGER AS pagecount,
        {VIEW_TIME}
    FROM ({closed(explode_windows("SELECT DISTINCT * FROM pageviews WHERE userid IS NOT NULL"))})
    GROUP BY ALL HAVING count(*) >= 10
"""

TRENDING_PAGES_STREAM = top_ten(
    f"""
    WITH audiences AS (
        SELECT window_start, window_end, pageid, count(DISTINCT userid)::INTEGER AS usercount
        FROM ({closed(explode_windows(IDENTIFIED_VIEWS, 60, 60))}) GROUP BY ALL)
    SELECT a.window_start, a.pageid, a.usercount, coalesce(b.usercount, 0) AS previous_usercount,
        a.usercount - previous_usercount AS gain
    FROM audiences a LEFT JOIN audiences b ON a.pageid = b.pageid AND a.window_start = b.window_end
    WHERE gain > 0
    """,
    "window_start",
    "gain DESC, pageid",
)

PAGE_SPIKE_SCORES_STREAM = f"""
    WITH traffic AS (
        SELECT window_start, pageid, count(*) AS views
        FROM ({closed(explode_windows("FROM pageviews WHERE pageid IS NOT NULL", 60, 60))}) GROUP BY ALL)
    SELECT a.window_start, a.pageid, a.views, a.views / (1 + coalesce(
        sum(0.1 * b.views * pow(0.9, date_diff('minute', b.window_start, a.window_start) - 1)), 0)) AS score
    FROM traffic a LEFT JOIN traffic b ON a.pageid = b.pageid AND b.window_start < a.window_start
    GROUP BY a.window_start, a.pageid, a.views
"""
