"""DuckDB SQL equivalents of the ``view_log`` jobs over a stored log."""

from viewtide.plans._sql import LATEST_USER_CHANGES, MAX_VIEW_TS

SCAN_EVENT_STREAM = (
    "SELECT *, ts::DATE AS event_date, hour(ts)::INTEGER AS event_hour FROM pageviews"
)

REKEY_BY_FIELD = "SELECT userid AS msg_key, log_partition, log_offset, ts, userid, pageid, viewtime FROM pageviews"

SINK_KEYED_STREAM = (
    "SELECT userid AS msg_key, ts, userid, pageid, viewtime FROM pageviews"
)

DROP_REPEATED_VIEWS_STREAM = (
    "SELECT DISTINCT ts, userid, pageid, viewtime FROM pageviews"
)

STREAM_TO_TABLE = """
    SELECT userid, log_partition, log_offset, ts, pageid, viewtime FROM pageviews WHERE userid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY arrived_at DESC, log_partition DESC, log_offset DESC) = 1
"""

THROTTLE_UPDATES = f"""
    WITH RECURSIVE updates AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY pageid) AS page FROM (SELECT DISTINCT * FROM pageviews)),
    intervals (page, interval_start) AS (
        SELECT page, min(ts) FROM updates GROUP BY page
        UNION ALL
        SELECT page, min(ts) FROM intervals JOIN updates USING (page)
        WHERE ts >= interval_start + INTERVAL 60 SECOND GROUP BY page)
    SELECT pageid, interval_start, count(*) OVER (PARTITION BY u.page, interval_start) AS updates, ts, userid, viewtime
    FROM updates u ASOF JOIN intervals i ON u.page = i.page AND u.ts >= i.interval_start
    QUALIFY interval_start + INTERVAL 60 SECOND <= {MAX_VIEW_TS} AND 1 = row_number() OVER (
        PARTITION BY u.page, interval_start ORDER BY ts DESC, log_partition DESC, log_offset DESC)
"""

ERASE_DELETED_USERS = f"""
    SELECT date_trunc('hour', ts) AS hour_start, count(*) - count(deleted.userid) AS kept_views,
        count(deleted.userid) AS erased_views, count(DISTINCT deleted.userid) AS erased_users
    FROM pageviews LEFT JOIN (SELECT userid FROM ({LATEST_USER_CHANGES}) WHERE profile IS NULL) deleted USING (userid)
    GROUP BY ALL
"""
