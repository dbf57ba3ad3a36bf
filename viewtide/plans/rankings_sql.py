"""DuckDB reference queries for the ``rankings`` jobs."""

from viewtide.plans._sql import (
    VIEW_TIME_ORDER,
    LATEST_USER_CHANGES,
    USER_COUNT,
    VIEW_TIME,
    VIEWS_WITH_GENDER,
    VIEWS_WITH_GENDER_ASOF,
    WINDOWED_VIEWS,
    explode_windows,
    page_totals,
    top_ten,
    with_stream_time,
)


def _top_pages_on_time(views_sql: str) -> str:
    windowed_sql = explode_windows(with_stream_time(views_sql))
    return top_ten(
        page_totals(
            f"SELECT * FROM ({windowed_sql}) WHERE stream_time IS NULL OR window_end > stream_time"
        )
    )


TOP_PAGES = top_ten(page_totals(WINDOWED_VIEWS))

TOP_PAGES_LOG_REPLAY = _top_pages_on_time(
    f"SELECT DISTINCT * FROM ({VIEWS_WITH_GENDER_ASOF})"
)

TOP_PAGES_LATE_CORRECTIONS = f"""
    SELECT c.*, CASE WHEN p.rank IS NULL THEN 'insert' ELSE 'update' END AS action
    FROM ({TOP_PAGES}) c LEFT JOIN ({_top_pages_on_time(VIEWS_WITH_GENDER)}) p
        ON c.window_start = p.window_start AND c.gender IS NOT DISTINCT FROM p.gender AND c.rank = p.rank
    WHERE c.pageid IS DISTINCT FROM p.pageid
        OR c.totalviewtime IS DISTINCT FROM p.totalviewtime
        OR c.usercount IS DISTINCT FROM p.usercount
"""

TOP_PAGES_INCREMENTAL_REFRESH = f"""
    SELECT *, window_start IN (
        SELECT window_start FROM ({explode_windows("FROM pageviews")})
        WHERE arrived_at > (SELECT max(arrived_at) FROM pageviews) - INTERVAL 1 HOUR
    ) AS refreshed
    FROM ({TOP_PAGES})
"""

TOP_PAGES_TRAILING_HOUR = top_ten(
    page_totals(explode_windows(VIEWS_WITH_GENDER, 3_600, 60))
)

_EVENTS_AS_VIEWS = """
    SELECT ts::TIMESTAMP AS ts, user_id AS userid, c_mktsegment AS gender,
        CASE WHEN try(json_type(props, '$.k')) IN ('BIGINT', 'UBIGINT') THEN 'Page_' || (props ->> '$.k') END AS pageid,
        try_cast(round(value * 100) AS BIGINT) AS viewtime
    FROM events LEFT JOIN customer ON c_custkey = user_id
    WHERE ts IS NOT NULL
"""
TOP_PAGES_DAILY_EVENTS = top_ten(
    page_totals(explode_windows(_EVENTS_AS_VIEWS, 86_400, 14_400))
)

_VIEWS_WITH_PROFILE = f"SELECT v.*, c.profile FROM pageviews v LEFT JOIN ({LATEST_USER_CHANGES}) c USING (userid)"

TOP_PAGES_BY_REACH = top_ten(
    f"""
    SELECT window_start, window_end, profile.regionid AS regionid, pageid, {USER_COUNT}, {VIEW_TIME}
    FROM ({explode_windows(_VIEWS_WITH_PROFILE)}) GROUP BY ALL
    """,
    "window_start, regionid",
    f"usercount DESC, {VIEW_TIME_ORDER}",
)

TOP_PAGES_BY_INTEREST = top_ten(
    f"""
    SELECT date_trunc('minute', ts) AS window_start, interest, pageid, {VIEW_TIME}, {USER_COUNT}
    FROM (SELECT *, unnest(list_distinct(profile.interests)) AS interest FROM ({_VIEWS_WITH_PROFILE}))
    WHERE interest IS NOT NULL GROUP BY ALL
    """,
    "window_start, interest",
)

TOP_K_PER_GROUP = top_ten(
    f"SELECT gender, pageid, {VIEW_TIME}, count(DISTINCT userid) AS usercount FROM ({VIEWS_WITH_GENDER}) GROUP BY ALL",
    "gender",
)
