"""Shared SQL fragments for the DuckDB reference queries. They favour readability over performance."""

LATEST_USER_CHANGES = """
    SELECT * FROM user_changes
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY log_offset DESC) = 1
"""

VIEWS_WITH_GENDER = f"""
    SELECT v.*, c.profile.gender AS gender FROM pageviews v LEFT JOIN ({LATEST_USER_CHANGES}) c USING (userid)
"""

CHANGES_BY_TIME = """
    SELECT * FROM user_changes
    QUALIFY row_number() OVER (PARTITION BY userid, ts ORDER BY log_offset DESC) = 1
"""

VIEWS_WITH_GENDER_ASOF = f"""
    SELECT v.*, c.gender, c.log_offset AS change_offset, c.is_delete
    FROM pageviews v ASOF LEFT JOIN (
        SELECT userid, ts, log_offset, profile.gender AS gender, profile IS NULL AS is_delete FROM ({CHANGES_BY_TIME})
    ) c ON v.userid = c.userid AND v.ts >= c.ts
"""

STREAM_TIMES = """
    SELECT log_partition, log_offset, max(ts) OVER (
        PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stream_time
    FROM (SELECT DISTINCT log_partition, log_offset, ts FROM pageviews)
"""

IDENTIFIED_VIEWS = (
    "SELECT * FROM pageviews WHERE userid IS NOT NULL AND pageid IS NOT NULL"
)
MAX_VIEW_TS = "(SELECT max(ts) FROM pageviews)"
VIEW_TIME = "sum(viewtime)::BIGINT AS totalviewtime"
USER_COUNT = "count(DISTINCT userid)::INTEGER AS usercount"
VIEW_TIME_ORDER = "totalviewtime DESC NULLS LAST, pageid NULLS FIRST"


def explode_windows(query: str, size: int = 60, hop: int = 10) -> str:
    """Build SQL that explodes each row of ``query`` to one row per window containing its ``ts``."""
    return f"""
        SELECT *, window_start + INTERVAL {size} SECOND AS window_end FROM (
            SELECT *, time_bucket(INTERVAL {hop} SECOND, ts, TIMESTAMP '1970-01-01')
                - to_seconds(unnest(range(0, {size}, {hop}))) AS window_start
            FROM ({query}))
    """


def with_stream_time(query: str) -> str:
    return f"SELECT * FROM ({query}) JOIN ({STREAM_TIMES}) USING (log_partition, log_offset)"


def closed(windowed_query: str) -> str:
    return f"SELECT * FROM ({windowed_query}) WHERE window_end <= {MAX_VIEW_TS}"


def page_totals(windowed_query: str) -> str:
    return f"SELECT window_start, window_end, gender, pageid, {VIEW_TIME}, {USER_COUNT} FROM ({windowed_query}) GROUP BY ALL"


def with_rank(
    totals_query: str,
    partition_by: str = "window_start, gender",
    order_by: str = VIEW_TIME_ORDER,
) -> str:
    return f"SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INTEGER AS rank FROM ({totals_query})"


def top_ten(
    totals_query: str,
    partition_by: str = "window_start, gender",
    order_by: str = VIEW_TIME_ORDER,
) -> str:
    return f"SELECT * FROM ({with_rank(totals_query, partition_by, order_by)}) WHERE rank <= 10"


def with_window_key(windowed_query: str, key: str = "coalesce(gender, 'null')") -> str:
    return f"""
        SELECT '[' || {key} || '@' || epoch_ms(window_start) || '/' || epoch_ms(window_end) || ']' AS msg_key, *
        FROM ({windowed_query})
    """


WINDOWED_VIEWS = explode_windows(VIEWS_WITH_GENDER)
