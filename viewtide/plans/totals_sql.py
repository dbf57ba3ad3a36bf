"""DuckDB reference queries for the ``totals`` jobs that produce exact results."""

from viewtide.plans._sql import (
    USER_COUNT,
    VIEW_TIME,
    VIEWS_WITH_GENDER,
    WINDOWED_VIEWS,
    explode_windows,
    with_window_key,
)


def _aggregate_per_page(measures: str) -> str:
    return f"SELECT window_start, window_end, gender, pageid, {measures} FROM ({WINDOWED_VIEWS}) GROUP BY ALL"


HOPPING_WINDOW = f"""
    SELECT window_start, window_end, count(*) AS views, {VIEW_TIME}, {USER_COUNT},
        count(DISTINCT pageid)::INTEGER AS pagecount
    FROM ({explode_windows("FROM pageviews")}) GROUP BY ALL
"""

WINDOWED_PAGE_TOTALS = _aggregate_per_page(
    f"count(*) AS views, {VIEW_TIME}, {USER_COUNT}"
)

WINDOWED_SUM = _aggregate_per_page(VIEW_TIME)

WINDOWED_DISTINCT_COUNT = _aggregate_per_page(USER_COUNT)

FORMAT_WINDOW_KEY = with_window_key(
    f"SELECT window_start, window_end, gender, count(*) AS views FROM ({WINDOWED_VIEWS}) GROUP BY ALL"
)

WINDOWED_COLLECT = _aggregate_per_page(
    "string_agg(userid, '|' ORDER BY arrived_at, log_partition, log_offset) AS userids, count(*) AS views"
)

DELIMITED_DISTINCT_COUNT = f"""
    SELECT window_start, pageid, len(ids)::INTEGER AS pieces, len(list_distinct(ids))::INTEGER AS distinct_pieces,
        usercount
    FROM (
        SELECT *, [id FOR id IN string_split(coalesce(joined, ''), '|') IF id <> ''] AS ids
        FROM (
            SELECT date_trunc('minute', ts) AS window_start, pageid, string_agg(userid, '|') AS joined, {USER_COUNT}
            FROM pageviews GROUP BY ALL))
"""

TABLE_TO_CHANGELOG = f"""
    SELECT *, lag(totalviewtime) OVER (PARTITION BY window_start, gender, pageid ORDER BY version) AS old_totalviewtime
    FROM (
        SELECT window_start, log_partition, log_offset, gender, pageid, row_number() OVER so_far AS version,
            (sum(viewtime) OVER so_far)::BIGINT AS totalviewtime,
            (count(DISTINCT userid) OVER so_far)::INTEGER AS usercount
        FROM (SELECT DISTINCT * FROM ({WINDOWED_VIEWS}))
        WINDOW so_far AS (PARTITION BY window_start, gender, pageid ORDER BY arrived_at, log_partition, log_offset))
"""

PAGE_TOTALS_CUBE = f"""
    SELECT grouping(hour_start) = 0 AS by_hour, grouping(gender) = 0 AS by_gender, grouping(pageid) = 0 AS by_page,
        hour_start, gender, pageid, count(*) AS views, {VIEW_TIME}, count(DISTINCT userid) AS usercount
    FROM (SELECT *, date_trunc('hour', ts) AS hour_start FROM ({VIEWS_WITH_GENDER}))
    GROUP BY CUBE (hour_start, gender, pageid) HAVING count(*) > 0
"""
