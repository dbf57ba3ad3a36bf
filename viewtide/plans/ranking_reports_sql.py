"""DuckDB reference queries for the ``ranking_reports`` jobs."""

from viewtide.plans._sql import (
    USER_COUNT,
    VIEW_TIME,
    VIEWS_WITH_GENDER,
    WINDOWED_VIEWS,
    page_totals,
    with_rank,
)
from viewtide.plans.rankings_sql import TOP_PAGES


def _views_with_rank(period: str) -> str:
    return f"""
        SELECT *, dense_rank() OVER (
            PARTITION BY period, gender ORDER BY page_total DESC NULLS LAST, pageid NULLS FIRST)::INTEGER AS rank
        FROM (
            SELECT *, sum(viewtime) OVER (PARTITION BY period, gender, pageid) AS page_total
            FROM (SELECT *, date_trunc('{period}', ts) AS period FROM ({VIEWS_WITH_GENDER})))
    """


TOP_PAGES_RANK_CHANGES = f"""
    WITH current AS ({TOP_PAGES}),
    previous AS (SELECT * REPLACE (window_start + INTERVAL 10 SECOND AS window_start) FROM current)
    SELECT coalesce(c.window_start, p.window_start) AS window_start, coalesce(c.gender, p.gender) AS gender,
        coalesce(c.pageid, p.pageid) AS pageid, c.rank, p.rank AS previous_rank,
        CASE WHEN p.rank IS NULL THEN 'entered' WHEN c.rank IS NULL THEN 'left'
            WHEN c.rank < p.rank THEN 'up' ELSE 'down' END AS movement
    FROM current c FULL JOIN previous p ON c.window_start = p.window_start
        AND c.gender IS NOT DISTINCT FROM p.gender AND c.pageid IS NOT DISTINCT FROM p.pageid
    WHERE c.rank IS DISTINCT FROM p.rank
"""

TOP_PAGES_STREAKS = f"""
    WITH marked AS (
        SELECT *, lag(window_start) OVER (PARTITION BY gender, pageid ORDER BY window_start)
            IS DISTINCT FROM window_start - INTERVAL 10 SECOND AS opens
        FROM ({TOP_PAGES})),
    numbered AS (
        SELECT *, count_if(opens) OVER (PARTITION BY gender, pageid ORDER BY window_start) AS streak FROM marked)
    SELECT gender, pageid, min(window_start) AS first_start, max(window_start) AS last_start,
        count(*) AS windows, min(rank) AS best_rank
    FROM numbered GROUP BY gender, pageid, streak
"""

TOP_PAGES_COVERAGE = f"""
    SELECT period AS window_start, gender, {VIEW_TIME}, {USER_COUNT},
        (sum(viewtime) FILTER (rank <= 10))::BIGINT AS top_viewtime,
        (count(DISTINCT userid) FILTER (rank <= 10))::INTEGER AS top_usercount
    FROM ({_views_with_rank("minute")}) GROUP BY period, gender
"""

TOP_PAGES_AUDIENCE_OVERLAP = f"""
    WITH audiences AS (
        SELECT period, gender, rank, pageid, coalesce(list(DISTINCT userid) FILTER (userid IS NOT NULL), []) AS users
        FROM ({_views_with_rank("hour")}) WHERE rank <= 10 GROUP BY ALL)
    SELECT a.period AS hour_start, a.gender, a.rank AS rank_a, b.rank AS rank_b, a.pageid AS page_a, b.pageid AS page_b,
        len(list_intersect(a.users, b.users)) AS shared_users, len(list_distinct(a.users || b.users)) AS either_users
    FROM audiences a JOIN audiences b
        ON a.period = b.period AND a.gender IS NOT DISTINCT FROM b.gender AND a.rank < b.rank
"""

RANKING_UPDATE_FEED = f"""
    WITH steps AS (
        SELECT *, date_trunc('minute', ts) AS window_start,
            row_number() OVER (ORDER BY arrived_at, log_partition, log_offset) AS step
        FROM (SELECT DISTINCT * FROM ({VIEWS_WITH_GENDER}))),
    totals AS (
        SELECT *, (sum(viewtime) OVER page)::BIGINT AS totalviewtime, lead(step) OVER page AS replaced_at
        FROM steps WINDOW page AS (PARTITION BY window_start, gender, pageid ORDER BY step)),
    standings AS (
        SELECT *, lag(standing) OVER (PARTITION BY window_start, gender, pageid ORDER BY step) AS old_standing
        FROM (
            SELECT *, dense_rank() OVER (ORDER BY totalviewtime DESC NULLS LAST, pageid NULLS FIRST) AS standing
            FROM totals)),
    ranks AS (
        SELECT v.log_partition, v.log_offset, v.window_start, v.gender, v.pageid, v.totalviewtime, v.old_standing,
            1 + count(*) FILTER (other.standing < v.old_standing) AS was,
            1 + count(*) FILTER (other.standing < v.standing) AS became
        FROM standings v LEFT JOIN standings other
            ON other.window_start = v.window_start AND other.gender IS NOT DISTINCT FROM v.gender
            AND other.step < v.step AND coalesce(other.replaced_at > v.step, true)
        GROUP BY ALL)
    SELECT * FROM (
        SELECT log_partition, log_offset, window_start, gender, pageid, totalviewtime,
            CASE WHEN old_standing IS NOT NULL AND was <= 10 THEN was::INTEGER END AS old_rank,
            CASE WHEN became <= 10 THEN became::INTEGER END AS new_rank
        FROM ranks)
    WHERE old_rank IS DISTINCT FROM new_rank
"""

REGROUP_ORDERED = f"""
    SELECT *, count(*) OVER (PARTITION BY window_start, gender)::INTEGER AS list_size
    FROM ({with_rank(page_totals(WINDOWED_VIEWS))})
"""
