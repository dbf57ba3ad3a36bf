"""DuckDB reference queries for the ``navigation`` jobs that produce exact results."""

from viewtide.plans._sql import IDENTIFIED_VIEWS

PAGE_TRANSITION_COUNTS = f"""
    SELECT from_page, pageid AS to_page, count(*) AS moves, count(DISTINCT userid) AS usercount,
        count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
    FROM (
        SELECT *, lag(pageid) OVER trail AS from_page, lag(ts) OVER trail AS from_ts
        FROM (SELECT DISTINCT * FROM ({IDENTIFIED_VIEWS}))
        WINDOW trail AS (PARTITION BY userid ORDER BY ts, log_partition, log_offset))
    WHERE from_page <> pageid AND ts <= from_ts + INTERVAL 30 MINUTE
    GROUP BY from_page, pageid
"""

PAGE_GROUPS = f"""
    WITH RECURSIVE habits AS MATERIALIZED (
        SELECT * FROM ({PAGE_TRANSITION_COUNTS}) QUALIFY moves >= 3 AND 5 * moves >= sum(moves) OVER (PARTITION BY from_page)),
    links (a, b) AS (SELECT from_page, to_page FROM habits UNION ALL SELECT to_page, from_page FROM habits),
    connected (pageid, other) AS (
        SELECT DISTINCT pageid, pageid FROM ({IDENTIFIED_VIEWS})
        UNION
        SELECT pageid, b FROM connected JOIN links ON a = other)
    SELECT pageid, min(other) AS group_page, count(*) AS group_size FROM connected GROUP BY pageid
"""

PAGE_DEPTH = f"""
    WITH RECURSIVE moves AS MATERIALIZED ({PAGE_TRANSITION_COUNTS}),
    pages AS (SELECT pageid, count(*) AS views FROM (SELECT DISTINCT * FROM ({IDENTIFIED_VIEWS})) GROUP BY pageid),
    reached (pageid, depth, via_page) USING KEY (pageid) AS (
        (SELECT pageid, 0, NULL::VARCHAR FROM pages ORDER BY views DESC, pageid LIMIT 1)
        UNION ALL
        SELECT to_page, min(depth) + 1, min(from_page) FROM reached JOIN moves ON from_page = pageid
        WHERE to_page NOT IN (SELECT pageid FROM recurring.reached) GROUP BY to_page)
    SELECT pageid, depth, via_page FROM pages LEFT JOIN reached USING (pageid)
"""
