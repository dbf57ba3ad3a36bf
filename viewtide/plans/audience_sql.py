"""DuckDB reference queries for the exact (non-approximate) ``audience`` jobs."""

from viewtide.plans._sql import IDENTIFIED_VIEWS, VIEWS_WITH_GENDER

PAGE_GENDER_AFFINITY = f"""
    WITH known AS (SELECT * FROM ({VIEWS_WITH_GENDER}) WHERE pageid IS NOT NULL AND gender IS NOT NULL)
    SELECT pageid, gender, usercount, usercount / page_users AS page_share,
        site_share, page_share / site_share AS affinity
    FROM (SELECT pageid, gender, count(DISTINCT userid) AS usercount FROM known GROUP BY ALL)
    JOIN (SELECT pageid, count(DISTINCT userid) AS page_users FROM known GROUP BY ALL) USING (pageid)
    JOIN (
        SELECT gender, count(DISTINCT userid) / (SELECT count(DISTINCT userid) FROM known) AS site_share
        FROM known GROUP BY gender
    ) USING (gender)
"""

PAGE_REACH_CURVE = f"""
    SELECT pageid, window_start, count(DISTINCT userid) AS usercount,
        count(DISTINCT userid) FILTER (is_first) AS new_users, max(reach) AS reach
    FROM (
        SELECT *, date_trunc('minute', ts) AS window_start, ts = min(ts) OVER (PARTITION BY pageid, userid) AS is_first,
            count(DISTINCT userid) OVER (PARTITION BY pageid ORDER BY ts) AS reach
        FROM ({IDENTIFIED_VIEWS}))
    GROUP BY ALL
"""

AUDIENCE_RETENTION = f"""
    WITH cohorts AS (
        SELECT *, date_trunc('hour', min(ts) OVER (PARTITION BY userid)) AS cohort_hour
        FROM ({VIEWS_WITH_GENDER}) WHERE userid IS NOT NULL)
    SELECT cohort_hour, gender, date_diff('hour', cohort_hour, date_trunc('hour', ts))::INTEGER AS hours_later,
        count(DISTINCT userid) AS active_users, cohort_users
    FROM (SELECT *, count(DISTINCT userid) OVER (PARTITION BY cohort_hour, gender) AS cohort_users FROM cohorts)
    GROUP BY ALL
"""

PEAK_CONCURRENT_VIEWERS = f"""
    WITH spells AS (
        SELECT pageid, userid, ts, epoch_us(ts) + viewtime::HUGEINT * 1000 AS until
        FROM ({IDENTIFIED_VIEWS}) WHERE viewtime > 0)
    SELECT moment.pageid, count(DISTINCT spells.userid) AS peak_users, moment.ts AS peak_at
    FROM (SELECT DISTINCT pageid, ts FROM spells) moment
    JOIN spells ON spells.pageid = moment.pageid AND spells.ts <= moment.ts AND epoch_us(moment.ts) < spells.until
    GROUP BY moment.pageid, moment.ts
    QUALIFY row_number() OVER (PARTITION BY moment.pageid ORDER BY peak_users DESC, peak_at) = 1
"""

SIGNUP_ATTRIBUTION = f"""
    WITH lead_ins AS (
        SELECT userid, pageid, count(*) OVER (PARTITION BY userid) AS length,
            row_number() OVER (PARTITION BY userid ORDER BY ts, log_partition, log_offset) AS place
        FROM (SELECT DISTINCT * FROM ({IDENTIFIED_VIEWS}))
        JOIN (SELECT userid, min(ts) AS signed_up FROM user_changes WHERE profile IS NOT NULL GROUP BY ALL)
        USING (userid) WHERE ts < signed_up)
    SELECT pageid, count(DISTINCT userid) AS signups, count(*) FILTER (place = 1) AS first_touch,
        count(*) FILTER (place = length) AS last_touch, sum(1 / length) AS credit
    FROM lead_ins GROUP BY ALL
"""
