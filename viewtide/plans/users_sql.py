"""DuckDB reference queries for the ``users`` jobs."""

from viewtide.plans._sql import CHANGES_BY_TIME, LATEST_USER_CHANGES

CHANGELOG_TO_TABLE = f"""
    SELECT userid, log_offset, ts, profile.gender, profile.regionid, profile.registertime
    FROM ({LATEST_USER_CHANGES}) WHERE profile IS NOT NULL
"""

PROJECT_TABLE_VALUES = "SELECT userid, log_offset, ts, profile.gender, profile IS NULL AS is_delete FROM user_changes"

FLATTEN_VALUES = f"""
    SELECT userid, generate_subscripts(profile.interests, 1)::INTEGER AS position, unnest(profile.interests) AS interest
    FROM ({LATEST_USER_CHANGES})
"""

GENDER_HISTORY = f"""
    WITH starts AS (
        SELECT * FROM (
            SELECT userid, ts, profile.gender, profile IS NULL AS is_delete FROM ({CHANGES_BY_TIME}))
        WINDOW timeline AS (PARTITION BY userid ORDER BY ts)
        QUALIFY lag(is_delete) OVER timeline IS DISTINCT FROM is_delete
            OR lag(gender) OVER timeline IS DISTINCT FROM gender)
    SELECT userid, ts AS valid_from, lead(ts) OVER (PARTITION BY userid ORDER BY ts) AS valid_to, gender
    FROM starts QUALIFY NOT is_delete
"""

USER_CHANGELOG_COMPACTION = f"""
    SELECT userid, log_offset, ts, profile IS NULL AS is_delete, profile.gender FROM ({LATEST_USER_CHANGES})
    WHERE profile IS NOT NULL OR ts >= (SELECT max(ts) FROM user_changes) - INTERVAL 24 HOUR
"""

USER_SNAPSHOT_MERGE = f"""
    WITH base AS (
        SELECT * FROM user_snapshot WHERE userid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY userid ORDER BY updated_at DESC NULLS LAST, gender NULLS LAST) = 1)
    SELECT c.userid, c.gender,
        CASE WHEN b.userid IS NULL THEN 'inserted' WHEN b.gender IS DISTINCT FROM c.gender THEN 'updated'
            ELSE 'kept' END AS outcome
    FROM ({CHANGELOG_TO_TABLE}) c LEFT JOIN base b ON b.userid = c.userid
    UNION ALL
    SELECT userid, gender, 'kept' FROM base ANTI JOIN user_changes USING (userid)
"""

USER_TABLE_STREAM = f"SELECT userid, gender, log_offset FROM ({CHANGELOG_TO_TABLE})"

GENDER_COUNTS_STREAM = (
    f"SELECT gender, count(*) AS usercount FROM ({CHANGELOG_TO_TABLE}) GROUP BY gender"
)
