"""DuckDB reference queries for the ``enrichment`` jobs."""

from viewtide.plans._sql import (
    LATEST_USER_CHANGES,
    VIEW_TIME,
    VIEWS_WITH_GENDER,
    VIEWS_WITH_GENDER_ASOF,
)

STREAM_TABLE_LEFT_JOIN = (
    f"SELECT * EXCLUDE (arrived_at, msg_key) FROM ({VIEWS_WITH_GENDER})"
)

INVALID_VIEW_QUARANTINE = f"""
    SELECT *, concat_ws(',',
        CASE WHEN userid IS NULL THEN 'userid' END, CASE WHEN pageid IS NULL THEN 'pageid' END,
        CASE WHEN viewtime IS NULL THEN 'viewtime' END, CASE WHEN gender IS NULL THEN 'gender' END) AS missing_fields
    FROM ({STREAM_TABLE_LEFT_JOIN}) WHERE missing_fields <> ''
"""

PROJECT_TO_SCHEMA = f"""
    SELECT userid, pageid, viewtime, gender FROM ({VIEWS_WITH_GENDER})
    WHERE userid IS NOT NULL AND pageid IS NOT NULL AND viewtime IS NOT NULL AND gender IS NOT NULL
"""

AVRO_RECORDS = PROJECT_TO_SCHEMA

AVRO_RECORDS_STREAM = (
    f"SELECT userid, pageid, viewtime, gender FROM ({VIEWS_WITH_GENDER})"
)

REKEY_COMPOSITE = f"""
    SELECT to_json([gender, pageid])::VARCHAR AS msg_key, ts, userid, pageid, viewtime, gender
    FROM ({VIEWS_WITH_GENDER})
"""

STREAM_TABLE_ASOF_JOIN = (
    f"SELECT * EXCLUDE (arrived_at, msg_key, is_delete) FROM ({VIEWS_WITH_GENDER_ASOF})"
)

STREAM_TABLE_ASOF_JOIN_STREAM = STREAM_TABLE_ASOF_JOIN

GENDER_ATTRIBUTION_DRIFT = f"""
    SELECT v.gender AS gender_then, c.profile.gender AS gender_now, count(*) AS views, {VIEW_TIME},
        count(DISTINCT userid) AS usercount
    FROM ({VIEWS_WITH_GENDER_ASOF}) v LEFT JOIN ({LATEST_USER_CHANGES}) c USING (userid) GROUP BY ALL
"""

UNMATCHED_VIEW_AUDIT = f"""
    SELECT hour_start, status, count(*) AS views, count(DISTINCT userid) AS usercount
    FROM (
        SELECT userid, date_trunc('hour', ts) AS hour_start,
            CASE WHEN userid IS NULL THEN 'anonymous'
                WHEN userid NOT IN (SELECT userid FROM user_changes) THEN 'unknown'
                WHEN change_offset IS NULL THEN 'not_yet'
                WHEN is_delete THEN 'deleted'
                WHEN gender IS NULL THEN 'no_gender'
                ELSE 'matched' END AS status
        FROM ({VIEWS_WITH_GENDER_ASOF}))
    GROUP BY ALL
"""
