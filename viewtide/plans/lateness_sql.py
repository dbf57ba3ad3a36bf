"""DuckDB reference queries for the ``lateness`` jobs."""

from viewtide.plans._sql import explode_windows, with_stream_time

_RECORDS = with_stream_time("SELECT DISTINCT * FROM pageviews")

LATE_DATA_GRACE = f"""
    SELECT log_partition, log_offset, ts, userid, pageid, viewtime, stream_time, count(*)::INTEGER AS windows_missed
    FROM ({explode_windows(_RECORDS)}) WHERE window_end <= stream_time GROUP BY ALL
"""

GRACE_PERIOD_SWEEP = f"""
    WITH graces AS (SELECT unnest([0, 10, 30, 60, 300, 1800, 7200]) AS grace_seconds),
    misses AS (
        SELECT grace_seconds, count(*) FILTER (window_end + to_seconds(grace_seconds) <= stream_time) AS missed
        FROM (SELECT *, unnest((SELECT list(grace_seconds) FROM graces)) AS grace_seconds FROM ({explode_windows(_RECORDS)}))
        GROUP BY grace_seconds, log_partition, log_offset)
    SELECT grace_seconds, count(*) FILTER (missed = 0) AS views_whole,
        count(*) FILTER (missed BETWEEN 1 AND 5) AS views_partial, count(*) FILTER (missed = 6) AS views_lost,
        coalesce(sum(missed), 0)::BIGINT AS windows_missed
    FROM graces LEFT JOIN misses USING (grace_seconds) GROUP BY ALL
"""

LATE_DATA_GRACE_STREAM = f"""
    SELECT window_start, window_end, count(*) FILTER (is_kept) AS kept_views,
        count(*) FILTER (NOT is_kept) AS dropped_views, (sum(viewtime) FILTER (is_kept))::BIGINT AS totalviewtime
    FROM (
        SELECT *, coalesce(window_end > stream_time, true) AS is_kept
        FROM ({explode_windows(with_stream_time("FROM pageviews"))}))
    GROUP BY ALL
"""

LOG_PARTITION_AUDIT = f"""
    SELECT log_partition, count(*) AS row_count, count(DISTINCT log_offset) AS records,
        min(log_offset) AS first_offset, max(log_offset) AS last_offset,
        last_offset - first_offset + 1 - records AS missing_offsets,
        count(DISTINCT log_offset) FILTER (ts < stream_time) AS out_of_order,
        greatest(max(epoch_us(stream_time) - epoch_us(ts)), 0) // 1000 AS max_lag_ms
    FROM ({with_stream_time("FROM pageviews")}) GROUP BY log_partition
"""
