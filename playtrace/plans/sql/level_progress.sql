-- Per level: sessions that reached it, those that gave up there, and the median seconds spent in it.
WITH gapped AS (
  SELECT session_id, level, greatest(elapsed_time - lag(elapsed_time, 1, elapsed_time) OVER (PARTITION BY session_id
    ORDER BY index NULLS FIRST, elapsed_time NULLS FIRST, event_name NULLS FIRST, level_group NULLS FIRST, level NULLS FIRST), 0) AS gap
  FROM game_log WHERE session_id IS NOT NULL
), ends AS (
  SELECT session_id, max(level) AS highest, coalesce(bool_or(event_name = 'checkpoint' AND level_group = '13-22'), false) AS finished
  FROM game_log GROUP BY session_id
), spent AS (
  SELECT session_id, level, sum(gap) AS ms FROM gapped WHERE level IS NOT NULL GROUP BY session_id, level
)
SELECT level, count(*)::BIGINT AS sessions,
  count(*) FILTER (WHERE level = highest AND NOT finished)::BIGINT AS gave_up,
  median(ms::DOUBLE) / 1000 AS median_seconds
FROM spent JOIN ends USING (session_id) GROUP BY level
