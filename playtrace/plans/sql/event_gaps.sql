-- Time since the previous row of the session, raw and clamped at zero.
SELECT session_id, index, elapsed_time, event_name, level_group, gap_ms,
       CASE WHEN gap_ms < 0 THEN 0 ELSE gap_ms END AS gap_clamped_ms
FROM (
  SELECT *, elapsed_time - lag(elapsed_time, 1, elapsed_time) OVER (
      PARTITION BY session_id ORDER BY index NULLS FIRST, elapsed_time NULLS FIRST,
      event_name NULLS FIRST, level_group NULLS FIRST) AS gap_ms
  FROM game_log)
