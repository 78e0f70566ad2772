-- An event's duration judged within runs of one event type.
WITH n AS (
  SELECT *,
    row_number() OVER w = count(*) OVER (PARTITION BY session_id) AS is_last,
    lead(event_name) OVER w AS next_event, lead(elapsed_time) OVER w AS next_time,
    lag(event_name) OVER w AS prev_event, lag(elapsed_time) OVER w AS prev_time,
    row_number() OVER w > 1 AS has_prev
  FROM game_log
  WINDOW w AS (PARTITION BY session_id ORDER BY index NULLS FIRST, elapsed_time NULLS FIRST,
               event_name NULLS FIRST, level_group NULLS FIRST)
)
SELECT session_id, index, elapsed_time, event_name, level_group,
  CASE WHEN is_last THEN 0
       WHEN next_event = event_name THEN next_time - elapsed_time
       WHEN has_prev AND prev_event = event_name THEN elapsed_time - prev_time
       ELSE elapsed_time END AS run_gap_ms
FROM n
