-- Time since the closest earlier row of the same type in the session.
SELECT session_id, index, elapsed_time, event_name, level_group,
       elapsed_time - lag(elapsed_time) OVER (
         PARTITION BY session_id, event_name ORDER BY index NULLS FIRST, elapsed_time NULLS FIRST,
         level_group NULLS FIRST) AS same_type_gap_ms
FROM game_log
