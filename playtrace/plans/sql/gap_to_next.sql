-- Time from each row to the next row of the session; 0 on the last row.
SELECT session_id, index, elapsed_time, event_name, level_group,
       lead(elapsed_time, 1, elapsed_time) OVER (
         PARTITION BY session_id ORDER BY index NULLS FIRST, elapsed_time NULLS FIRST,
         event_name NULLS FIRST, level_group NULLS FIRST) - elapsed_time AS gap_next_ms
FROM game_log
