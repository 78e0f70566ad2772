-- A gap-free zero-based row id over the log in session order.
SELECT (row_number() OVER (ORDER BY session_id NULLS FIRST, index NULLS FIRST,
          elapsed_time NULLS FIRST, event_name NULLS FIRST, level_group NULLS FIRST) - 1)::BIGINT AS row_id,
       session_id, index, elapsed_time, event_name, level_group
FROM game_log
