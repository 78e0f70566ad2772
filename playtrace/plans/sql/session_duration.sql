-- Largest elapsed time per session, in ms and in hours to five decimals.
SELECT session_id, max(elapsed_time)::BIGINT AS max_elapsed_ms,
       round(max(elapsed_time) / 3600000.0, 5) AS total_hours
FROM game_log GROUP BY session_id
