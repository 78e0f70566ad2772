-- Opening events (index below 5) of every session.
SELECT session_id, index, elapsed_time, event_name, name, level_group
FROM game_log WHERE index < 5
