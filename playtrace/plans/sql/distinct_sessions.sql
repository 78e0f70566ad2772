-- The set of non-null session ids of the event log.
SELECT DISTINCT session_id FROM game_log WHERE session_id IS NOT NULL
