-- Distinct non-null sessions and stored rows of the event log.
SELECT count(DISTINCT session_id)::BIGINT AS sessions, count(*)::BIGINT AS events FROM game_log
