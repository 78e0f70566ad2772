-- Sessions whose number of checkpoint rows is not three.
SELECT session_id, count(*) FILTER (WHERE event_name = 'checkpoint')::BIGINT AS checkpoints
FROM game_log WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(*) FILTER (WHERE event_name = 'checkpoint') <> 3
