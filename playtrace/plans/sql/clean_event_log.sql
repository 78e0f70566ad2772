-- Rows of sessions with exactly three checkpoint rows.
SELECT * FROM game_log WHERE session_id IN (
  SELECT session_id FROM game_log WHERE session_id IS NOT NULL GROUP BY session_id
  HAVING count(*) FILTER (WHERE event_name = 'checkpoint') = 3)
