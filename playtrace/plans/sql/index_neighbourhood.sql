-- Rows whose index lies in [a - 3, a + 3) of a checkpoint index a of their session.
SELECT g.* FROM game_log g
WHERE g.index IS NOT NULL AND EXISTS (
  SELECT 1 FROM game_log a
  WHERE a.event_name = 'checkpoint' AND a.session_id = g.session_id AND a.index IS NOT NULL
    AND g.index >= a.index - 3 AND g.index < a.index + 3)
