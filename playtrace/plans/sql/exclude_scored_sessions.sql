-- Rows of sessions that no stored model scored; rows without a session stay.
SELECT * FROM game_log g
WHERE NOT EXISTS (SELECT 1 FROM model_scores s WHERE s.session_id = g.session_id)
