-- Every row with a session id, tagged with whether it is the kiosk session.
SELECT *, session_id = 21030415009999999 AS kept FROM game_log WHERE session_id IS NOT NULL
