-- The curator's lines in the museum archive.
SELECT session_id, index, text, text_fqid, level_group FROM game_log
WHERE event_name = 'person_click' AND fqid = 'curator' AND room_fqid = 'museum.archive'
