-- The event log with its key columns first and the rest sorted by name.
SELECT session_id, index, elapsed_time, event_name, fqid, fullscreen, hover_duration, hq, level,
       level_group, music, name, page, room_coor_x, room_coor_y, room_fqid, screen_coor_x,
       screen_coor_y, text, text_fqid
FROM game_log
