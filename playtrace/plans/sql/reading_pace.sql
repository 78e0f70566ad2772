-- How long each player stays on dialogue lines, compared with the usual time of each line.
WITH once AS (
  SELECT DISTINCT * FROM game_log
), ordered AS (
  SELECT session_id, event_name, text, elapsed_time, lead(elapsed_time) OVER (PARTITION BY session_id ORDER BY
    index NULLS FIRST, elapsed_time NULLS FIRST, event_name NULLS FIRST, name NULLS FIRST, level NULLS FIRST, page NULLS FIRST,
    room_coor_x NULLS FIRST, room_coor_y NULLS FIRST, screen_coor_x NULLS FIRST, screen_coor_y NULLS FIRST, hover_duration NULLS FIRST,
    text NULLS FIRST, fqid NULLS FIRST, room_fqid NULLS FIRST, text_fqid NULLS FIRST, fullscreen NULLS FIRST, hq NULLS FIRST,
    music NULLS FIRST, level_group NULLS FIRST) AS following
  FROM once
), readings AS (
  SELECT session_id, text, greatest(following - elapsed_time, 0) AS read_ms
  FROM ordered WHERE event_name IN ('person_click', 'cutscene_click') AND text <> '' AND following IS NOT NULL
), usual AS (
  SELECT text, median(read_ms::DOUBLE) AS ms FROM readings GROUP BY text
)
SELECT session_id, count(*)::BIGINT AS readings, median(read_ms::DOUBLE / length(text)) AS median_ms_per_char,
  count(*) FILTER (WHERE read_ms < ms) / count(*) AS faster_share
FROM readings JOIN usual USING (text) GROUP BY session_id
