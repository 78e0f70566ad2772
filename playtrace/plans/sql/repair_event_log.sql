-- The mended event log: known level groups, a clock that never runs back, no repeated rows, one checkpoint per chapter.
WITH mended AS (
  SELECT DISTINCT * REPLACE (
    coalesce(level_group, CASE WHEN level BETWEEN 0 AND 4 THEN '0-4' WHEN level BETWEEN 5 AND 12 THEN '5-12' WHEN level BETWEEN 13 AND 22 THEN '13-22' END) AS level_group,
    greatest(elapsed_time, max(elapsed_time) OVER (PARTITION BY session_id ORDER BY index RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS elapsed_time)
  FROM game_log
), checkpoints AS (
  SELECT * FROM mended WHERE event_name = 'checkpoint' AND level_group IN ('0-4', '5-12', '13-22')
  QUALIFY row_number() OVER (PARTITION BY session_id, level_group ORDER BY
    index NULLS FIRST, elapsed_time NULLS FIRST, event_name NULLS FIRST, name NULLS FIRST, level NULLS FIRST, page NULLS FIRST,
    room_coor_x NULLS FIRST, room_coor_y NULLS FIRST, screen_coor_x NULLS FIRST, screen_coor_y NULLS FIRST, hover_duration NULLS FIRST,
    text NULLS FIRST, fqid NULLS FIRST, room_fqid NULLS FIRST, text_fqid NULLS FIRST, fullscreen NULLS FIRST, hq NULLS FIRST,
    music NULLS FIRST) = 1
)
SELECT * FROM (SELECT * FROM mended WHERE event_name <> 'checkpoint' UNION ALL SELECT * FROM checkpoints)
WHERE session_id IN (SELECT session_id FROM checkpoints GROUP BY session_id HAVING count(*) = 3)
