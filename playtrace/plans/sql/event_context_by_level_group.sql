-- The last row before each change of level group and the rows within 5 index steps after it.
WITH ordered AS (
  SELECT session_id, index AS boundary_index, level_group AS to_level_group,
    lag(level_group) OVER w AS from_level_group, lag(index) OVER w AS before_index
  FROM game_log WHERE level_group IS NOT NULL AND session_id IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY index NULLS FIRST, elapsed_time NULLS FIRST, event_name NULLS FIRST, level_group)
), changes AS (
  SELECT DISTINCT * FROM ordered WHERE from_level_group <> to_level_group
)
SELECT DISTINCT c.boundary_index, c.from_level_group, c.to_level_group, g.session_id, g.index, g.elapsed_time, g.event_name, g.level_group
FROM game_log g JOIN changes c ON g.session_id = c.session_id
 AND ((g.index > c.before_index - 1 AND g.index <= c.before_index) OR (g.index >= c.boundary_index AND g.index < c.boundary_index + 5))
