-- First-level summary of valid sessions by session, event type and level group.
WITH valid AS (
  SELECT session_id FROM game_log WHERE session_id IS NOT NULL GROUP BY session_id
  HAVING count(*) FILTER (WHERE event_name = 'checkpoint') = 3
), gapped AS (
  SELECT g.*, greatest(elapsed_time - lag(elapsed_time, 1, elapsed_time) OVER (
      PARTITION BY session_id ORDER BY index NULLS FIRST, elapsed_time NULLS FIRST,
      event_name NULLS FIRST, level_group NULLS FIRST), 0) AS gap
  FROM game_log g WHERE session_id IN (SELECT session_id FROM valid)
)
SELECT session_id, event_name, level_group,
  max(index) AS max_index,
  max(elapsed_time) / 3600000.0 AS max_hours,
  count(*) FILTER (WHERE event_name = 'observation_click'
                   AND fqid IN ('lockeddoor', 'coffee', 'block_magnify', 'photo'))::BIGINT AS optional_observations,
  count(*) FILTER (WHERE event_name = 'observation_click'
                   AND fqid IN ('outtolunch', 'janitor'))::BIGINT AS closed_area_attempts,
  count(*) FILTER (WHERE event_name = 'observation_click'
                   AND (fqid = 'need_glasses' OR fqid LIKE '%block%') AND fqid <> 'block_magnify')::BIGINT AS blocked_exits,
  count(*) FILTER (WHERE event_name = 'notebook_click' AND name = 'open')::BIGINT AS notebook_opens,
  count(*) FILTER (WHERE event_name = 'notebook_click' AND name IN ('prev', 'next'))::BIGINT AS notebook_page_turns,
  count(*) FILTER (WHERE event_name = 'notebook_click' AND name IN ('prev', 'next', 'basic'))::BIGINT AS notebook_clicks,
  avg(gap) AS mean_gap_ms,
  avg(hover_duration) AS mean_hover_ms,
  max(fullscreen) AS fullscreen, max(hq) AS hq, max(music) AS music
FROM gapped GROUP BY session_id, event_name, level_group
