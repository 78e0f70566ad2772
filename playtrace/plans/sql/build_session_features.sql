-- One behaviour-feature row per valid session.
WITH valid AS (
  SELECT session_id FROM game_log WHERE session_id IS NOT NULL GROUP BY session_id
  HAVING count(*) FILTER (WHERE event_name = 'checkpoint') = 3
), gapped AS (
  SELECT g.*, greatest(elapsed_time - lag(elapsed_time, 1, elapsed_time) OVER (
      PARTITION BY session_id ORDER BY index NULLS FIRST, elapsed_time NULLS FIRST,
      event_name NULLS FIRST, level_group NULLS FIRST), 0) AS gap
  FROM game_log g WHERE session_id IN (SELECT session_id FROM valid)
), segments AS (
  SELECT session_id, event_name, level_group,
    max(index) AS max_index,
    CASE WHEN max(elapsed_time) = 0 THEN NULL ELSE 3600000.0 / max(elapsed_time) END AS inv,
    count(*) FILTER (WHERE event_name = 'observation_click'
                     AND fqid IN ('lockeddoor', 'coffee', 'block_magnify', 'photo')) AS optional_observations,
    count(*) FILTER (WHERE event_name = 'observation_click' AND fqid IN ('outtolunch', 'janitor')) AS closed_area_attempts,
    count(*) FILTER (WHERE event_name = 'notebook_click' AND name = 'open') AS notebook_opens,
    count(*) FILTER (WHERE event_name = 'notebook_click' AND name IN ('prev', 'next')) AS notebook_page_turns,
    avg(gap) AS mean_gap,
    max(fullscreen) AS fullscreen, max(hq) AS hq, max(music) AS music,
    bool_or(text = 'Meetings are BORING!') AS says_normal,
    bool_or(text = 'Sure!') AS says_dry,
    bool_or(text = 'Do I have to?') AS says_nohumor
  FROM gapped GROUP BY session_id, event_name, level_group
)
SELECT session_id,
  max(max_index) AS max_index,
  min(inv) AS inv_hours,
  min(inv) FILTER (WHERE level_group = '0-4') AS inv_hours_0_4,
  min(inv) FILTER (WHERE level_group = '5-12') AS inv_hours_5_12,
  sum(optional_observations)::BIGINT AS optional_observations,
  sum(closed_area_attempts)::BIGINT AS closed_area_attempts,
  sum(notebook_opens)::BIGINT AS notebook_opens,
  sum(notebook_page_turns)::BIGINT AS notebook_page_turns,
  max(fullscreen) AS fullscreen, max(hq) AS hq, max(music) AS music,
  avg(mean_gap) FILTER (WHERE event_name = 'cutscene_click') AS mean_gap_ms_cutscene,
  avg(mean_gap) FILTER (WHERE event_name = 'person_click') AS mean_gap_ms_person,
  avg(mean_gap) FILTER (WHERE event_name = 'navigate_click') AS mean_gap_ms_navigate,
  CASE WHEN coalesce(bool_or(says_normal), false) THEN 'normal'
       WHEN coalesce(bool_or(says_dry), false) THEN 'dry'
       WHEN coalesce(bool_or(says_nohumor), false) THEN 'nohumor'
       ELSE 'nosnark' END AS script_type
FROM segments GROUP BY session_id
