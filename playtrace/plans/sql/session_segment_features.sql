-- The segment summary with the distinct dialogue lines of each segment.
SELECT s.*, coalesce(t.texts, []::VARCHAR[]) AS texts
FROM /*include:segment_summary*/ s
LEFT JOIN (
  SELECT session_id, event_name, level_group, list_sort(list(DISTINCT text)) AS texts
  FROM game_log WHERE text IS NOT NULL GROUP BY ALL
) t ON t.session_id = s.session_id AND t.event_name = s.event_name AND t.level_group IS NOT DISTINCT FROM s.level_group
