-- Rows within [a - 1, a + 5) of a checkpoint a, once each, with the number of anchors covering them.
WITH anchors AS (
  SELECT DISTINCT session_id, index AS a FROM game_log
  WHERE event_name = 'checkpoint' AND index IS NOT NULL AND session_id IS NOT NULL
), keys AS (
  SELECT DISTINCT session_id, index, elapsed_time, event_name, level_group
  FROM game_log WHERE index IS NOT NULL
)
SELECT k.session_id, k.index, k.elapsed_time, k.event_name, k.level_group, count(*)::BIGINT AS anchors
FROM keys k JOIN anchors a ON k.session_id = a.session_id AND k.index >= a.a - 1 AND k.index < a.a + 5
GROUP BY ALL
