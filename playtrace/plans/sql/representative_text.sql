-- Smallest non-null text per (level group, object) among observation clicks.
SELECT level_group, fqid, min(text) AS text, count(*)::BIGINT AS rows
FROM game_log WHERE event_name = 'observation_click'
GROUP BY level_group, fqid
