-- Stored rows per level group, null being one group.
SELECT level_group, count(*)::BIGINT AS rows FROM game_log GROUP BY level_group
