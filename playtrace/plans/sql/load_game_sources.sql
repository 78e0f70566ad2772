-- Stored rows of each of the four game sources.
SELECT 'game_log' AS table_name, count(*)::BIGINT AS rows FROM game_log
UNION ALL SELECT 'game_log_test', count(*)::BIGINT FROM game_log_test
UNION ALL SELECT 'game_answers', count(*)::BIGINT FROM game_answers
UNION ALL SELECT 'game_submission', count(*)::BIGINT FROM game_submission
