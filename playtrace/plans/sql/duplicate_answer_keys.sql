-- Answer keys stored more than once, with how many distinct values they carry.
SELECT session_id, count(*)::BIGINT AS rows, count(DISTINCT correct)::BIGINT AS values
FROM game_answers GROUP BY session_id HAVING count(*) > 1
