-- Sessions per 3-hour bin of play time, starting at the shortest session.
WITH d AS (
  SELECT round(max(elapsed_time) / 3600000.0, 5) AS x FROM game_log GROUP BY session_id
), lo AS (SELECT min(x) AS lo FROM d)
SELECT floor((x - lo) / 3)::BIGINT AS bin, lo + 3 * floor((x - lo) / 3) AS bin_start, count(*)::BIGINT AS sessions
FROM d, lo GROUP BY ALL
