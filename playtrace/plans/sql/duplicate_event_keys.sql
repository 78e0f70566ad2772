-- (session, index) pairs stored more than once, with how many distinct full rows they hold.
WITH counted AS (
  SELECT session_id, index, count(*) AS n FROM game_log GROUP BY session_id, index HAVING count(*) > 1
), distinct_rows AS (
  SELECT session_id, index, count(*) AS d FROM (SELECT DISTINCT * FROM game_log) GROUP BY session_id, index
)
SELECT c.session_id, c.index, c.n::BIGINT AS rows, d.d::BIGINT AS distinct_rows
FROM counted c JOIN distinct_rows d
  ON c.session_id IS NOT DISTINCT FROM d.session_id AND c.index IS NOT DISTINCT FROM d.index
