-- Events and distinct sessions per calendar day; the session id begins with the start hour as YYMMDDHH.
WITH started AS (
  SELECT session_id, elapsed_time, session_id::VARCHAR AS id FROM game_log
), timed AS (
  SELECT session_id, CASE WHEN length(id) = 17 AND substr(id, 7, 2) <= '23' THEN
    (try_strptime('20' || substr(id, 1, 6), '%Y%m%d') + to_milliseconds(substr(id, 7, 2)::BIGINT * 3600000 + elapsed_time))::DATE END AS day
  FROM started
)
SELECT day, count(*) AS events, count(DISTINCT session_id) AS sessions FROM timed GROUP BY day
