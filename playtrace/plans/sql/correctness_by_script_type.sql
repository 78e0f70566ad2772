-- Share of right answers per question for each script type of valid sessions.
WITH valid AS (
  SELECT session_id FROM game_log WHERE session_id IS NOT NULL GROUP BY session_id
  HAVING count(*) FILTER (WHERE event_name = 'checkpoint') = 3
), scripts AS (
  SELECT session_id,
    CASE WHEN coalesce(bool_or(text = 'Meetings are BORING!'), false) THEN 'normal'
         WHEN coalesce(bool_or(text = 'Sure!'), false) THEN 'dry'
         WHEN coalesce(bool_or(text = 'Do I have to?'), false) THEN 'nohumor'
         ELSE 'nosnark' END AS script_type
  FROM game_log WHERE session_id IN (SELECT session_id FROM valid) GROUP BY session_id
), answers AS (
  SELECT sid, q, max(correct) AS correct FROM (
    SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 1) AS BIGINT) AS sid,
           TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 2) AS INTEGER) AS q, correct
    FROM game_answers WHERE regexp_matches(session_id, '^([0-9]+)_q([1-9]|1[0-8])$'))
  WHERE sid IS NOT NULL GROUP BY sid, q
)
SELECT s.script_type, a.q AS question, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE a.correct = 1)::BIGINT AS right,
       (count(*) FILTER (WHERE a.correct = 1))::DOUBLE / count(*) AS rate
FROM scripts s JOIN answers a ON a.sid = s.session_id
WHERE a.correct IS NOT NULL GROUP BY s.script_type, a.q
