-- Sessions whose answers and events disagree.
WITH usable AS (
  SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 1) AS BIGINT) AS sid,
         TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 2) AS INTEGER) AS q, correct
  FROM game_answers WHERE regexp_matches(session_id, '^([0-9]+)_q([1-9]|1[0-8])$')
), answered AS (
  SELECT sid AS session_id, count(DISTINCT q) FILTER (WHERE correct IS NOT NULL) AS questions
  FROM usable WHERE sid IS NOT NULL GROUP BY sid
), logged AS (
  SELECT DISTINCT session_id FROM game_log WHERE session_id IS NOT NULL
), both_sides AS (
  SELECT coalesce(l.session_id, a.session_id) AS session_id, l.session_id IS NOT NULL AS in_log,
         coalesce(a.questions, 0) AS questions
  FROM logged l FULL OUTER JOIN answered a ON l.session_id = a.session_id
)
SELECT session_id,
  CASE WHEN in_log AND questions = 0 THEN 'no_answers'
       WHEN NOT in_log AND questions > 0 THEN 'no_events'
       WHEN in_log AND questions < 18 THEN 'incomplete' END AS issue,
  questions::BIGINT AS questions
FROM both_sides
WHERE (in_log AND questions < 18) OR (NOT in_log AND questions > 0)
