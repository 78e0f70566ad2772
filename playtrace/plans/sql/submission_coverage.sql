-- Whether the submission template and the test log describe the same sessions and questions.
WITH template AS (
  SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_', 1) AS BIGINT) AS sid,
         TRY_CAST(regexp_extract(session_id, '_q([0-9]+)$', 1) AS INTEGER) AS q
  FROM game_submission
), tsessions AS (
  SELECT sid, count(DISTINCT q) AS questions FROM template WHERE sid IS NOT NULL GROUP BY sid
), logged AS (
  SELECT DISTINCT session_id FROM game_log_test WHERE session_id IS NOT NULL
)
SELECT (SELECT count(*) FROM game_submission)::BIGINT AS template_rows,
       (SELECT count(*) FROM tsessions)::BIGINT AS template_sessions,
       (SELECT count(*) FROM tsessions WHERE sid NOT IN (SELECT session_id FROM logged))::BIGINT
         AS sessions_without_events,
       (SELECT count(*) FROM logged WHERE session_id NOT IN (SELECT sid FROM tsessions))::BIGINT
         AS sessions_without_template,
       (SELECT count(*) FROM tsessions WHERE questions < 18)::BIGINT AS incomplete_sessions
