-- Sessions answering each question wrong and right (one value per session and question).
WITH usable AS (
  SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 1) AS BIGINT) AS sid,
         TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 2) AS INTEGER) AS q, correct
  FROM game_answers WHERE regexp_matches(session_id, '^([0-9]+)_q([1-9]|1[0-8])$')
), answers AS (
  SELECT sid, q, max(correct) AS correct FROM usable WHERE sid IS NOT NULL GROUP BY sid, q
)
SELECT q AS question, count(*) FILTER (WHERE correct = 0)::BIGINT AS wrong,
       count(*) FILTER (WHERE correct = 1)::BIGINT AS right
FROM answers WHERE correct IS NOT NULL GROUP BY q
