-- True/false negatives and positives per stored model and question.
WITH answers AS (
  SELECT sid, q, max(correct) AS correct FROM (
    SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 1) AS BIGINT) AS sid,
           TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 2) AS INTEGER) AS q, correct
    FROM game_answers WHERE regexp_matches(session_id, '^([0-9]+)_q([1-9]|1[0-8])$'))
  WHERE sid IS NOT NULL GROUP BY sid, q
), sessions AS (
  SELECT DISTINCT model_name, session_id FROM model_scores
), predicted AS (
  SELECT DISTINCT model_name, session_id, question FROM model_scores WHERE prediction = 1
), cells AS (
  SELECT s.model_name, s.session_id, qs.q AS question,
         coalesce(a.correct = 1, false) AS y, p.question IS NOT NULL AS p
  FROM sessions s CROSS JOIN (SELECT unnest(range(1, 19))::INTEGER AS q) qs
  LEFT JOIN answers a ON a.sid = s.session_id AND a.q = qs.q
  LEFT JOIN predicted p ON p.model_name = s.model_name AND p.session_id = s.session_id AND p.question = qs.q
)
SELECT model_name, question,
  count(*) FILTER (WHERE NOT y AND NOT p)::BIGINT AS tn, count(*) FILTER (WHERE NOT y AND p)::BIGINT AS fp,
  count(*) FILTER (WHERE y AND NOT p)::BIGINT AS fn, count(*) FILTER (WHERE y AND p)::BIGINT AS tp
FROM cells GROUP BY model_name, question
