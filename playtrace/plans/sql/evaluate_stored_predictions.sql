-- Subset accuracy, Hamming loss, micro-F1 and example-F1 per stored model (18 labels).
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
), per_session AS (
  SELECT model_name, session_id,
         count(*) FILTER (WHERE y AND p) AS tp, count(*) FILTER (WHERE p) AS np,
         count(*) FILTER (WHERE y) AS ny
  FROM cells GROUP BY model_name, session_id
)
SELECT model_name, count(*)::BIGINT AS sessions,
  avg(CASE WHEN tp = np AND tp = ny THEN 1.0 ELSE 0.0 END) AS subset_accuracy,
  sum(np + ny - 2 * tp)::DOUBLE / (count(*) * 18) AS hamming_loss,
  CASE WHEN sum(np + ny) = 0 THEN 0.0 ELSE 2.0 * sum(tp) / sum(np + ny) END AS micro_f1,
  avg(CASE WHEN np + ny = 0 THEN 1.0 ELSE 2.0 * tp / (np + ny) END) AS example_f1
FROM per_session GROUP BY model_name
