-- Micro-F1 per stored model with probabilities and decision threshold, counted anew for each threshold.
WITH answers AS (
  SELECT sid, q, max(correct) AS correct FROM (
    SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 1) AS BIGINT) AS sid,
           TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 2) AS INTEGER) AS q, correct
    FROM game_answers WHERE regexp_matches(session_id, '^([0-9]+)_q([1-9]|1[0-8])$'))
  WHERE sid IS NOT NULL GROUP BY sid, q
), sessions AS (
  SELECT DISTINCT model_name, session_id FROM model_scores
  WHERE model_name IN (SELECT model_name FROM model_scores WHERE probability IS NOT NULL)
), chances AS (
  SELECT model_name, session_id, question, max(probability) AS probability FROM model_scores GROUP BY ALL
), counted AS (
  SELECT s.model_name, t.pct::INTEGER AS threshold_pct,
         count(*) FILTER (WHERE coalesce(a.correct = 1, false) AND coalesce(c.probability > t.pct / 100.0, false)) AS tp,
         count(*) FILTER (WHERE NOT coalesce(a.correct = 1, false) AND coalesce(c.probability > t.pct / 100.0, false)) AS fp,
         count(*) FILTER (WHERE coalesce(a.correct = 1, false) AND NOT coalesce(c.probability > t.pct / 100.0, false)) AS fn
  FROM sessions s CROSS JOIN (SELECT unnest(range(1, 19)) AS q) qs CROSS JOIN (SELECT unnest(range(5, 100, 5)) AS pct) t
  LEFT JOIN answers a ON a.sid = s.session_id AND a.q = qs.q
  LEFT JOIN chances c ON c.model_name = s.model_name AND c.session_id = s.session_id AND c.question = qs.q
  GROUP BY ALL
), scored AS (
  SELECT *, CASE WHEN tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS micro_f1 FROM counted
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY micro_f1 DESC, threshold_pct) = 1 AS best FROM scored
