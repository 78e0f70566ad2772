-- Mean difference of errors for every two stored models, over the sessions that both scored.
WITH errors AS (
  SELECT model_name, session_id,
    len(label) + len(prediction) - 2 * len(list_intersect(label, prediction)) AS errors
  FROM /*include:label_sets*/
), pairs AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, a.errors - b.errors AS gap
  FROM errors a JOIN errors b ON a.session_id = b.session_id AND a.model_name < b.model_name
)
SELECT model_a, model_b, count(*)::BIGINT AS sessions, avg(gap) AS difference, stddev_samp(gap) / sqrt(count(*)) AS standard_error,
  abs(avg(gap)) > 1.96 * (stddev_samp(gap) / sqrt(count(*))) AS significant
FROM pairs GROUP BY model_a, model_b
