-- Repeats, conflicts, missing cells and bad values of stored predictions per model.
WITH per_model AS (
  SELECT model_name, count(*) AS rows, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (WHERE prediction NOT IN (0.0, 1.0) OR probability < 0 OR probability > 1) AS bad_values
  FROM model_scores GROUP BY model_name
), distinct_rows AS (
  SELECT model_name, count(*) AS d FROM (SELECT DISTINCT * FROM model_scores) GROUP BY model_name
), keys AS (
  SELECT model_name, session_id, question, count(DISTINCT prediction) AS preds
  FROM model_scores GROUP BY model_name, session_id, question
), per_key AS (
  SELECT model_name, count(*) FILTER (WHERE preds > 1) AS conflicting,
         count(*) FILTER (WHERE question BETWEEN 1 AND 18) AS cells
  FROM keys GROUP BY model_name
)
SELECT m.model_name, m.rows::BIGINT AS rows, m.sessions::BIGINT AS sessions,
  (m.rows - d.d)::BIGINT AS repeated_rows, k.conflicting::BIGINT AS conflicting_keys,
  (m.sessions * 18 - k.cells)::BIGINT AS missing_cells, m.bad_values::BIGINT AS bad_values
FROM per_model m JOIN distinct_rows d USING (model_name) JOIN per_key k USING (model_name)
