-- The first 20 stored predictions by model, session and question.
SELECT model_name, session_id, question, prediction FROM model_scores
ORDER BY model_name, session_id, question LIMIT 20
