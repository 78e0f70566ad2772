-- Valid sessions by descending scaled inverse play time, ties by id.
SELECT row_number() OVER (ORDER BY f11 DESC NULLS LAST, session_id)::BIGINT AS rank, session_id, f11
FROM /*include:build_model_input*/
