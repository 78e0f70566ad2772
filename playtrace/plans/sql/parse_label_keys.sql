-- Each answer key split into session id and question when usable, else nulls.
SELECT session_id AS key,
  CASE WHEN ok THEN sid END AS session_id, CASE WHEN ok THEN q END AS question, correct
FROM (
  SELECT session_id, correct,
    TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 1) AS BIGINT) AS sid,
    TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 2) AS INTEGER) AS q,
    coalesce(regexp_matches(session_id, '^([0-9]+)_q([1-9]|1[0-8])$'), false)
      AND TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 1) AS BIGINT) IS NOT NULL AS ok
  FROM game_answers)
