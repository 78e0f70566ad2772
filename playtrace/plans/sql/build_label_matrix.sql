-- One row per session with a usable answer key; q1..q18 hold the largest non-null answer.
WITH usable AS (
  SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 1) AS BIGINT) AS sid,
         TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 2) AS INTEGER) AS q, correct
  FROM game_answers WHERE regexp_matches(session_id, '^([0-9]+)_q([1-9]|1[0-8])$')
)
SELECT sid AS session_id,
  max(correct) FILTER (WHERE q = 1) AS q1, max(correct) FILTER (WHERE q = 2) AS q2,
  max(correct) FILTER (WHERE q = 3) AS q3, max(correct) FILTER (WHERE q = 4) AS q4,
  max(correct) FILTER (WHERE q = 5) AS q5, max(correct) FILTER (WHERE q = 6) AS q6,
  max(correct) FILTER (WHERE q = 7) AS q7, max(correct) FILTER (WHERE q = 8) AS q8,
  max(correct) FILTER (WHERE q = 9) AS q9, max(correct) FILTER (WHERE q = 10) AS q10,
  max(correct) FILTER (WHERE q = 11) AS q11, max(correct) FILTER (WHERE q = 12) AS q12,
  max(correct) FILTER (WHERE q = 13) AS q13, max(correct) FILTER (WHERE q = 14) AS q14,
  max(correct) FILTER (WHERE q = 15) AS q15, max(correct) FILTER (WHERE q = 16) AS q16,
  max(correct) FILTER (WHERE q = 17) AS q17, max(correct) FILTER (WHERE q = 18) AS q18
FROM usable WHERE sid IS NOT NULL GROUP BY sid
