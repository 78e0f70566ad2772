-- The three sessions with the fewest usable answer rows, ties by id.
SELECT row_number() OVER (ORDER BY count(*), sid)::INTEGER AS rank, sid AS session_id,
       count(*)::BIGINT AS answers
FROM (SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 1) AS BIGINT) AS sid
      FROM game_answers WHERE regexp_matches(session_id, '^([0-9]+)_q([1-9]|1[0-8])$'))
WHERE sid IS NOT NULL GROUP BY sid ORDER BY rank LIMIT 3
