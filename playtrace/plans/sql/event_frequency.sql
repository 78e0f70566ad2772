-- Event types from rarest to commonest, ties by name.
SELECT row_number() OVER (ORDER BY count(*), event_name NULLS FIRST)::INTEGER AS rank,
       event_name, count(*)::BIGINT AS rows
FROM game_log GROUP BY event_name
