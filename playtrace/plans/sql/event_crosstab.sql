-- Rows per event type and subtype for a fixed subtype list; an absent pair is null.
SELECT event_name,
       nullif(count(*) FILTER (WHERE name = 'basic'), 0)::BIGINT AS basic,
       nullif(count(*) FILTER (WHERE name = 'undefined'), 0)::BIGINT AS undefined,
       nullif(count(*) FILTER (WHERE name = 'open'), 0)::BIGINT AS open,
       nullif(count(*) FILTER (WHERE name = 'close'), 0)::BIGINT AS close,
       nullif(count(*) FILTER (WHERE name = 'prev'), 0)::BIGINT AS prev,
       nullif(count(*) FILTER (WHERE name = 'next'), 0)::BIGINT AS next
FROM game_log GROUP BY event_name
