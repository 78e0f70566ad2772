-- Moves, sessions and share of departures for every pair of rooms.
WITH ordered AS (
  SELECT session_id, room_fqid AS to_room, lag(room_fqid) OVER (PARTITION BY session_id
    ORDER BY index NULLS FIRST, elapsed_time NULLS FIRST, event_name NULLS FIRST, level_group NULLS FIRST, room_fqid NULLS FIRST) AS from_room
  FROM game_log WHERE session_id IS NOT NULL
), pairs AS (
  SELECT from_room, to_room, count(*)::BIGINT AS moves, count(DISTINCT session_id)::BIGINT AS sessions
  FROM ordered WHERE from_room <> to_room GROUP BY from_room, to_room
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_room) AS share FROM pairs
