-- Final per-(session, event type) counts of the event stream.
SELECT session_id, event_name, count(*)::BIGINT AS events, min(index) AS first_index,
       max(index) AS last_index, max(elapsed_time) AS max_elapsed_ms
FROM game_log GROUP BY session_id, event_name
