-- Per session: backward clock steps, index jumps after a checkpoint and elsewhere, repeated indexes.
WITH n AS (
  SELECT session_id, index, elapsed_time,
    row_number() OVER w > 1 AS has_prev,
    lag(index) OVER w AS prev_index, lag(elapsed_time) OVER w AS prev_time,
    coalesce(lag(event_name) OVER w = 'checkpoint', false) AS after_checkpoint
  FROM game_log
  WINDOW w AS (PARTITION BY session_id ORDER BY index NULLS FIRST, elapsed_time NULLS FIRST,
               event_name NULLS FIRST, level_group NULLS FIRST)
)
SELECT session_id, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE has_prev AND elapsed_time < prev_time)::BIGINT AS backward_steps,
  count(*) FILTER (WHERE has_prev AND index > prev_index + 1 AND after_checkpoint)::BIGINT AS checkpoint_jumps,
  count(*) FILTER (WHERE has_prev AND index > prev_index + 1 AND NOT after_checkpoint)::BIGINT AS other_jumps,
  count(*) FILTER (WHERE has_prev AND index = prev_index)::BIGINT AS repeated_indexes
FROM n WHERE session_id IS NOT NULL GROUP BY session_id
