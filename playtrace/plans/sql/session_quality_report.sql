-- One data-quality row per session of the event log.
WITH n AS (
  SELECT session_id, index, elapsed_time, level_group, event_name,
    row_number() OVER w > 1 AS has_prev,
    lag(index) OVER w AS prev_index, lag(elapsed_time) OVER w AS prev_time
  FROM game_log
  WINDOW w AS (PARTITION BY session_id ORDER BY index NULLS FIRST, elapsed_time NULLS FIRST,
               event_name NULLS FIRST, level_group NULLS FIRST)
), audit AS (
  SELECT session_id, count(*) AS events,
    count(*) FILTER (WHERE event_name = 'checkpoint') AS checkpoints,
    count(*) FILTER (WHERE has_prev AND elapsed_time < prev_time) AS backward_steps,
    count(*) FILTER (WHERE has_prev AND index = prev_index) AS repeated_indexes,
    count(*) FILTER (WHERE level_group IS NULL) AS null_level_groups,
    max(elapsed_time) AS max_elapsed_ms
  FROM n GROUP BY session_id
), distinct_rows AS (
  SELECT session_id, count(*) AS d FROM (SELECT DISTINCT * FROM game_log) GROUP BY session_id
), answered AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 1) AS BIGINT) AS sid
  FROM game_answers WHERE regexp_matches(session_id, '^([0-9]+)_q([1-9]|1[0-8])$')
)
SELECT a.session_id, a.events::BIGINT AS events, (a.events - d.d)::BIGINT AS repeated_rows,
  a.checkpoints::BIGINT AS checkpoints, a.checkpoints = 3 AS valid,
  a.backward_steps::BIGINT AS backward_steps, a.repeated_indexes::BIGINT AS repeated_indexes,
  a.null_level_groups::BIGINT AS null_level_groups, a.max_elapsed_ms::BIGINT AS max_elapsed_ms,
  a.session_id IN (SELECT sid FROM answered WHERE sid IS NOT NULL) AS answered
FROM audit a JOIN distinct_rows d ON a.session_id IS NOT DISTINCT FROM d.session_id
