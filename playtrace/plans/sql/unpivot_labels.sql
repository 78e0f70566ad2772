-- One row per valid session and question: the answer and the session's features.
WITH valid AS (
  SELECT session_id FROM game_log WHERE session_id IS NOT NULL GROUP BY session_id
  HAVING count(*) FILTER (WHERE event_name = 'checkpoint') = 3
), segments AS (
  SELECT session_id, event_name, level_group, max(index) AS max_index,
    CASE WHEN max(elapsed_time) = 0 THEN NULL ELSE 3600000.0 / max(elapsed_time) END AS inv,
    count(*) FILTER (WHERE event_name = 'observation_click'
                     AND fqid IN ('lockeddoor', 'coffee', 'block_magnify', 'photo')) AS optional_observations,
    count(*) FILTER (WHERE event_name = 'notebook_click' AND name = 'open') AS notebook_opens,
    bool_or(text = 'Meetings are BORING!') AS says_normal,
    bool_or(text = 'Sure!') AS says_dry,
    bool_or(text = 'Do I have to?') AS says_nohumor
  FROM game_log WHERE session_id IN (SELECT session_id FROM valid)
  GROUP BY session_id, event_name, level_group
), features AS (
  SELECT session_id, max(max_index) AS max_index, min(inv) AS inv_hours,
    sum(optional_observations)::BIGINT AS optional_observations,
    sum(notebook_opens)::BIGINT AS notebook_opens,
    CASE WHEN coalesce(bool_or(says_normal), false) THEN 'normal'
         WHEN coalesce(bool_or(says_dry), false) THEN 'dry'
         WHEN coalesce(bool_or(says_nohumor), false) THEN 'nohumor'
         ELSE 'nosnark' END AS script_type
  FROM segments GROUP BY session_id
), answers AS (
  SELECT sid, q, max(correct) AS correct FROM (
    SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 1) AS BIGINT) AS sid,
           TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([1-9]|1[0-8])$', 2) AS INTEGER) AS q, correct
    FROM game_answers WHERE regexp_matches(session_id, '^([0-9]+)_q([1-9]|1[0-8])$'))
  WHERE sid IS NOT NULL GROUP BY sid, q
)
SELECT f.session_id, qs.question::INTEGER AS question, a.correct, f.max_index, f.inv_hours,
       f.optional_observations, f.notebook_opens, f.script_type
FROM features f CROSS JOIN (SELECT unnest(range(1, 19)) AS question) qs
LEFT JOIN answers a ON a.sid = f.session_id AND a.q = qs.question
