-- Distance between training and test sessions in each behaviour feature.
WITH train AS (
  SELECT * FROM /*include:build_session_features*/
), test AS (
  SELECT * FROM /*include:test_session_features*/
), cells AS (
  SELECT 'train' AS side, feature, value FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (session_id, script_type))::DOUBLE FROM train) ON COLUMNS(*) INTO NAME feature VALUE value)
  UNION ALL
  SELECT 'test', feature, value FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (session_id, script_type))::DOUBLE FROM test) ON COLUMNS(*) INTO NAME feature VALUE value)
), shares AS (
  SELECT feature,
    count(*) FILTER (WHERE side = 'train') OVER (PARTITION BY feature ORDER BY value) / count(*) FILTER (WHERE side = 'train') OVER (PARTITION BY feature) AS train_share,
    count(*) FILTER (WHERE side = 'test') OVER (PARTITION BY feature ORDER BY value) / count(*) FILTER (WHERE side = 'test') OVER (PARTITION BY feature) AS test_share,
    side
  FROM cells
), scripts AS (
  SELECT script_type, (SELECT count(*) FROM train t WHERE t.script_type = s.script_type) / (SELECT count(*) FROM train) AS train_share,
    (SELECT count(*) FROM test t WHERE t.script_type = s.script_type) / (SELECT count(*) FROM test) AS test_share
  FROM (SELECT script_type FROM train UNION SELECT script_type FROM test) s
)
SELECT feature, count(*) FILTER (WHERE side = 'train')::BIGINT AS train_sessions, count(*) FILTER (WHERE side = 'test')::BIGINT AS test_sessions,
  max(abs(train_share - test_share)) AS distance
FROM shares GROUP BY feature
UNION ALL
SELECT 'script_type', (SELECT count(*) FROM train)::BIGINT, (SELECT count(*) FROM test)::BIGINT, (SELECT sum(abs(train_share - test_share)) / 2 FROM scripts)
