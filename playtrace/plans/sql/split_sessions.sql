-- Valid sessions with their MD5 bucket and train/test side.
SELECT session_id, bucket, CASE WHEN bucket < 8000 THEN 'train' ELSE 'test' END AS split FROM (
  SELECT session_id,
         (('0x' || substr(md5('1:' || session_id::VARCHAR), 1, 8))::UBIGINT % 10000)::INTEGER AS bucket
  FROM game_log WHERE session_id IS NOT NULL GROUP BY session_id
  HAVING count(*) FILTER (WHERE event_name = 'checkpoint') = 3)
