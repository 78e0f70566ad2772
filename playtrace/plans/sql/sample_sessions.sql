-- Sessions whose MD5 bucket of '1:<id>' is below 100 of 10000 (a 1% sample).
SELECT session_id, bucket FROM (
  SELECT session_id,
         (('0x' || substr(md5('1:' || session_id::VARCHAR), 1, 8))::UBIGINT % 10000)::INTEGER AS bucket
  FROM (SELECT DISTINCT session_id FROM game_log WHERE session_id IS NOT NULL)
) WHERE bucket < 100
