-- All rows of the sessions whose MD5 bucket of '1:<id>' is below 1000 of 10000 (10%).
SELECT * FROM game_log
WHERE session_id IS NOT NULL
  AND ('0x' || substr(md5('1:' || session_id::VARCHAR), 1, 8))::UBIGINT % 10000 < 1000
