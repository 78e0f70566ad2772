-- 20 equal-width bins of scaled inverse play time, after dropping the single largest value.
WITH v AS (
  SELECT session_id, f11 FROM /*include:build_model_input*/ WHERE f11 IS NOT NULL
), rest AS (
  SELECT f11 AS x FROM v
  WHERE session_id <> (SELECT session_id FROM v ORDER BY f11 DESC, session_id LIMIT 1)
), bounds AS (SELECT min(x) AS lo, max(x) AS hi FROM rest
), binned AS (
  SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / ((hi - lo) / 20)), 19) END AS bin
  FROM rest, bounds
)
SELECT b.bin::INTEGER AS bin, lo + b.bin * (hi - lo) / 20 AS lower, lo + (b.bin + 1) * (hi - lo) / 20 AS upper,
       count(binned.bin)::BIGINT AS sessions
FROM (SELECT unnest(range(0, 20)) AS bin) b CROSS JOIN bounds
LEFT JOIN binned ON binned.bin = b.bin
GROUP BY b.bin, lo, hi
