-- Sessions whose play time lies outside the box-plot fences.
WITH d AS (
  SELECT session_id, round(max(elapsed_time) / 3600000.0, 5) AS total_hours FROM game_log GROUP BY session_id
), q AS (
  SELECT quantile_cont(total_hours, 0.25) AS q1, quantile_cont(total_hours, 0.75) AS q3 FROM d
)
SELECT session_id, total_hours,
  CASE WHEN total_hours < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM d, q
WHERE total_hours < q1 - 1.5 * (q3 - q1) OR total_hours > q3 + 1.5 * (q3 - q1)
