-- Box-plot numbers of session play time in hours: quartiles, whiskers and outliers.
WITH d AS (
  SELECT round(max(elapsed_time) / 3600000.0, 5) AS x FROM game_log GROUP BY session_id
), q AS (
  SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM d
)
SELECT q.n::BIGINT AS sessions, q.q1, q.median, q.q3,
  (SELECT min(x) FROM d WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  (SELECT max(x) FROM d WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  (SELECT count(*) FROM d WHERE x < q.q1 - 1.5 * (q.q3 - q.q1) OR x > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q
