-- Exact and near-variant (trimmed, lower-cased) occurrences of each script marker line.
WITH markers AS (
  SELECT * FROM (VALUES ('Meetings are BORING!'), ('Sure!'), ('Do I have to?')) m(marker)
), rows AS (
  SELECT session_id, text,
    lower(regexp_replace(text, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS norm
  FROM game_log WHERE text IS NOT NULL
)
SELECT m.marker,
  count(r.text) FILTER (WHERE r.text = m.marker)::BIGINT AS exact_rows,
  count(r.text) FILTER (WHERE r.text <> m.marker AND r.norm = lower(m.marker))::BIGINT AS near_rows,
  count(DISTINCT r.session_id) FILTER (WHERE r.text = m.marker)::BIGINT AS exact_sessions,
  count(DISTINCT r.session_id) FILTER (WHERE r.text <> m.marker AND r.norm = lower(m.marker))::BIGINT AS near_sessions
FROM markers m LEFT JOIN rows r ON r.text = m.marker OR r.norm = lower(m.marker)
GROUP BY m.marker
