-- Valid sessions as 17 slots: training-mean imputation, training z-scores for the three inverse
-- play times, script types one-hot by falling training frequency; then the answers.
WITH features AS (
  SELECT f.*, CASE WHEN ('0x' || substr(md5('1:' || f.session_id::VARCHAR), 1, 8))::UBIGINT % 10000 < 8000
                   THEN 'train' ELSE 'test' END AS split
  FROM /*include:build_session_features*/ f
), means AS (
  SELECT avg(max_index) AS m00, avg(optional_observations) AS m01, avg(closed_area_attempts) AS m02,
    avg(notebook_opens) AS m03, avg(notebook_page_turns) AS m04, avg(fullscreen) AS m05, avg(hq) AS m06,
    avg(music) AS m07, avg(mean_gap_ms_cutscene) AS m08, avg(mean_gap_ms_person) AS m09,
    avg(mean_gap_ms_navigate) AS m10, avg(inv_hours) AS m11, avg(inv_hours_0_4) AS m12,
    avg(inv_hours_5_12) AS m13
  FROM features WHERE split = 'train'
), imputed AS (
  SELECT session_id, split, script_type,
    coalesce(max_index, m00)::DOUBLE AS f00, coalesce(optional_observations, m01)::DOUBLE AS f01,
    coalesce(closed_area_attempts, m02)::DOUBLE AS f02, coalesce(notebook_opens, m03)::DOUBLE AS f03,
    coalesce(notebook_page_turns, m04)::DOUBLE AS f04, coalesce(fullscreen, m05)::DOUBLE AS f05,
    coalesce(hq, m06)::DOUBLE AS f06, coalesce(music, m07)::DOUBLE AS f07,
    coalesce(mean_gap_ms_cutscene, m08)::DOUBLE AS f08, coalesce(mean_gap_ms_person, m09)::DOUBLE AS f09,
    coalesce(mean_gap_ms_navigate, m10)::DOUBLE AS f10, coalesce(inv_hours, m11)::DOUBLE AS r11,
    coalesce(inv_hours_0_4, m12)::DOUBLE AS r12, coalesce(inv_hours_5_12, m13)::DOUBLE AS r13
  FROM features, means
), scale AS (
  SELECT avg(r11) AS a11, coalesce(stddev_samp(r11), 0) AS s11, avg(r12) AS a12,
    coalesce(stddev_samp(r12), 0) AS s12, avg(r13) AS a13, coalesce(stddev_samp(r13), 0) AS s13
  FROM imputed WHERE split = 'train'
), types AS (
  SELECT script_type, row_number() OVER (ORDER BY count(*) DESC, script_type) - 1 AS k
  FROM imputed WHERE split = 'train' GROUP BY script_type
), slots AS (
  SELECT (SELECT count(*) FROM types) - 1 AS n_slots
)
SELECT i.session_id, i.split, f00, f01, f02, f03, f04, f05, f06, f07, f08, f09, f10,
  CASE WHEN s11 = 0 THEN 0.0 ELSE (r11 - a11) / s11 END AS f11,
  CASE WHEN s12 = 0 THEN 0.0 ELSE (r12 - a12) / s12 END AS f12,
  CASE WHEN s13 = 0 THEN 0.0 ELSE (r13 - a13) / s13 END AS f13,
  (CASE WHEN t.k = 0 AND 0 < n_slots THEN 1.0 ELSE 0.0 END)::DOUBLE AS f14,
  (CASE WHEN t.k = 1 AND 1 < n_slots THEN 1.0 ELSE 0.0 END)::DOUBLE AS f15,
  (CASE WHEN t.k = 2 AND 2 < n_slots THEN 1.0 ELSE 0.0 END)::DOUBLE AS f16,
  l.q1, l.q2, l.q3, l.q4, l.q5, l.q6, l.q7, l.q8, l.q9, l.q10, l.q11, l.q12, l.q13, l.q14, l.q15,
  l.q16, l.q17, l.q18
FROM imputed i CROSS JOIN scale CROSS JOIN slots
LEFT JOIN types t ON t.script_type = i.script_type
LEFT JOIN /*include:build_label_matrix*/ l ON l.session_id = i.session_id
