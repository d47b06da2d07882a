WITH posts AS (SELECT DISTINCT ON (seq) * FROM mark_edits ORDER BY seq)
SELECT seq, CASE WHEN CASE WHEN regexp_full_match(trim(assignment_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(assignment_marks) AS DOUBLE) END > 15 THEN 15.0 WHEN CASE WHEN regexp_full_match(trim(assignment_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(assignment_marks) AS DOUBLE) END < 0 THEN 0.0 ELSE CASE WHEN regexp_full_match(trim(assignment_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(assignment_marks) AS DOUBLE) END END AS assignment_marks,
       CASE WHEN CASE WHEN regexp_full_match(trim(attendance_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(attendance_marks) AS DOUBLE) END > 5 THEN 5.0 WHEN CASE WHEN regexp_full_match(trim(attendance_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(attendance_marks) AS DOUBLE) END < 0 THEN 0.0 ELSE CASE WHEN regexp_full_match(trim(attendance_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(attendance_marks) AS DOUBLE) END END AS attendance_marks,
       CASE WHEN CASE WHEN regexp_full_match(trim(series_one), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_one) AS DOUBLE) END > 10 THEN 10.0 WHEN CASE WHEN regexp_full_match(trim(series_one), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_one) AS DOUBLE) END < 0 THEN 0.0 ELSE CASE WHEN regexp_full_match(trim(series_one), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_one) AS DOUBLE) END END AS series_one,
       CASE WHEN CASE WHEN regexp_full_match(trim(series_two), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_two) AS DOUBLE) END > 10 THEN 10.0 WHEN CASE WHEN regexp_full_match(trim(series_two), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_two) AS DOUBLE) END < 0 THEN 0.0 ELSE CASE WHEN regexp_full_match(trim(series_two), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_two) AS DOUBLE) END END AS series_two
FROM posts
