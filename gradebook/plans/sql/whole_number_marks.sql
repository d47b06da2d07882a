WITH posts AS (SELECT DISTINCT ON (seq) * FROM mark_edits ORDER BY seq)
SELECT seq, CASE WHEN regexp_full_match(trim(assignment_marks), '[+-]?[0-9]+') THEN CAST(trim(assignment_marks) AS DOUBLE) END AS assignment_marks,
       CASE WHEN regexp_full_match(trim(attendance_marks), '[+-]?[0-9]+') THEN CAST(trim(attendance_marks) AS DOUBLE) END AS attendance_marks,
       CASE WHEN regexp_full_match(trim(series_one), '[+-]?[0-9]+') THEN CAST(trim(series_one) AS DOUBLE) END AS series_one,
       CASE WHEN regexp_full_match(trim(series_two), '[+-]?[0-9]+') THEN CAST(trim(series_two) AS DOUBLE) END AS series_two
FROM posts
