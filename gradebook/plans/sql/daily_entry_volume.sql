WITH posts AS (SELECT DISTINCT ON (seq) * FROM mark_edits ORDER BY seq), checked AS (
    SELECT *, (trim(coalesce(assignment_marks, '')) = '' OR coalesce(CASE WHEN regexp_full_match(trim(assignment_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(assignment_marks) AS DOUBLE) END BETWEEN 0 AND 15 AND CASE WHEN regexp_full_match(trim(assignment_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(assignment_marks) AS DOUBLE) END * 2 = floor(CASE WHEN regexp_full_match(trim(assignment_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(assignment_marks) AS DOUBLE) END * 2), false)) AS ok_assignment_marks,
           (trim(coalesce(attendance_marks, '')) = '' OR coalesce(CASE WHEN regexp_full_match(trim(attendance_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(attendance_marks) AS DOUBLE) END BETWEEN 0 AND 5 AND CASE WHEN regexp_full_match(trim(attendance_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(attendance_marks) AS DOUBLE) END * 2 = floor(CASE WHEN regexp_full_match(trim(attendance_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(attendance_marks) AS DOUBLE) END * 2), false)) AS ok_attendance_marks,
           (trim(coalesce(series_one, '')) = '' OR coalesce(CASE WHEN regexp_full_match(trim(series_one), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_one) AS DOUBLE) END BETWEEN 0 AND 10 AND CASE WHEN regexp_full_match(trim(series_one), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_one) AS DOUBLE) END * 2 = floor(CASE WHEN regexp_full_match(trim(series_one), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_one) AS DOUBLE) END * 2), false)) AS ok_series_one,
           (trim(coalesce(series_two, '')) = '' OR coalesce(CASE WHEN regexp_full_match(trim(series_two), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_two) AS DOUBLE) END BETWEEN 0 AND 10 AND CASE WHEN regexp_full_match(trim(series_two), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_two) AS DOUBLE) END * 2 = floor(CASE WHEN regexp_full_match(trim(series_two), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_two) AS DOUBLE) END * 2), false)) AS ok_series_two,
           CASE WHEN regexp_full_match(trim(assignment_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(assignment_marks) AS DOUBLE) END AS new_assignment_marks,
           CASE WHEN regexp_full_match(trim(attendance_marks), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(attendance_marks) AS DOUBLE) END AS new_attendance_marks,
           CASE WHEN regexp_full_match(trim(series_one), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_one) AS DOUBLE) END AS new_series_one,
           CASE WHEN regexp_full_match(trim(series_two), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(series_two) AS DOUBLE) END AS new_series_two
    FROM posts
), flagged AS (
    SELECT *, list_filter([CASE WHEN NOT ok_assignment_marks THEN 'assignment_marks' END, CASE WHEN NOT ok_attendance_marks THEN 'attendance_marks' END, CASE WHEN NOT ok_series_one THEN 'series_one' END, CASE WHEN NOT ok_series_two THEN 'series_two' END], lambda x: x IS NOT NULL)
               AS bad_fields
    FROM checked
)
SELECT nullif(upper(trim(sub_code)), '') AS subject_code,
       CAST(timezone('UTC', submitted_at) AS DATE) AS day,
       count(*) AS n_posts, count(*) FILTER (WHERE len(bad_fields) = 0) AS n_valid
FROM flagged GROUP BY 1, 2
