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
), valid_posts AS (
    SELECT *, upper(trim(adm_no)) AS adm, upper(trim(sub_code)) AS sub
    FROM flagged WHERE len(bad_fields) = 0
), states AS (
    SELECT c.adm_no, c.subject_code, v.seq, v.submitted_at, f.field, f.value
    FROM component_marks c
    JOIN valid_posts v ON v.adm = upper(trim(c.adm_no)) AND v.sub = upper(trim(c.subject_code)),
    LATERAL (VALUES ('assignment_marks', v.new_assignment_marks), ('attendance_marks', v.new_attendance_marks),
                    ('series_one', v.new_series_one), ('series_two', v.new_series_two)) f(field, value)
    UNION ALL
    SELECT c.adm_no, c.subject_code, NULL, NULL, f.field, f.value
    FROM component_marks c,
    LATERAL (VALUES ('assignment_marks', c.assignment_marks), ('attendance_marks', c.attendance_marks),
                    ('series_one', c.series_one), ('series_two', c.series_two)) f(field, value)
), steps AS (
    SELECT *, lead(seq) OVER in_order AS erased_seq, lead(submitted_at) OVER in_order AS erased_at,
           count(value) OVER (PARTITION BY adm_no, subject_code, field ORDER BY seq NULLS FIRST
                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_values
    FROM states WINDOW in_order AS (PARTITION BY adm_no, subject_code, field ORDER BY seq NULLS FIRST)
)
SELECT adm_no, subject_code, field, value AS last_value, seq AS value_seq, erased_seq, erased_at
FROM steps WHERE value IS NOT NULL AND later_values = 0 AND erased_seq IS NOT NULL
