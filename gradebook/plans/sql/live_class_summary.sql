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
), wins AS (
    SELECT adm, sub, max(seq) AS seq, count(*) AS edit_count FROM valid_posts GROUP BY adm, sub
), winners AS (
    SELECT w.adm, w.sub, w.seq, w.edit_count, v.new_assignment_marks, v.new_attendance_marks,
           v.new_series_one, v.new_series_two
    FROM wins w JOIN valid_posts v ON v.seq = w.seq
), merged AS (
    SELECT c.adm_no, c.subject_code, w.seq IS NOT NULL AS touched,
           CASE WHEN w.seq IS NOT NULL THEN w.new_assignment_marks ELSE c.assignment_marks END
               AS assignment_marks,
           CASE WHEN w.seq IS NOT NULL THEN w.new_attendance_marks ELSE c.attendance_marks END
               AS attendance_marks,
           CASE WHEN w.seq IS NOT NULL THEN w.new_series_one ELSE c.series_one END AS series_one,
           CASE WHEN w.seq IS NOT NULL THEN w.new_series_two ELSE c.series_two END AS series_two
    FROM component_marks c
    LEFT JOIN winners w ON w.adm = upper(trim(c.adm_no)) AND w.sub = upper(trim(c.subject_code))
)
, cm_after AS (
SELECT m.adm_no, m.subject_code, m.assignment_marks, m.attendance_marks, m.series_one,
       m.series_two,
       CASE WHEN m.touched THEN
                CASE WHEN m.assignment_marks IS NULL AND m.attendance_marks IS NULL
                          AND m.series_one IS NULL AND m.series_two IS NULL THEN NULL
                     ELSE coalesce(m.assignment_marks, 0) + coalesce(m.attendance_marks, 0)
                          + coalesce(m.series_one, 0) + coalesce(m.series_two, 0) END
            ELSE t.total_mark END AS total_mark
FROM merged m
LEFT JOIN total_marks t ON upper(trim(t.adm_no)) = upper(trim(m.adm_no))
                       AND upper(trim(t.subject_code)) = upper(trim(m.subject_code))
), touched AS (SELECT adm_no, subject_code FROM merged WHERE touched),
tm_after AS (
    SELECT t.adm_no, t.subject_code, t.total_mark FROM total_marks t
    WHERE NOT EXISTS (SELECT 1 FROM touched x
                      WHERE upper(trim(x.adm_no)) = upper(trim(t.adm_no))
                        AND upper(trim(x.subject_code)) = upper(trim(t.subject_code)))
    UNION ALL
    SELECT c.adm_no, c.subject_code, c.total_mark FROM cm_after c
    JOIN touched x ON x.adm_no = c.adm_no AND x.subject_code = c.subject_code
), sc AS (
    SELECT upper(trim(adm_no)) AS adm, upper(trim(branch_id)) AS br, sem_number, roll_number
    FROM student_class
), sd AS (
    SELECT upper(trim(adm_no)) AS adm, adm_no, name FROM student_details
), cm AS (
    SELECT upper(trim(adm_no)) AS adm, upper(trim(subject_code)) AS sub,
           assignment_marks, attendance_marks, series_one, series_two
    FROM cm_after
), tm AS (
    SELECT upper(trim(adm_no)) AS adm, upper(trim(subject_code)) AS sub, total_mark
    FROM tm_after
), scores AS (
    SELECT ta.t_id, ta.p_id, ta.subject_code, ta.branch_id, ta.sem_number, ta.academic_year,
           sd.adm_no, sc.roll_number, sd.name, cm.assignment_marks, cm.attendance_marks,
           cm.series_one, cm.series_two, tm.total_mark,
           tm.total_mark * 100.0 / 40 AS percentage,
           sc.adm, cm.sub, sc.br
    FROM t_assignment ta
    JOIN sc ON sc.br = upper(trim(ta.branch_id)) AND sc.sem_number = ta.sem_number
    JOIN sd ON sd.adm = sc.adm
    JOIN cm ON cm.adm = sc.adm AND cm.sub = upper(trim(ta.subject_code))
    JOIN tm ON tm.adm = cm.adm AND tm.sub = cm.sub
)
SELECT t_id, count(*) AS n_students,
       count(*) FILTER (WHERE percentage >= 0 AND percentage < 50) AS weak,
       count(*) FILTER (WHERE percentage >= 50 AND percentage < 75) AS average,
       count(*) FILTER (WHERE percentage >= 75 AND percentage < 90) AS good,
       count(*) FILTER (WHERE percentage >= 90 AND percentage < 101) AS excellent,
       count(*) FILTER (WHERE total_mark >= 16) AS pass_count,
       count(*) - count(*) FILTER (WHERE total_mark >= 16) AS fail_count,
       avg(series_one) AS series_one_avg, avg(series_two) AS series_two_avg,
       max(total_mark) AS top_mark
FROM scores GROUP BY t_id
