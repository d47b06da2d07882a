WITH sc AS (
    SELECT upper(trim(adm_no)) AS adm, upper(trim(branch_id)) AS br, sem_number, roll_number
    FROM student_class
), sd AS (
    SELECT upper(trim(adm_no)) AS adm, adm_no, name FROM student_details
), cm AS (
    SELECT upper(trim(adm_no)) AS adm, upper(trim(subject_code)) AS sub,
           assignment_marks, attendance_marks, series_one, series_two
    FROM component_marks
), tm AS (
    SELECT upper(trim(adm_no)) AS adm, upper(trim(subject_code)) AS sub, total_mark
    FROM total_marks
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
), bins AS (SELECT range * 10 AS bin_start FROM range(10))
SELECT s.t_id, CAST(b.bin_start AS INTEGER) AS bin_start,
       CAST(b.bin_start AS VARCHAR) || '-' || CAST(b.bin_start + 10 AS VARCHAR) || '%' AS label,
       count(*) FILTER (WHERE s.percentage >= b.bin_start AND (
           s.percentage < b.bin_start + 10
           OR (b.bin_start = 90 AND s.percentage < 100))) AS n_students
FROM scores s CROSS JOIN bins b
GROUP BY s.t_id, b.bin_start
