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
), groups AS (
    SELECT upper(trim(subject_code)) AS subject_code, upper(trim(branch_id)) AS branch_id,
           sem_number, list_sort(list(t_id)) AS t_ids, min(t_id) AS first_t
    FROM t_assignment
    WHERE subject_code IS NOT NULL AND branch_id IS NOT NULL AND sem_number IS NOT NULL
    GROUP BY 1, 2, 3 HAVING count(*) >= 2
)
SELECT g.subject_code, g.branch_id, g.sem_number, g.t_ids,
       (SELECT count(*) FROM scores s WHERE s.t_id = g.first_t) AS n_members
FROM groups g
