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
