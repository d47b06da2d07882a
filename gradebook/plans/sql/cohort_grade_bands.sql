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
), covered AS (
    SELECT DISTINCT adm, sub, br, sem_number, total_mark, series_one, series_two FROM scores
), bands(band_order, band, lo, hi) AS (
    VALUES (1, 'Weak (<50%)', 0, 50), (2, 'Average (50-74%)', 50, 75),
           (3, 'Good (75-89%)', 75, 90), (4, 'Excellent (90-100%)', 90, 101)
)
SELECT c.br AS branch_id, c.sem_number, b.band_order, b.band,
       count(*) FILTER (WHERE c.total_mark * 100.0 / 40 >= b.lo
                        AND c.total_mark * 100.0 / 40 < b.hi) AS n_marks
FROM covered c CROSS JOIN bands b
GROUP BY c.br, c.sem_number, b.band_order, b.band
