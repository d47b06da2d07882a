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
), load AS (
    SELECT ta.t_id, ta.p_id FROM t_assignment ta
    JOIN professor p ON p.p_id = ta.p_id
    JOIN subject s ON upper(trim(s.subject_code)) = upper(trim(ta.subject_code))
), sizes AS (SELECT t_id, count(*) AS n FROM scores GROUP BY t_id),
per_prof AS (
    SELECT l.p_id, count(*) AS n_classes, sum(coalesce(z.n, 0)) AS n_students
    FROM load l LEFT JOIN sizes z ON z.t_id = l.t_id GROUP BY l.p_id
), named AS (
    SELECT p.p_id, CASE WHEN pp.n_classes > 0 THEN p.name ELSE 'Professor' END AS display_name,
           coalesce(pp.n_classes, 0) AS n_classes, coalesce(pp.n_students, 0) AS n_students
    FROM professor p LEFT JOIN per_prof pp ON pp.p_id = p.p_id
), stripped AS (
    SELECT *, regexp_replace(replace(replace(display_name, 'Dr. ', ''), 'Prof. ', ''),
                             '^\s+|\s+$', '', 'g') AS rest
    FROM named
)
SELECT p_id, display_name,
       CASE WHEN length(rest) > 0 THEN upper(substr(rest, 1, 1)) END AS initial,
       CAST(n_classes AS BIGINT) AS n_classes, CAST(n_students AS BIGINT) AS n_students
FROM stripped
