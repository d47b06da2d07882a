WITH marks AS (
    SELECT DISTINCT upper(trim(sd.adm_no)) AS adm, upper(trim(cm.subject_code)) AS subject_code,
           upper(trim(sc.branch_id)) AS branch_id, sc.sem_number, sd.admission_year,
           nullif(trim(sd.gender), '') AS gender, tm.total_mark
    FROM student_details sd
    JOIN student_class sc ON upper(trim(sc.adm_no)) = upper(trim(sd.adm_no))
    JOIN component_marks cm ON upper(trim(cm.adm_no)) = upper(trim(sd.adm_no))
    JOIN total_marks tm ON upper(trim(tm.adm_no)) = upper(trim(sd.adm_no))
                       AND upper(trim(tm.subject_code)) = upper(trim(cm.subject_code))
    WHERE EXISTS (SELECT 1 FROM t_assignment t WHERE upper(trim(t.subject_code)) = upper(trim(cm.subject_code))
                  AND upper(trim(t.branch_id)) = upper(trim(sc.branch_id)) AND t.sem_number = sc.sem_number)
)
SELECT concat_ws(',', CASE WHEN GROUPING(branch_id) = 0 THEN 'branch_id' END,
                 CASE WHEN GROUPING(sem_number) = 0 THEN 'sem_number' END,
                 CASE WHEN GROUPING(subject_code) = 0 THEN 'subject_code' END,
                 CASE WHEN GROUPING(admission_year) = 0 THEN 'admission_year' END,
                 CASE WHEN GROUPING(gender) = 0 THEN 'gender' END) AS grouped_by,
       branch_id, sem_number, subject_code, admission_year, gender,
       count(DISTINCT adm) AS n_students, count(*) AS n_marks,
       count(*) FILTER (WHERE total_mark >= 16) AS pass_count,
       count(*) - count(*) FILTER (WHERE total_mark >= 16) AS fail_count,
       100.0::DOUBLE * count(*) FILTER (WHERE total_mark >= 16) / count(*) AS pass_pct
FROM marks GROUP BY CUBE (branch_id, sem_number, subject_code, admission_year, gender)
HAVING count(*) > 0
